"""Schemas for the input tables and job outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _required_field(name: str, data_type: DataType = StringType()) -> StructField:
    return StructField(name, data_type, nullable=False)


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


CATALOG = StructType(
    _string_fields("category", "subcategory", "company", "brand", "product", "spec")
)

LISTING = StructType(
    _string_fields(
        "category",
        "manufacturer",
        "brand",
        "product_name",
        "spec",
        "price",
        "promo",
        "request_url",
    )
)

LOAD_ROW_SCHEMA = StructType(
    [
        *_string_fields(
            "crawler_name",
            "request_url",
            "source",
            "retailer",
            "product_name",
            "category",
        ),
        *_string_fields("manufacturer", "brand", "spec", "price", "promo"),
        StructField("new", IntegerType()),
        *_string_fields("status"),
    ]
)

CRAWLS_SCHEMA = StructType(
    [
        _required_field("crawl_id", LongType()),
        _required_field("site"),
        _required_field("company"),
        _required_field("layout"),
        _required_field("base_url"),
        _required_field("started_at", TimestampNTZType()),
    ]
)

CRAWL_CATEGORIES_SCHEMA = StructType(
    [
        _required_field("crawl_id", LongType()),
        _required_field("category_no", LongType()),
        *_string_fields("label", "code"),
    ]
)

RESPONSES_SCHEMA = StructType(
    [
        _required_field("response_id", LongType()),
        _required_field("crawl_id", LongType()),
        _required_field("site"),
        _required_field("kind"),
        _required_field("url"),
        _required_field("form"),
        StructField("http_status", IntegerType()),
        *_string_fields("body"),
        StructField("content", BinaryType()),
        _required_field("fetched_at", TimestampNTZType()),
        _required_field("landed_at", TimestampNTZType()),
    ]
)

KEYWORD_RULES_SCHEMA = StructType(
    [
        _required_field("ruleset"),
        _required_field("priority", LongType()),
        _required_field("keyword"),
        _required_field("value"),
        *_string_fields("manufacturer"),
    ]
)

RULE_FILES_SCHEMA = StructType(
    [
        _required_field("file_id", LongType()),
        _required_field("site"),
        _required_field("saved_at", TimestampNTZType()),
        *_string_fields("content"),
    ]
)

PRODUCT_CARDS_SCHEMA = StructType(
    [
        _required_field("card_id", LongType()),
        _required_field("site"),
        _required_field("company"),
        _required_field("layout"),
        *_string_fields("title", "site_brand", "spec", "price", "promo", "request_url"),
        _required_field("seen_at", TimestampNTZType()),
        _required_field("landed_at", TimestampNTZType()),
    ]
)

STORED_PRODUCTS_SCHEMA = StructType(
    [
        _required_field("id", LongType()),
        *LOAD_ROW_SCHEMA.fields,
        _required_field("create_date", TimestampNTZType()),
        _required_field("create_user_id"),
    ]
)

CATALOG_ENTRIES_SCHEMA = StructType(
    [*CATALOG.fields, _required_field("exported_at", TimestampNTZType())]
)

WEB_PAGES_SCHEMA = StructType(
    [_required_field("page_id", LongType()), *_string_fields("url", "html")]
)

TABLE_SCHEMAS = {
    "crawls": CRAWLS_SCHEMA,
    "crawl_categories": CRAWL_CATEGORIES_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "keyword_rules": KEYWORD_RULES_SCHEMA,
    "rule_files": RULE_FILES_SCHEMA,
    "product_cards": PRODUCT_CARDS_SCHEMA,
    "stored_products": STORED_PRODUCTS_SCHEMA,
    "catalog_entries": CATALOG_ENTRIES_SCHEMA,
    "pages": WEB_PAGES_SCHEMA,
}

# Composite key of a crawl request. ``form`` is the POST body, or '' for a GET.
REQUEST_KEY = ["crawl_id", "kind", "url", "form"]

# Deduplication order: the latest response per request is used as its page.
RESPONSE_ORDER = ["fetched_at", "response_id"]

# Rule set names as they appear in the rule table and the settings files.
CATEGORY_RULES = "product2category"
SUBCATEGORY_RULES = "product2subcategory"
PARENT_CATEGORY_RULES = "subcategory2category"
BRAND_RULES = "product2brand2manufacturer"
RULESETS = [CATEGORY_RULES, SUBCATEGORY_RULES, PARENT_CATEGORY_RULES, BRAND_RULES]

# Column headers of the CSV exports.
CATALOG_HEADERS = {
    "category": "類別",
    "subcategory": "子類別",
    "company": "公司",
    "brand": "品牌",
    "product": "產品",
    "spec": "規格",
}
LISTING_HEADERS = {name: name.upper() for name in LISTING.names}
KEYWORD_HEADERS = {"keyword": "0"}
