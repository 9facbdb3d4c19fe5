"""Clean, label and deduplicate raw cards from runs whose pages were not retained.

Duplicate deliveries of a card count once. Cards are ordered by ``seen_at``, then ``card_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfspark.functions import text
from shelfspark.functions.urls import fill_template
from shelfspark.operators import keyed, keywords, shape
from shelfspark.plans import layouts, listings
from shelfspark.queries.inputs import (
    CARD_ORDER,
    read_cards,
    read_ruleset,
    learn_rules_from_cards,
)
from shelfspark.schemas import BRAND_RULES, CATEGORY_RULES
from shelfspark.sources.tables import read_table

_CARDS_SQL = "(SELECT DISTINCT * FROM product_cards) AS cards"

TITLES_WITHOUT_WHITESPACE_SQL = rf"""
    SELECT card_id, title, regexp_replace(title, '[\n\r\t ]', '', 'g') AS compact_title
    FROM {_CARDS_SQL}
"""


def remove_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line breaks, tabs and spaces from each title."""
    cards = read_cards(spark, data_dir, "title")
    return cards.withColumn("compact_title", text.remove_whitespace(col("title")))


_FIRST_INT_SQL = """TRY_CAST(
    regexp_extract(translate(price, '０１２３４５６７８９', '0123456789'), '[0-9]+') AS BIGINT)"""

PRICE_NUMBERS_SQL = (
    f"SELECT card_id, price, {_FIRST_INT_SQL} AS number FROM {_CARDS_SQL}"
)


def first_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first integer from each price string."""
    return read_cards(spark, data_dir, "price").withColumn(
        "number", text.first_int(col("price"))
    )


_SPACE_SQL = r"[\t-\r\x{85}\p{Z}]"

PACK_SIZES_SQL = rf"""
    SELECT card_id, title, nullif(lower(regexp_extract(
        title, '(?i)[0-9０-９]+(\.[0-9０-９]+)?{_SPACE_SQL}*(ml|l|g|kg)')), '') AS quantity
    FROM {_CARDS_SQL}
"""


def extract_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pack size from each title."""
    cards = read_cards(spark, data_dir, "title")
    return cards.withColumn("quantity", text.extract_quantity(col("title")))


_NAME_AND_SPEC_SQL = r"""
    CASE WHEN contains(title, '))') AND contains(title, '(')
         THEN {'name': split_part(title, '(', 1), 'spec': title[instr(title, '(') + 1 : -2]}
         WHEN NOT contains(title, '))') AND regexp_matches(title, '^.*\([^()]*\)\n?$')
         THEN regexp_extract(title, '^(.*)\(([^()]*)\)\n?$', ['name', 'spec'])
         ELSE {'name': title, 'spec': NULL} END
"""

NAMES_AND_SPECS_SQL = (
    f"SELECT card_id, title, unnest({_NAME_AND_SPEC_SQL}) FROM {_CARDS_SQL}"
)


def split_name_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title into a name and its trailing parenthesized spec."""
    cards = read_cards(spark, data_dir, "title")
    with_parts = cards.withColumn("parts", text.split_name_spec(col("title")))
    return with_parts.select("card_id", "title", "parts.*")


UNTAGGED_TITLES_SQL = f"""
    SELECT card_id, company, title,
           replace(regexp_replace(title, '^{_SPACE_SQL}+|{_SPACE_SQL}+$', '', 'g'),
                   '【' || company || '】', '') AS product_name
    FROM {_CARDS_SQL} WHERE layout = 'marketplace'
"""


def remove_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each marketplace title and remove its shop tag."""
    cards = read_cards(spark, data_dir, "company", "title", layout=layouts.MARKETPLACE)
    product_name = text.remove_marker(
        col("title"), fill_template(layouts.SHOP_TAG), trim=True
    )
    return cards.withColumn("product_name", product_name)


_SITE_BRAND_SQL = "CASE WHEN site_brand = 'null' THEN '' ELSE site_brand END"

STATED_BRANDS_SQL = f"""
    SELECT card_id, title, {_SITE_BRAND_SQL} AS site_brand FROM {_CARDS_SQL} WHERE layout = 'grid'
"""


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the missing-value placeholder in each grid card's ``site_brand`` with ''."""
    cards = read_cards(spark, data_dir, "title", "site_brand", layout=layouts.GRID)
    return shape.normalize_missing(cards, {"site_brand": layouts.NO_BRAND_TEXT})


_CATEGORY_SQL = """coalesce((
    SELECT arg_min(value, priority) FROM keyword_rules
    WHERE ruleset = 'product2category' AND title <> '' AND contains(title, keyword)), '')"""

CARD_CATEGORIES_SQL = (
    f"SELECT card_id, title, {_CATEGORY_SQL} AS category FROM {_CARDS_SQL}"
)


def classify_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each card the category of the first rule whose keyword appears in its title."""
    rules = read_ruleset(spark, data_dir, CATEGORY_RULES)
    return keywords.classify_by_keyword(
        read_cards(spark, data_dir, "title"), "title", rules
    )


_BRAND_SQL = """coalesce((
    SELECT arg_min({'brand': value, 'manufacturer': manufacturer}, priority) FROM keyword_rules
    WHERE ruleset = 'product2brand2manufacturer' AND title <> '' AND contains(title, keyword)),
    {'brand': '', 'manufacturer': ''})"""

CARD_BRANDS_SQL = f"""
    SELECT card_id, title, maker.* FROM (SELECT *, {_BRAND_SQL} AS maker FROM {_CARDS_SQL})
"""


def resolve_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each card's brand and manufacturer from its title."""
    rules = read_ruleset(spark, data_dir, BRAND_RULES)
    return keywords.resolve_brand(read_cards(spark, data_dir, "title"), "title", rules)


HINTED_BRANDS_SQL = f"""
    SELECT card_id, title, site_brand, maker.* FROM (
        SELECT *, CASE WHEN title <> '' THEN coalesce(
            (SELECT arg_min({{'brand': value, 'manufacturer': manufacturer}}, priority)
             FROM keyword_rules
             WHERE ruleset = 'product2brand2manufacturer'
               AND (contains(title, keyword) OR contains(site_brand, keyword))),
            {{'brand': coalesce(site_brand, ''), 'manufacturer': coalesce(site_brand, '')}})
        ELSE {{'brand': '', 'manufacturer': ''}} END AS maker
        FROM ({STATED_BRANDS_SQL}))
"""


def resolve_brand_with_hint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each grid card's brand and manufacturer, falling back to ``site_brand``."""
    cards = normalize_missing(spark, data_dir)
    rules = read_ruleset(spark, data_dir, BRAND_RULES)
    return keywords.resolve_brand_with_hint(cards, "title", "site_brand", rules)


def learn_brand_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn brand rules from each grid retailer's cards, in the order the cards were seen."""
    return learn_rules_from_cards(spark, data_dir)


PROMO_LOAD_ROWS_SQL = f"""
    SELECT card_id, site || '.py' AS crawler_name, request_url, '爬蟲' AS source,
           'Online_' || site AS retailer, parts.name AS product_name, category,
           maker.manufacturer, maker.brand, parts.spec, CAST({_FIRST_INT_SQL} AS VARCHAR) AS price,
           promo, 0 AS new, '' AS status
    FROM (SELECT *, {_CATEGORY_SQL} AS category, {_BRAND_SQL} AS maker,
                 {_NAME_AND_SPEC_SQL} AS parts
          FROM {_CARDS_SQL} WHERE layout = 'promos')
    WHERE category <> ''
"""


def to_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the promotion cards in tracked categories to product table rows."""
    columns = ["site", "title", "price", "promo", "request_url"]
    cards = read_cards(spark, data_dir, *columns, layout=layouts.PROMOS)
    labelled = listings.label_promo_cards(
        cards, read_table(spark, data_dir, "keyword_rules")
    )
    return shape.to_load_rows(
        shape.keep_classified(labelled), col("site"), keep=["card_id"]
    )


_OBSERVATION_COLUMNS = [
    "card_id",
    "site",
    "request_url",
    "title",
    "price",
    "promo",
    "seen_at",
]

FIRST_SEEN_CARDS_SQL = """
    SELECT card_id, site, request_url, title, price, promo, seen_at
    FROM product_cards WHERE layout = 'marketplace' AND request_url <> ''
    QUALIFY row_number() OVER (PARTITION BY site, request_url ORDER BY seen_at, card_id) = 1
"""


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate marketplace cards, keeping the earliest for each shop and product."""
    return keyed.dedup_first_seen(
        _read_marketplace_cards(spark, data_dir), ["site", "request_url"], CARD_ORDER
    )


NEW_CARDS_SQL = """
    SELECT DISTINCT card_id, site, request_url, title, price, promo, seen_at
    FROM product_cards ANTI JOIN stored_products USING (request_url)
    WHERE layout = 'marketplace' AND request_url <> ''
"""


def exclude_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketplace cards for products not yet in the product table."""
    products = read_table(spark, data_dir, "stored_products")
    return keyed.exclude_existing_keys(
        _read_marketplace_cards(spark, data_dir), products, ["request_url"]
    ).distinct()


def _read_marketplace_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read marketplace cards, the only cards whose URL identifies a product rather than a page."""
    cards = read_table(spark, data_dir, "product_cards").filter("request_url != ''")
    return cards.filter(col("layout") == layouts.MARKETPLACE.name).select(
        *_OBSERVATION_COLUMNS
    )
