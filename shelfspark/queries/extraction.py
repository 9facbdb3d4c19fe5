"""Page-level extraction queries over landed responses, using the latest response per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfspark.functions import urls
from shelfspark.functions.elements import Tag
from shelfspark.functions.markup import Attribute, Text
from shelfspark.operators import extract
from shelfspark.plans import brands, layouts, marketplace, paging
from shelfspark.plans.page_kinds import PageKind
from shelfspark.plans.pages import explode_page_items, select_pages, read_pages
from shelfspark.schemas import REQUEST_KEY, RESPONSE_ORDER
from shelfspark.sources.tables import read_table

_PAGE_COLUMNS = ["response_id", "crawl_id", "url"]


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the navigation links and heading of any web page. A template for new sources."""
    return extract.extract_records(
        read_table(spark, data_dir, "pages").select("page_id", "html"),
        html="html",
        container=Tag("nav"),
        item=Tag("li"),
        fields={"link_text": Text(Tag("a")), "href": Attribute("href", Tag("a"))},
        required=["link_text"],
        page_fields={"heading": Text(Tag("h1"))},
    )


def extract_attribute_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, price, brand and spec from each grid card's data attributes."""
    return _items(spark, data_dir, layouts.GRID_PAGE).drop("has_link")


def extract_promo_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, promotion and price text from each promotion card."""
    return _items(spark, data_dir, layouts.PROMO_PAGE)


def extract_marketplace_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product URL, title, price text and promotion from each marketplace card."""
    return _items(spark, data_dir, layouts.MARKET_PAGE).fillna("", ["promo"])


def extract_brand_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each brand and its page URL from a manufacturer's index page."""
    tiles = _items(spark, data_dir, layouts.BRAND_INDEX)
    base_urls = read_table(spark, data_dir, "crawls").select("crawl_id", "base_url")
    brand_url = urls.fill_template(layouts.BRAND_PAGE.url).alias("brand_url")
    return tiles.join(base_urls, "crawl_id", "left").select(
        *_PAGE_COLUMNS, "item_no", "brand", brand_url
    )


def extract_brand_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name and raw pack-size text of each product on a brand page."""
    return _items(spark, data_dir, layouts.BRAND_PAGE)


def extract_category_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the code and name of each category tab."""
    return brands.category_tabs(_pages(spark, data_dir, layouts.TAB_INDEX)).drop("kind")


def extract_brand_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the brand and tab code from each brand tile."""
    return brands.with_tab_code(_items(spark, data_dir, layouts.TAB_INDEX))


def extract_product_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ID and name from each product box on a tabbed site's brand page."""
    return _items(spark, data_dir, layouts.TAB_BRAND).drop("has_link")


def extract_embedded_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pack size from the HTML embedded in a JSON response."""
    responses = _pages(spark, data_dir, layouts.SPEC_REPLY)
    return select_pages(responses, layouts.SPEC_REPLY, *_PAGE_COLUMNS, "form", "state")


def extract_next_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the next-page URL from each grid and marketplace result page."""
    pages = _pages(spark, data_dir, *(kind.outline() for kind in paging.PAGED_KINDS))
    return paging.extract_next_link(pages).select(
        *_PAGE_COLUMNS, "kind", "state", "next_url"
    )


def extract_labelled_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the net content from the detail table of each marketplace product page."""
    return marketplace.extract_labelled_cell(read_table(spark, data_dir, "responses"))


def rewrite_share_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the viewer URL, file ID and download URL of each landing page's embedded flyer."""
    pages = _pages(spark, data_dir, layouts.FLYER_LANDING)
    links = urls.rewrite_share_link(col("share_link"), layouts.DOWNLOAD_URL)
    landing_pages = select_pages(pages, layouts.FLYER_LANDING, *_PAGE_COLUMNS)
    return landing_pages.withColumn("links", links).select(
        *_PAGE_COLUMNS, "share_link", "links.*"
    )


JSON_PRODUCT_RECORDS_SQL = """
    WITH replies AS (
        SELECT DISTINCT response_id, crawl_id,
               CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS records
        FROM responses WHERE kind = 'brand_products'
    )
    SELECT response_id, crawl_id, CAST(item_no AS INTEGER) AS item_no,
           record ->> 'brand_sub_category_name_zh' AS subcategory,
           record ->> 'name_zh' AS product, record ->> 'capacity' AS spec
    FROM replies, unnest(records) WITH ORDINALITY AS numbered(record, item_no)
"""


def explode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the product records of every brand API response, including superseded responses."""
    kind = layouts.BRAND_PRODUCTS
    responses = read_table(spark, data_dir, "responses").filter(
        col("kind") == kind.name
    )
    bodies = responses.select("response_id", "crawl_id", "body")
    return extract.explode_json_records(
        bodies, "body", kind.member, kind.fields
    ).distinct()


PAGES_WITH_RESULTS_SQL = """
    SELECT DISTINCT crawl_id, kind, url, form, fetched_at, response_id
    FROM responses
    WHERE kind = 'market_page' AND NOT coalesce(contains(body, '未有任何商品相符。'), false)
"""


def drop_empty_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketplace responses to parse, excluding no-results pages."""
    kind = layouts.MARKET_PAGE
    responses = read_table(spark, data_dir, "responses").filter(
        col("kind") == kind.name
    )
    non_empty_pages = extract.drop_empty_pages(responses, "body", kind.no_results)
    return non_empty_pages.select(*REQUEST_KEY, *RESPONSE_ORDER).distinct()


def _pages(spark: SparkSession, data_dir: str, *kinds: PageKind) -> DataFrame:
    return read_pages(read_table(spark, data_dir, "responses"), kinds)


def _items(spark: SparkSession, data_dir: str, kind: PageKind) -> DataFrame:
    return explode_page_items(_pages(spark, data_dir, kind), kind, *_PAGE_COLUMNS)
