"""The brands that manufacturers list, each with the request for its products.

Three layouts list brands, each in its own way. All give the crawl's columns, ``entry_no`` in the
site's order, ``category``, ``brand`` and the request. A crawl's entries come from one or two
pages, so the windows that number them stay page-sized however large the crawl is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfspark.operators.extract import explode_items
from shelfspark.operators.keyed import dedup_last_wins, lookup_code
from shelfspark.operators.shape import union_all
from shelfspark.plans import layouts
from shelfspark.plans.page_kinds import PageKind
from shelfspark.plans.pages import (
    build_requests,
    select_crawls,
    join_page_items,
    select_pages,
)
from shelfspark.schemas import REQUEST_KEY

DIRECTORY_KINDS = [
    *layouts.BRAND_API.entry,
    *layouts.TABBED.entry,
    *layouts.BRAND_PAGES.entry,
]


def build_brand_directory(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """The brands of all three layouts. A crawl whose list is missing or broken has none."""
    return union_all(
        read(crawls, pages) for read in (api_brands, tabbed_brands, indexed_brands)
    )


def api_brands(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Brands by category, from two JSON lists. A brand without an id has no URL."""
    sites = select_crawls(crawls, layouts.BRAND_API)
    brand_lists = build_requests(sites, layouts.BRAND_LIST)
    # Without its brand list a crawl would seem to have nothing but empty categories.
    complete = brand_lists.join(
        pages.filter("state = 'read'"), REQUEST_KEY, "left_semi"
    )
    categories = join_page_items(
        build_requests(complete, layouts.CATEGORY_LIST), pages, layouts.CATEGORY_LIST
    )
    brands = join_page_items(brand_lists, pages, layouts.BRAND_LIST).selectExpr(
        "crawl_id", "category", "brand", "brand_id", "item_no AS brand_no"
    )
    pairs = join_categories_brands(categories, brands)
    return _build_directory_entries(pairs, layouts.BRAND_PRODUCTS, "item_no, brand_no")


def join_categories_brands(categories: DataFrame, brands: DataFrame) -> DataFrame:
    """Each category with its brands, or with nulls. Brands of unlisted categories drop out."""
    return categories.join(brands, ["crawl_id", "category"], "left")


def tabbed_brands(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Brands from tiles. A repeated brand keeps its first place and its last category."""
    index = build_requests(select_crawls(crawls, layouts.TABBED), layouts.TAB_INDEX)
    tiles = with_tab_code(join_page_items(index, pages, layouts.TAB_INDEX))
    tabs = category_tabs(pages).drop("item_no")
    under_tabs = lookup_code(tiles, tabs, [*REQUEST_KEY, "code"], on_missing="skip")
    brands = dedup_last_wins(under_tabs, ["crawl_id", "brand"], "item_no")
    return _build_directory_entries(brands, layouts.TAB_BRAND, "item_no")


def category_tabs(pages: DataFrame) -> DataFrame:
    """Each index page's tab codes with their ``category``, the last one if a code repeats."""
    index = select_pages(pages, layouts.TAB_INDEX, *REQUEST_KEY).drop("items")
    tabs = explode_items(index, "tabs").filter("code != ''")
    return dedup_last_wins(tabs, [*REQUEST_KEY, "code"], "item_no")


def with_tab_code(tiles: DataFrame) -> DataFrame:
    """Replace a tile's ``classes`` by the last of them, the ``code`` of its tab."""
    return tiles.selectExpr("* EXCEPT (classes)", "try_element_at(classes, -1) AS code")


def indexed_brands(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Brands from an index page that has no categories."""
    index = build_requests(
        select_crawls(crawls, layouts.BRAND_PAGES), layouts.BRAND_INDEX
    )
    tiles = join_page_items(index, pages, layouts.BRAND_INDEX).selectExpr(
        "*", "string(null) AS category"
    )
    return _build_directory_entries(tiles, layouts.BRAND_PAGE, "item_no")


def _build_directory_entries(
    brands: DataFrame, products: PageKind, order: str
) -> DataFrame:
    return build_requests(brands, products).selectExpr(
        *REQUEST_KEY,
        "company",
        "base_url",
        f"row_number() OVER (PARTITION BY crawl_id ORDER BY {order}) AS entry_no",
        "category",
        "brand",
    )
