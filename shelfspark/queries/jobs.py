"""Per-layout jobs that transform landed responses into catalogs, listings and flyers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import keyed
from shelfspark.plans import (
    brands,
    catalogs,
    exports,
    flyers,
    layouts,
    listings,
    run_all,
)
from shelfspark.plans.page_kinds import PageKind
from shelfspark.plans.pages import explode_page_items, store_pages
from shelfspark.plans.paging import follow_pages
from shelfspark.queries.crawling import seed_requests
from shelfspark.schemas import LOAD_ROW_SCHEMA, REQUEST_KEY
from shelfspark.session import SMALL_BATCH_CONF, use_default_settings
from shelfspark.sources.product_table import ParquetTable
from shelfspark.sources.tables import read_table
from shelfspark.storage import scratch_folder


def run_all_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layouts: Sequence[str] | None = None,
) -> DataFrame:
    """Process each crawl with its layout's job, write to its sink, and return the run log."""
    folder = output_dir or scratch_folder(spark, "all-sources")
    return run_all.Run(spark, data_dir, folder).process_new_crawls(layouts)


def export_per_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite each source's CSV in ``exports`` with its latest crawl and return the records."""
    folder = f"{output_dir or scratch_folder(spark, 'exports')}/exports"
    tables = (read_table(spark, data_dir, name) for name in run_all.INPUT_TABLES)
    exports.export_newest_crawls(*tables, folder)
    return exports.read_exports(spark, folder)


def brand_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each manufacturer's brands in site order, with category and product-list URL."""
    pages = _load_pages(spark, data_dir, brands.DIRECTORY_KINDS)
    directory = brands.build_brand_directory(_read_crawls(spark, data_dir), pages)
    return directory.select("crawl_id", "entry_no", "category", "brand", "url")


def join_categories_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each brand API's categories to their brands, keeping one row per empty category."""
    pages = _load_pages(spark, data_dir, layouts.BRAND_API.entry)
    category_items = explode_page_items(pages, layouts.CATEGORY_LIST, "crawl_id")
    brand_items = explode_page_items(pages, layouts.BRAND_LIST, "crawl_id")
    return brands.join_categories_brands(
        category_items.withColumnRenamed("item_no", "category_no"),
        brand_items.withColumnRenamed("item_no", "brand_no"),
    )


def lookup_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each brand tile's category by tab code. Unmatched tiles get a null category."""
    pages = _load_pages(spark, data_dir, [layouts.TAB_INDEX])
    tiles = brands.with_tab_code(
        explode_page_items(pages, layouts.TAB_INDEX, *REQUEST_KEY)
    )
    tabs = brands.category_tabs(pages).drop("item_no")
    return keyed.lookup_code(
        tiles, tabs, [*REQUEST_KEY, "code"], on_missing="keep"
    ).drop("kind")


def catalog_from_brand_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build catalogs for manufacturers with JSON endpoints for categories, brands and products."""
    pages = _load_pages(spark, data_dir, layouts.BRAND_API.kinds)
    directory = brands.api_brands(_read_crawls(spark, data_dir), pages)
    return catalogs.catalog_from_brand_api(directory, pages)


def catalog_from_tabbed_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build catalogs for manufacturers that show brand tiles under category tabs."""
    pages = _load_pages(spark, data_dir, layouts.TABBED.kinds)
    directory = brands.tabbed_brands(_read_crawls(spark, data_dir), pages)
    return catalogs.catalog_from_tabbed_site(directory, pages)


def catalog_from_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build catalogs for manufacturers whose own shop lists products in JSON collections."""
    pages = _load_pages(spark, data_dir, layouts.COLLECTIONS.kinds)
    return catalogs.catalog_from_collections(seed_requests(spark, data_dir), pages)


def catalog_from_brand_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build keyword-classified catalogs for manufacturers with one page per brand."""
    pages = _load_pages(spark, data_dir, layouts.BRAND_PAGES.kinds)
    directory = brands.indexed_brands(_read_crawls(spark, data_dir), pages)
    return catalogs.catalog_from_brand_pages(
        directory, pages, _read_rules(spark, data_dir)
    )


def union_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the catalogs of all manufacturers."""
    kinds = [kind for layout in catalogs.CATALOG_LAYOUTS for kind in layout.kinds]
    pages = _load_pages(spark, data_dir, kinds)
    directory = brands.build_brand_directory(_read_crawls(spark, data_dir), pages)
    seeds = seed_requests(spark, data_dir)
    return catalogs.build_combined_catalog(
        directory, seeds, pages, _read_rules(spark, data_dir)
    )


def listings_from_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build grid retailer listings with category and brand, learning brands crawl by crawl."""
    pages = _load_pages(spark, data_dir, layouts.GRID.kinds)
    page_chains = follow_pages(seed_requests(spark, data_dir), pages)
    return listings.listings_from_grid(page_chains, pages, _read_rules(spark, data_dir))


def listings_from_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build promotion listings with category, brand, pack size and an integer price."""
    pages = _load_pages(spark, data_dir, layouts.PROMOS.kinds)
    seeds = seed_requests(spark, data_dir)
    return listings.listings_from_promos(seeds, pages, _read_rules(spark, data_dir))


def listings_from_marketplace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build marketplace shop listings, deduplicating products within each crawl."""
    pages = _load_pages(spark, data_dir, layouts.MARKETPLACE.kinds)
    page_chains = follow_pages(seed_requests(spark, data_dir), pages)
    return listings.listings_from_marketplace(
        page_chains, pages, _read_rules(spark, data_dir)
    )


def load_promo_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append promotions in tracked categories to the ``products`` table and return the table."""
    table = ParquetTable(
        f"{output_dir or scratch_folder(spark, 'promotions')}/products"
    )
    product_rows = listings.build_product_rows(listings_from_promos(spark, data_dir))
    with use_default_settings(spark, SMALL_BATCH_CONF):
        table.append(product_rows, listings.LISTING_ORDER)
    return table.read(spark).select("id", *LOAD_ROW_SCHEMA.names)


def flyer_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each retailer's flyer, report the incomplete ones, and return the manifest."""
    pages = _load_pages(spark, data_dir, layouts.FLYER.kinds)
    responses = read_table(spark, data_dir, "responses")
    folder = output_dir or scratch_folder(spark, "flyers")
    return flyers.archive_flyers(
        _read_crawls(spark, data_dir), pages, responses, folder
    )


def _read_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawls")


def _read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyword_rules")


def _load_pages(
    spark: SparkSession, data_dir: str, kinds: Sequence[PageKind]
) -> DataFrame:
    return store_pages(read_table(spark, data_dir, "responses"), kinds)
