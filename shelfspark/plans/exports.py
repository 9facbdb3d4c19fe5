"""Export the latest crawl of each source, identified by layout and site, to CSV.

Each export is a ``layout=<layout>/site=<site>`` partition. Its files, ordered by file number, hold
the rows in page order, and each has a header. Large sources are split across multiple tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfspark.operators.hot_groups import broadcast_if_small
from shelfspark.operators.keyed import keep_latest
from shelfspark.operators.ordered import number_rows
from shelfspark.operators.shape import union_all
from shelfspark.plans import catalogs, listings
from shelfspark.plans.brands import build_brand_directory
from shelfspark.plans.layouts import GRID, MARKETPLACE, Layout
from shelfspark.plans.pages import prefilter_responses, build_seed_requests, store_pages
from shelfspark.plans.paging import follow_pages
from shelfspark.schemas import CATALOG, CATALOG_HEADERS, LISTING, LISTING_HEADERS
from shelfspark.sources.csv_export import read_csv, write_csv_per_group
from shelfspark.storage import checkpoint, list_names, publish_once, swap_folder

_SOURCE_KEY = ["layout", "site"]
_LISTING_LAYOUTS = [GRID, MARKETPLACE]
EXPORTED_LAYOUTS = [*catalogs.CATALOG_LAYOUTS, *_LISTING_LAYOUTS]

ROWS_PER_FILE = 1_000_000


def get_latest_crawl_per_source(crawls: DataFrame) -> DataFrame:
    """Return the most recently started crawl for each source with an exported layout."""
    return keep_latest(
        crawls.filter(_has_layout(EXPORTED_LAYOUTS)),
        _SOURCE_KEY,
        ["started_at", "crawl_id"],
    )


def export_newest_crawls(
    crawls: DataFrame,
    categories: DataFrame,
    responses: DataFrame,
    rules: DataFrame,
    export_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Export the latest crawl of every source in ``crawls``, even if it has no rows.

    Other exports are left unchanged. Replaced exports move to ``_replaced``, which readers skip.
    """
    latest_crawls = checkpoint(get_latest_crawl_per_source(crawls))
    kinds = [kind for layout in EXPORTED_LAYOUTS for kind in layout.kinds]
    pages = store_pages(prefilter_responses(latest_crawls, responses), kinds)
    export_parsed_crawls(
        latest_crawls, categories, pages, rules, export_dir, rows_per_file
    )


def export_parsed_crawls(
    latest_crawls: DataFrame,
    categories: DataFrame,
    pages: DataFrame,
    rules: DataFrame,
    export_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Export one crawl per source from parsed, stored ``pages``. See ``export_newest_crawls``."""
    spark = latest_crawls.sparkSession
    seeds = build_seed_requests(latest_crawls, categories)
    chains = checkpoint(follow_pages(seeds, pages))
    catalog = catalogs.build_combined_catalog(
        build_brand_directory(latest_crawls, pages), seeds, pages, rules
    )
    listing_builders = (listings.listings_from_grid, listings.listings_from_marketplace)
    listing = union_all(build(chains, pages, rules) for build in listing_builders).drop(
        "site"
    )
    sources = broadcast_if_small(latest_crawls.select("crawl_id", *_SOURCE_KEY))

    def write_exports(target: str) -> None:
        for rows, layouts, order_by, headers in (
            (
                catalog,
                catalogs.CATALOG_LAYOUTS,
                catalogs.CATALOG_ORDER,
                CATALOG_HEADERS,
            ),
            (listing, _LISTING_LAYOUTS, listings.LISTING_ORDER, LISTING_HEADERS),
        ):
            groups = latest_crawls.filter(_has_layout(layouts)).select(*_SOURCE_KEY)
            with_source = rows.join(sources, "crawl_id")
            write_csv_per_group(
                with_source, groups, order_by, headers, target, rows_per_file
            )

    if not publish_once(spark, export_dir, write_exports):
        swap_dir = f"{export_dir}/_replaced/{uuid.uuid4().hex}"
        publish_once(spark, f"{swap_dir}/new", write_exports)
        for layout in EXPORTED_LAYOUTS:
            for site_dir in list_names(spark, f"{swap_dir}/new/layout={layout.name}"):
                partition = f"layout={layout.name}/{site_dir}"
                swap_folder(
                    spark,
                    f"{swap_dir}/new/{partition}",
                    f"{export_dir}/{partition}",
                    f"{swap_dir}/old/{partition}",
                )


def read_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read all exported records with ``site``, ``layout`` and ``line_no``.

    Empty and missing fields are returned as null.
    """
    fields_ddl = ", ".join(f"_{index} STRING" for index in range(len(LISTING)))
    # Each file is read sequentially by a single task, so these ids preserve its row order.
    position_expr = """
        array(bigint(regexp_extract(_metadata.file_name, '^part-([0-9]+)')),
              bigint(regexp_extract(_metadata.file_name, 'c([0-9]+)[.]csv$')),
              monotonically_increasing_id()) AS place
    """
    records = read_csv(spark, export_dir, f"{fields_ddl}, layout STRING, site STRING")
    indexed = records.selectExpr("*", position_expr).fillna("", ["site"])
    return number_rows(indexed, _SOURCE_KEY, ["place"], "line_no").select(
        "site",
        "layout",
        "line_no",
        *map(
            _export_column,
            ["category", "subcategory", "company", "manufacturer", "brand"],
        ),
        _export_column("name", "product", "product_name"),
        *map(_export_column, ["spec", "price", "promo", "request_url"]),
    )


def _export_column(name: str, *spellings: str) -> Column:
    """Resolve a column by its position in the catalog or listing schema, depending on layout."""

    def resolve_column(columns: Sequence[str]) -> Column:
        positions = [
            index
            for index, column in enumerate(columns)
            if column in (name, *spellings)
        ]
        return col(f"_{positions[0]}") if positions else lit(None)

    listing_col = when(_has_layout(_LISTING_LAYOUTS), resolve_column(LISTING.names))
    return listing_col.otherwise(resolve_column(CATALOG.names)).alias(name)


def _has_layout(layouts: Sequence[Layout]) -> Column:
    return col("layout").isin([layout.name for layout in layouts])
