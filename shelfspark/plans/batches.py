"""Parse the pages and write the outputs of one numbered batch of crawls. See ``run_all``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from shelfspark.operators.hot_groups import broadcast_if_small
from shelfspark.operators.shape import union_all
from shelfspark.plans import catalogs, flyers, frontier, listings
from shelfspark.plans.brands import build_brand_directory
from shelfspark.plans.layouts import FLYER, GRID, LAYOUTS, MARKETPLACE, PROMOS, Layout
from shelfspark.plans.pages import (
    page_buckets,
    read_pages,
    prefilter_responses,
    build_seed_requests,
)
from shelfspark.plans.paging import follow_pages
from shelfspark.schemas import (
    CATALOG,
    CATALOG_HEADERS,
    CRAWLS_SCHEMA,
    KEYWORD_RULES_SCHEMA,
    LISTING,
    LISTING_HEADERS,
    REQUEST_KEY,
    RESPONSE_ORDER,
)
from shelfspark.session import (
    SMALL_BATCH_CONF,
    SMALL_FILE_CONF,
    use_default_settings,
    run_concurrently,
)
from shelfspark.sources.buckets import bucket_count
from shelfspark.sources.csv_export import read_csv, write_partitioned_csv
from shelfspark.sources.landing import get_latest_responses
from shelfspark.sources.product_table import ParquetTable
from shelfspark.storage import (
    checkpoint,
    finish_interrupted_moves,
    is_published,
    list_names,
    publish_once,
    replace_partitions,
)

logger = logging.getLogger(__name__)

CLAIMS = "claimed_crawls"
RULES = "rules_used"
PAGES = "pages"
SEEN = "responses_seen"
PRODUCTS = "products"
LEARNED = "learned_rules"
RUN_LOG = "run_log"

# Outputs are partitioned by crawl id range. The partition value is the first id in the range.
RANGE_COLUMN = "crawls_from"

_EXPORTS = {
    "catalogs": (CATALOG, CATALOG_HEADERS),
    "listings": (LISTING, LISTING_HEADERS),
}

# Number of a site's brands or categories that are exported by the same task.
_ENTRIES_PER_FILE = 64


@dataclass(frozen=True)
class Batch:
    """The ``batch=<number>`` partitions in a run's output directory."""

    spark: SparkSession
    output_dir: str
    number: int

    def folder(self, output: str) -> str:
        """Return the path of one of the batch's outputs."""
        load = (
            self.products().loads(self.spark).find(self.number)
            if output == PRODUCTS
            else None
        )
        return (
            load.path() if load else f"{self.output_dir}/{output}/batch={self.number}"
        )

    def has(self, output: str) -> bool:
        """Return whether an output has been fully written."""
        if output == PRODUCTS:
            return self.products().loads(self.spark).find(self.number) is not None
        return is_published(self.spark, self.folder(output))

    def products(self) -> ParquetTable:
        """Return the product table, which stores each batch as one load."""
        return ParquetTable(
            f"{self.output_dir}/{PRODUCTS}", ("crawl_id",), (RANGE_COLUMN,)
        )

    def publish(self, output: str, write: Callable[[str], None]) -> None:
        """Write an output unless it is already published."""
        if publish_once(self.spark, self.folder(output), write):
            logger.info("wrote %s", self.folder(output))

    def publish_rows(self, output: str, rows: DataFrame, crawl_range: Column) -> None:
        """Write an output as Parquet partitioned by crawl range, unless already published."""
        # Rebalance so that each task does not write a small file to every partition.
        rebalanced = rows.withColumn(RANGE_COLUMN, crawl_range).hint(
            "rebalance", RANGE_COLUMN
        )
        self.publish(output, rebalanced.write.partitionBy(RANGE_COLUMN).parquet)

    def crawls(self) -> DataFrame:
        """Read the crawls claimed by this batch, including ``RANGE_COLUMN``."""
        return self.spark.read.schema(_with_range_field(CRAWLS_SCHEMA)).parquet(
            self.folder(CLAIMS)
        )

    def rules(self) -> DataFrame:
        """Read the snapshot of the rules taken when the batch started."""
        return self.spark.read.schema(KEYWORD_RULES_SCHEMA).parquet(self.folder(RULES))


@dataclass(frozen=True)
class _SharedInputs:
    """Inputs shared by the output writers."""

    crawls: DataFrame
    crawl_range: Column
    seeds: DataFrame
    responses: DataFrame
    pages: DataFrame
    rules: DataFrame
    brands: Callable[[], DataFrame]
    chains: Callable[[], DataFrame]
    grid_listings: Callable[[], DataFrame]


@dataclass(frozen=True)
class _Output:
    """One output of a batch. Sinks also define a reader that returns each row's ``crawl_id``."""

    name: str
    layouts: Sequence[Layout]
    write: Callable[[Batch, str, _SharedInputs], None]
    sink: str | None = None
    read: Callable[[SparkSession, str], DataFrame] | None = None


def complete_batch(
    batch: Batch,
    categories: DataFrame,
    responses: DataFrame,
    replaced: Mapping[Batch, list[int]],
) -> None:
    """Write the missing outputs of ``batch``, followed by its run log.

    Before the log is written, the batch's crawls are removed from the partitions of earlier
    batches listed in ``replaced``.
    """
    crawls = batch.crawls()
    summary = crawls.selectExpr(
        f"sort_array(collect_set({RANGE_COLUMN})) AS starts",
        "min(crawl_id) AS first_id",
        "max(crawl_id) AS last_id",
        *(f"bool_or(layout = '{layout.name}') AS {layout.name}" for layout in LAYOUTS),
    ).first()
    crawl_range = crawl_range_start(summary.starts)
    in_range = responses.filter(
        col("crawl_id").between(summary.first_id, summary.last_id)
    )
    responses = prefilter_responses(crawls, in_range)
    crawl_ids = broadcast_if_small(crawls.select("crawl_id"))
    batch.publish_rows(
        SEEN,
        get_page_response_ids(in_range.join(crawl_ids, "crawl_id", "left_semi")),
        crawl_range,
    )
    outputs = [
        output
        for output in _OUTPUTS
        if any(summary[layout.name] for layout in output.layouts)
    ]
    if pending := [output for output in outputs if not batch.has(output.name)]:
        _write_outputs(
            batch,
            pending,
            crawl_range,
            build_seed_requests(crawls, categories),
            responses,
        )
    cleanup_tasks = [
        partial(_remove_reprocessed_crawls, old, name, starts, crawl_ids, batch)
        for old, starts in replaced.items()
        for name in (*(output.name for output in outputs), SEEN, RUN_LOG)
    ]
    with use_default_settings(batch.spark, SMALL_FILE_CONF):
        run_concurrently(batch.spark, cleanup_tasks)
        run_log = _run_log(batch, crawls, [output for output in outputs if output.sink])
        batch.publish_rows(RUN_LOG, run_log, crawl_range)


def crawl_range_start(starts: Sequence[int]) -> Column:
    """Binary search the ascending ``starts`` for the largest value not above ``crawl_id``."""
    crawl_id = col("crawl_id")
    middle = len(starts) // 2
    if middle == 0:
        # Avoid a literal: Spark drops constant sort keys and may re-sort for the partitioned write.
        return least(crawl_id, lit(starts[0]))
    lower_half = when(crawl_id < starts[middle], crawl_range_start(starts[:middle]))
    return lower_half.otherwise(crawl_range_start(starts[middle:]))


def get_page_response_ids(responses: DataFrame) -> DataFrame:
    """Return the ``response_id`` of the latest response for each request."""
    return get_latest_responses(responses.select(*REQUEST_KEY, *RESPONSE_ORDER)).drop(
        "fetched_at"
    )


def _write_outputs(
    batch: Batch,
    outputs: Sequence[_Output],
    crawl_range: Column,
    seeds: DataFrame,
    responses: DataFrame,
) -> None:
    layouts = [
        layout
        for layout in LAYOUTS
        if any(layout in output.layouts for output in outputs)
    ]
    crawls = batch.crawls().drop(RANGE_COLUMN)
    rules = batch.rules()
    pages = load_or_parse_pages(batch, layouts, responses)
    brands = _lazy_checkpoint(lambda: build_brand_directory(crawls, pages))
    chains = _lazy_checkpoint(lambda: follow_pages(seeds, pages))
    grid_listings = _lazy_checkpoint(
        lambda: listings.listings_from_grid(chains(), pages, rules)
    )
    shared = _SharedInputs(
        crawls,
        crawl_range,
        seeds,
        responses,
        pages,
        rules,
        brands,
        chains,
        grid_listings,
    )
    run_concurrently(
        batch.spark,
        [partial(output.write, batch, output.name, shared) for output in outputs],
    )


def load_or_parse_pages(
    batch: Batch, layouts: Sequence[Layout], responses: DataFrame
) -> DataFrame:
    """Load the batch's pages for at least ``layouts``, parsing ``responses`` if not yet stored.

    The name of a pages directory encodes its bucket count and layouts.
    """
    finish_interrupted_moves(batch.spark, batch.folder(PAGES))
    required_layouts = {layout.name for layout in layouts}
    stored_name_parts = (
        name.split("-") for name in list_names(batch.spark, batch.folder(PAGES))
    )
    new_name_parts = [str(bucket_count(responses)), *sorted(required_layouts)]
    name_parts = next(
        (parts for parts in stored_name_parts if required_layouts.issubset(parts)),
        new_name_parts,
    )
    buckets = page_buckets(int(name_parts[0]))
    folder = f"{batch.folder(PAGES)}/{'-'.join(name_parts)}"
    pages = read_pages(responses, [kind for layout in layouts for kind in layout.kinds])
    with use_default_settings(batch.spark, SMALL_BATCH_CONF):
        publish_once(batch.spark, folder, partial(buckets.write, pages))
    return buckets.read(batch.spark, folder, pages.schema)


def _remove_reprocessed_crawls(
    old: Batch, output: str, starts: Sequence[int], redone: DataFrame, successor: Batch
) -> None:
    """Rewrite the given partitions of an earlier batch's output without the ``redone`` crawls."""
    spark, folder = old.spark, old.folder(output)

    def write_retained_rows(partition_paths: list[str], target: str) -> None:
        if output in _EXPORTS:
            columns, headers = _EXPORTS[output]
            rows = read_csv(
                spark, folder, _export_schema(columns), partition_paths, keep_empty=True
            )
            indexed = rows.withColumn("place", monotonically_increasing_id())
            retained = indexed.join(redone, "crawl_id", "left_anti")
            sorted_rows = retained.sortWithinPartitions(
                RANGE_COLUMN, "site", "place"
            ).select(*rows.columns)
            write_partitioned_csv(sorted_rows, target, headers, [RANGE_COLUMN, "site"])
        else:
            rows = spark.read.option("basePath", folder).parquet(*partition_paths)
            retained = rows.join(redone, "crawl_id", "left_anti").select(*rows.columns)
            retained.write.partitionBy(RANGE_COLUMN).parquet(target)

    partitions = [f"{RANGE_COLUMN}={start}" for start in starts]
    replace_partitions(
        spark, folder, partitions, f"by-batch-{successor.number}", write_retained_rows
    )


def _lazy_checkpoint(build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that builds and checkpoints a DataFrame on its first call."""
    lock = Lock()
    cached_checkpoint = cache(lambda: checkpoint(build()))

    def get() -> DataFrame:
        with lock:
            return cached_checkpoint()

    return get


def _run_log(batch: Batch, crawls: DataFrame, sinks: Sequence[_Output]) -> DataFrame:
    """Return the sink and the number of rows written for each crawl.

    Counts are read back from the sinks, so they are correct regardless of which run wrote them.
    """
    sink_col = lit(None).cast("string")
    count_inputs = [crawls.selectExpr("crawl_id", "0 AS rows")]
    for output in sinks:
        matches_layout = col("layout").isin([layout.name for layout in output.layouts])
        sink_col = when(matches_layout, output.sink).otherwise(sink_col)
        rows = output.read(batch.spark, batch.folder(output.name))
        count_inputs.append(rows.selectExpr("crawl_id", "1 AS rows"))
    counts = (
        union_all(count_inputs)
        .groupBy("crawl_id")
        .agg(F.sum("rows").alias("rows_written"))
    )
    crawl_sinks = crawls.select("crawl_id", "site", "layout", sink_col.alias("sink"))
    return crawl_sinks.join(counts, "crawl_id")


def _write_catalogs(batch: Batch, name: str, shared: _SharedInputs) -> None:
    rows = catalogs.build_combined_catalog(
        shared.brands(), shared.seeds, shared.pages, shared.rules
    )
    _write_export(batch, name, rows, catalogs.CATALOG_ORDER, shared)


def _write_listings(batch: Batch, name: str, shared: _SharedInputs) -> None:
    marketplace_listings = listings.listings_from_marketplace(
        shared.chains(), shared.pages, shared.rules
    )
    rows = union_all([marketplace_listings, shared.grid_listings()])
    _write_export(batch, name, rows, listings.LISTING_ORDER, shared)


def _write_export(
    batch: Batch, name: str, rows: DataFrame, order: list[str], shared: _SharedInputs
) -> None:
    """Write a CSV export partitioned by crawl range and site, with each file sorted by ``order``.

    Large sites are split across multiple tasks.
    """
    columns, headers = _EXPORTS[name]
    if "site" not in rows.columns:
        rows = rows.join(
            broadcast_if_small(shared.crawls.select("crawl_id", "site")), "crawl_id"
        )
    num_partitions = int(batch.spark.conf.get("spark.sql.shuffle.partitions"))
    partition_cols = [RANGE_COLUMN, "site"]
    export = (
        rows.withColumn(RANGE_COLUMN, shared.crawl_range)
        .repartition(
            num_partitions, *partition_cols, expr(f"{order[1]} DIV {_ENTRIES_PER_FILE}")
        )
        .sortWithinPartitions(*partition_cols, *order)
        .select(*columns.names, "crawl_id", *partition_cols)
    )
    batch.publish(
        name,
        lambda folder: write_partitioned_csv(export, folder, headers, partition_cols),
    )


def _write_products(batch: Batch, _name: str, shared: _SharedInputs) -> None:
    promos = listings.listings_from_promos(shared.seeds, shared.pages, shared.rules)
    rows = listings.build_product_rows(promos).withColumn(
        RANGE_COLUMN, shared.crawl_range
    )
    batch.products().append(rows, listings.LISTING_ORDER, batch.number)


def _write_flyers(batch: Batch, name: str, shared: _SharedInputs) -> None:
    archive_dir = f"{batch.output_dir}/{name}"
    manifest = flyers.collect_flyers(
        shared.crawls, shared.pages, shared.responses, archive_dir
    )
    batch.publish_rows(name, manifest, shared.crawl_range)


def _write_learned_rules(batch: Batch, name: str, shared: _SharedInputs) -> None:
    learned_rules = listings.get_learned_rules_by_crawl(
        shared.grid_listings(), shared.rules
    )
    batch.publish_rows(name, learned_rules, shared.crawl_range)


def _write_quarantine(batch: Batch, name: str, shared: _SharedInputs) -> None:
    chains, brands = shared.chains(), shared.brands()
    required_requests = frontier.build_required_requests(
        shared.crawls, shared.seeds, chains, brands, shared.pages
    )
    batch.publish_rows(
        name,
        frontier.find_crawl_problems(required_requests, shared.pages),
        shared.crawl_range,
    )


def _with_range_field(columns: StructType) -> StructType:
    return StructType([*columns]).add(RANGE_COLUMN, "long")


def _export_schema(columns: StructType) -> StructType:
    return _with_range_field(StructType([*columns, CRAWLS_SCHEMA["crawl_id"]])).add(
        CRAWLS_SCHEMA["site"]
    )


def _export_reader(columns: StructType) -> Callable[[SparkSession, str], DataFrame]:
    return lambda spark, folder: read_csv(spark, folder, _export_schema(columns))


def _read_products(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("crawl_id BIGINT").parquet(folder)


def _read_flyer_files(spark: SparkSession, folder: str) -> DataFrame:
    manifest = spark.read.schema("crawl_id BIGINT, sha256 STRING").parquet(folder)
    return manifest.filter("sha256 IS NOT NULL")


_OUTPUTS = [
    _Output(
        "catalogs",
        catalogs.CATALOG_LAYOUTS,
        _write_catalogs,
        "csv",
        _export_reader(CATALOG),
    ),
    _Output(
        "listings", [GRID, MARKETPLACE], _write_listings, "csv", _export_reader(LISTING)
    ),
    _Output(PRODUCTS, [PROMOS], _write_products, "table", _read_products),
    _Output("flyers", [FLYER], _write_flyers, "file", _read_flyer_files),
    _Output(LEARNED, [GRID], _write_learned_rules),
    _Output("quarantine", LAYOUTS, _write_quarantine),
]
