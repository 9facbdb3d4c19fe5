"""Resumable pipeline entry point: run each crawl through its layout's job and write to its sink.

A run claims all unclaimed crawls in numbered batches and writes a ``batch=N`` partition per batch
to each of these outputs::

    claimed_crawls   Parquet   the crawls in the batch
    rules_used       Parquet   a snapshot of the batch's initial rules, reused on restart
    responses_seen   Parquet   the response selected for each request at processing time
    pages            Parquet   the parsed pages, stored to avoid reparsing on restart
    catalogs         CSV       the four manufacturer layouts, partitioned by site
    listings         CSV       grid and marketplace crawls, partitioned by site
    products         Parquet   the product table, from promotion crawls
    flyers           Parquet   the flyer archive manifest; all batches share the archive's files
    learned_rules    Parquet   the brand rules learned from grid crawls
    quarantine       Parquet   missing, broken and failed pages, and invalid items
    run_log          Parquet   each crawl's row count in its sink after the write

Each partition is published atomically, with the run log last. A restart skips batches that are in
the run log, as well as the existing outputs of an incomplete batch. On object stores, where folder
moves are not atomic, it first completes any interrupted move.

A crawl is processed with the responses that have landed so far. If its pages are refetched,
reprocessing claims it again and moves its rows to the new batch. Within ``batch=N``, rows are
partitioned by crawl id range (``crawls_from=K``), so only that crawl's range is rewritten without
its rows. The old partition is moved to ``_replaced``, which readers skip.

``export_sources`` maintains an ``exports`` folder alongside these (see the ``exports`` module) and
records the crawls exported from each batch in ``exported_crawls``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx
from pyspark.sql.types import StructType

from shelfspark.plans import exports
from shelfspark.plans.batches import (
    CLAIMS,
    LEARNED,
    RANGE_COLUMN,
    RULES,
    RUN_LOG,
    SEEN,
    Batch,
    complete_batch,
    get_page_response_ids,
    load_or_parse_pages,
    crawl_range_start,
)
from shelfspark.plans.dictionaries import (
    select_adoptable_crawl_rules,
    append_adopted_rules,
)
from shelfspark.schemas import CRAWLS_SCHEMA
from shelfspark.sources.tables import validate_tables, read_table
from shelfspark.storage import (
    checkpoint,
    finish_interrupted_moves,
    list_partition_numbers,
)

INPUT_TABLES = ["crawls", "crawl_categories", "responses", "keyword_rules"]
RUN_LOG_SCHEMA = (
    "crawl_id BIGINT, site STRING, layout STRING, sink STRING, rows_written BIGINT"
)

# Limits the work lost when a run is interrupted.
CRAWLS_PER_BATCH = 5_000_000

# Crawls per range partition. Reprocessing one crawl rewrites its whole partition.
CRAWLS_PER_RANGE = 10_000

LEARNED_SCHEMA = "crawl_id BIGINT, priority BIGINT, keyword STRING"
_REPROCESS_CLAIM_SCHEMA = """
    crawl_id BIGINT, refetched BIGINT, rows_before BIGINT, earlier_batch INT, earlier_range BIGINT
"""
_EXPORTED_CRAWLS = "exported_crawls"
_BATCH_AND_RANGE_PATTERN = "=([0-9]+)/[^/]+=(-?[0-9]+)/[^/]+$"


@dataclass(frozen=True)
class Run:
    """Runs the jobs for all layouts, reading one input folder and writing to one output folder.

    Attributes:
        input_dir: the folder containing ``INPUT_TABLES``, whose schemas are validated.
        output_dir: the folder described in the module docstring. Only one run may use it at a time.
        rules: a rule table to use instead of ``keyword_rules``.
        adopt: whether to also apply the brand rules learned by earlier runs.
        responses: the responses to use instead of the ``responses`` table.
        crawls_per_range: the approximate number of crawls per range partition in each output.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    rules: DataFrame | None = None
    adopt: bool = False
    responses: DataFrame | None = None
    crawls_per_range: int = CRAWLS_PER_RANGE

    def process_new_crawls(
        self,
        layouts: Sequence[str] | None = None,
        crawls_per_batch: int = CRAWLS_PER_BATCH,
    ) -> DataFrame:
        """Resume any interrupted batches, process the new crawls, and return the run log.

        ``layouts`` filters both the new crawls and the returned log; the default is all layouts. A
        crawl whose layout has no job is logged without a sink.
        """
        layout_filter = lit(True) if layouts is None else col("layout").isin(*layouts)
        self._resume()
        claimed = self._read(CLAIMS, CRAWLS_SCHEMA)
        new_crawls = (
            self._table("crawls")
            .filter(layout_filter)
            .join(claimed, "crawl_id", "left_anti")
        )
        # Claim every batch before any of them learns new rules, so they all use the same rules.
        for batch in [
            self._claim(chunk)
            for chunk in _split_by_id_range(new_crawls, crawls_per_batch)
        ]:
            self._finish(batch)
        return self._read(RUN_LOG, RUN_LOG_SCHEMA).filter(layout_filter)

    def redo_refetched_crawls(self) -> DataFrame:
        """Reprocess only the crawls in which a request now resolves to a different response.

        Returns:
            Every processed crawl with its ``sink``, its ``refetched`` request count, a ``redone``
            flag, and its sink row counts before and after. A repeated call reprocesses nothing.
        """
        completed_batches = self._resume()
        current_responses = get_page_response_ids(self._responses())
        refetch_counts = (
            current_responses.join(
                self._read(SEEN, current_responses.schema),
                current_responses.columns,
                "left_anti",
            )
            .groupBy("crawl_id")
            .agg(F.count("*").alias("refetched"))
        )
        run_log = self._read(RUN_LOG, RUN_LOG_SCHEMA).selectExpr(
            "crawl_id",
            "rows_written AS rows_before",
            f"int(regexp_extract(_metadata.file_path, '{_BATCH_AND_RANGE_PATTERN}', 1)) earlier_batch",
            f"bigint(regexp_extract(_metadata.file_path, '{_BATCH_AND_RANGE_PATTERN}', 2)) earlier_range",
        )
        changed_crawls = self._table("crawls").join(refetch_counts, "crawl_id")
        to_reprocess = checkpoint(changed_crawls.join(run_log, "crawl_id"))
        if not to_reprocess.isEmpty():
            completed_batches.append(self._finish(self._claim(to_reprocess)))

        reprocessed = self._read(
            CLAIMS, _REPROCESS_CLAIM_SCHEMA, completed_batches
        ).filter("refetched IS NOT NULL")
        totals = reprocessed.groupBy("crawl_id").agg(
            expr("sum(refetched) AS refetched"),
            expr("min_by(rows_before, earlier_batch) AS rows_before"),
        )
        return (
            self._read(RUN_LOG, RUN_LOG_SCHEMA)
            .join(totals, "crawl_id", "left")
            .selectExpr(
                "crawl_id",
                "sink",
                "coalesce(refetched, 0) AS refetched",
                "refetched IS NOT NULL AS redone",
                "coalesce(rows_before, rows_written) AS rows_before",
                "rows_written AS rows_after",
            )
        )

    def export_sources(self) -> str:
        """Update each source's sorted CSV export to its latest claimed crawl and return the folder.

        Exports use the pages and rules stored by the crawl's batch, so no response body is reread
        and the rows match the sinks. Only sources with a newer or reprocessed crawl are written.
        Interrupted batches are completed first, and an interrupted export is rerun.
        """
        self._resume()
        export_dir = f"{self.output_dir}/exports"
        if not (
            pending_batches := [
                batch for batch in self._batches() if not batch.has(_EXPORTED_CRAWLS)
            ]
        ):
            return export_dir
        latest_crawls = checkpoint(
            exports.get_latest_crawl_per_source(self._read(CLAIMS, CRAWLS_SCHEMA))
        )
        categories = self._table("crawl_categories")
        for batch in pending_batches:
            run_log = self._read(RUN_LOG, RUN_LOG_SCHEMA, [batch])
            to_export = checkpoint(latest_crawls.join(run_log, "crawl_id", "left_semi"))
            if not to_export.isEmpty():
                pages = load_or_parse_pages(
                    batch, exports.EXPORTED_LAYOUTS, self._responses()
                )
                exports.export_parsed_crawls(
                    to_export, categories, pages, batch.rules(), export_dir
                )
            batch.publish(_EXPORTED_CRAWLS, to_export.write.parquet)
        return export_dir

    def _resume(self) -> list[Batch]:
        """Validate the input tables and complete any interrupted batches, in order."""
        validate_tables(self.spark, self.input_dir, INPUT_TABLES)
        finish_interrupted_moves(self.spark, f"{self.output_dir}/{CLAIMS}")
        interrupted = [
            self._fix_rules(batch)
            for batch in self._batches()
            if not batch.has(RUN_LOG)
        ]
        return [self._finish(batch) for batch in interrupted]

    def _claim(self, crawls: DataFrame) -> Batch:
        batch_number = max((batch.number for batch in self._batches()), default=0) + 1
        batch = Batch(self.spark, self.output_dir, batch_number)
        crawl_range = crawl_range_start(
            _get_range_starts(crawls, self.crawls_per_range)
        )
        batch.publish(
            CLAIMS, crawls.withColumn(RANGE_COLUMN, crawl_range).write.parquet
        )
        return self._fix_rules(batch)

    def _fix_rules(self, batch: Batch) -> Batch:
        batch.publish(
            RULES, lambda folder: self._rules_in_force().write.parquet(folder)
        )
        return batch

    def _finish(self, batch: Batch) -> Batch:
        old_partitions = self._read(CLAIMS, _REPROCESS_CLAIM_SCHEMA, [batch])[
            "earlier_batch", "earlier_range"
        ]
        ranges_to_replace = defaultdict(list)
        for batch_number, range_start in old_partitions.dropna().distinct().collect():
            ranges_to_replace[Batch(self.spark, self.output_dir, batch_number)].append(
                range_start
            )
        complete_batch(
            batch, self._table("crawl_categories"), self._responses(), ranges_to_replace
        )
        return batch

    def _rules_in_force(self) -> DataFrame:
        rules = self._table("keyword_rules") if self.rules is None else self.rules
        if not self.adopt:
            return rules
        learned_rules = self._read(LEARNED, LEARNED_SCHEMA)
        return append_adopted_rules(
            rules,
            select_adoptable_crawl_rules(rules, learned_rules, self._table("crawls")),
        )

    def _batches(self) -> list[Batch]:
        batch_numbers = list_partition_numbers(
            self.spark, f"{self.output_dir}/{CLAIMS}", "batch"
        )
        return [Batch(self.spark, self.output_dir, number) for number in batch_numbers]

    def _read(
        self,
        output: str,
        schema: StructType | str,
        batches: Sequence[Batch] | None = None,
    ) -> DataFrame:
        batches = self._batches() if batches is None else batches
        folders = (batch.folder(output) for batch in batches if batch.has(output))
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _responses(self) -> DataFrame:
        return self._table("responses") if self.responses is None else self.responses

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.input_dir, name)


def _split_by_id_range(crawls: DataFrame, target_size: int) -> list[DataFrame]:
    """Split ``crawls`` into id ranges of about ``target_size`` crawls.

    Splitting by id range lets each batch skip the other batches' responses.
    """
    starts = _get_range_starts(crawls, target_size)
    ends = [start - 1 for start in starts[1:]] + [2**63 - 1]
    return [
        crawls.filter(col("crawl_id").between(*bounds)) for bounds in zip(starts, ends)
    ]


def _get_range_starts(crawls: DataFrame, target_size: int) -> list[int]:
    """Return the sorted lower bounds of id ranges holding about ``target_size`` crawls each."""
    count, min_id = crawls.agg(F.count("*"), F.min("crawl_id")).first()
    if count <= target_size:
        return [min_id] if count else []
    num_ranges = ceil(count / target_size)
    quantiles = [(i * count // num_ranges + 0.5) / count for i in range(1, num_ranges)]
    return sorted(
        {min_id, *crawls.agg(percentile_approx("crawl_id", quantiles)).first()[0]}
    )
