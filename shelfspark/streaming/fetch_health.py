"""Hourly fetch metrics per site, updated incrementally while crawls run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from shelfspark.storage import list_partition_numbers, publish_once
from shelfspark.streaming.arrivals import start

_KEY = ["site", "hour_start"]
_METRIC_COLUMNS = ["responses", "failures", "total_bytes", "late"]
_STORED_SCHEMA = """
    site STRING, hour_start TIMESTAMP_NTZ,
    responses BIGINT, failures BIGINT, total_bytes BIGINT, late BIGINT
"""
_BATCHES_PER_SNAPSHOT = 50


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Aggregate ``responses``, ``failures``, ``total_bytes`` and ``late`` by site and fetch hour.

    Duplicate deliveries of a response are counted once. A response is late if it landed more than
    an hour after it was fetched.
    """
    return _sum_metrics(_deduplicate_responses(responses))


def monitor_fetch_health(
    responses: DataFrame, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``compute_hourly_health`` metrics for a response stream in ``table_dir``.

    Each micro-batch idempotently writes one partition with its deltas for the affected hours.
    Periodically a batch writes a full snapshot instead, after which older partitions are no longer
    read. The checkpoint is stored in ``table_dir``, so a restart resumes in sync with the table.

    There is no watermark because responses can land days late and must still be counted. The state
    holds a few numbers per response and always uses RocksDB, regardless of the session default.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark, metrics = batch_df.sparkSession, batch_df
        if batch_id > 0 and _is_snapshot_batch(batch_id):
            metrics = metrics.unionByName(read_fetch_health(spark, table_dir))
        if not publish_once(
            spark, f"{table_dir}/batch={batch_id}", _sum_metrics(metrics).write.parquet
        ):
            # A replayed batch must still be evaluated, or its state would not be committed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        _deduplicate_responses(responses)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )
    return start(responses.sparkSession, writer, f"{table_dir}/_checkpoint", every)


def read_fetch_health(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the current metrics by summing the latest snapshot and all subsequent deltas."""
    batch_ids = list_partition_numbers(spark, table_dir, "batch")
    snapshot_id = max(filter(_is_snapshot_batch, batch_ids), default=0)
    paths = [
        f"{table_dir}/batch={batch_id}"
        for batch_id in batch_ids
        if batch_id >= snapshot_id
    ]
    return _sum_metrics(spark.read.schema(_STORED_SCHEMA).parquet(*paths))


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Return one metrics row per response; a stream emits it only in the first batch it appears in.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle.
    ``batch_time`` is the micro-batch timestamp, which is unchanged when a batch is replayed.
    """
    metrics = responses.selectExpr(
        "response_id",
        "site",
        # Avoid ``date_trunc``, which is affected by the session time zone and its DST gaps.
        "make_timestamp_ntz(year(fetched_at), month(fetched_at), day(fetched_at),"
        " hour(fetched_at), 0, 0) AS hour_start",
        "1L AS responses",
        "bigint(http_status IS DISTINCT FROM 200) AS failures",
        "coalesce(octet_length(body), 0L) + coalesce(octet_length(content), 0L) AS total_bytes",
        "bigint(landed_at > fetched_at + INTERVAL 1 HOUR) AS late",
    )
    grouped = metrics.withColumn("batch_time", current_timestamp()).groupBy(
        *metrics.columns
    )
    flagged = grouped.agg(expr("min(batch_time) = max(batch_time) AS is_first"))
    return flagged.filter("is_first").select(*_KEY, *_METRIC_COLUMNS)


def _sum_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(*_KEY).agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )


def _is_snapshot_batch(batch_id: int) -> bool:
    return batch_id % _BATCHES_PER_SNAPSHOT == 0
