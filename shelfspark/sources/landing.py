"""Ingest a fetcher's landing folder into a table of the latest response for each request.

Folder layout::

    lines/    JSON lines or Parquet with the columns of ``responses``, and ``content_bytes``
    files/    ``<response_id>.bin`` for each response that has ``content_bytes`` but no ``content``

Both may have sub-folders. Records may be duplicated or out of order. Each file in ``lines/`` is
read only once, so the fetcher must stage it elsewhere, or under a name starting with ``_`` or
``.``, until it is complete.
"""

from __future__ import annotations

from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructType

from shelfspark.functions.evaluation import evaluate_once
from shelfspark.functions.json_text import from_json_strict
from shelfspark.operators.extract import any_field_null_sql
from shelfspark.operators.keyed import keep_latest
from shelfspark.schemas import REQUEST_KEY, RESPONSE_ORDER, RESPONSES_SCHEMA
from shelfspark.sources.response_table import COMMITS_PER_COMPACTION, ResponseTable
from shelfspark.storage import exists

LineFormat = Literal["json", "parquet"]

LINE_SCHEMA = StructType([*RESPONSES_SCHEMA]).add("content_bytes", "long")

# Maximum input size per merge, which limits the work lost if a scan is interrupted.
BYTES_PER_MERGE = 2**40


def get_latest_responses(responses_df: DataFrame) -> DataFrame:
    """Return the last fetched response for each request, regardless of status or arrival time."""
    return keep_latest(responses_df, REQUEST_KEY, RESPONSE_ORDER)


def count_attempts(responses_df: DataFrame) -> DataFrame:
    """Count ``attempts`` per request, ignoring duplicate deliveries of the same response."""
    return responses_df.groupBy(*REQUEST_KEY).agg(
        expr("count(DISTINCT response_id) AS attempts")
    )


def scan_responses(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    format: LineFormat = "json",
    bytes_per_merge: int = BYTES_PER_MERGE,
    commits_per_compaction: int = COMMITS_PER_COMPACTION,
) -> DataFrame:
    """Incrementally merge new records into the ``ResponseTable`` in ``output_dir``.

    Records that are malformed or lack a request key, id or fetch time are quarantined. A response
    whose content file is missing or incomplete is reported in the quarantine but also kept, with
    null content, so that an older response is not mistaken for the latest. The first scan after
    the file arrives attaches it, even if there are no new records. Small commits are compacted
    once there are ``commits_per_compaction`` of them.

    Returns:
        The full table, which does not depend on how the records were split across scans.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = _read_files(batch_df.sparkSession, f"{landing_dir}/files")
        ResponseTable(batch_df.sparkSession, output_dir).merge(
            batch_df, files_df, batch_id + 1
        )

    stream_df = _read_line_stream(
        spark, f"{landing_dir}/lines", format, bytes_per_merge
    )
    writer = stream_df.writeStream.foreachBatch(merge_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=f"{output_dir}/_checkpoint").awaitTermination()
    table = ResponseTable(spark, output_dir)
    if table.may_await_files():
        table.attach_files(_read_files(spark, f"{landing_dir}/files"))
    table.compact(commits_per_compaction)
    return table.read()


def _read_line_stream(
    spark: SparkSession, folder: str, format: LineFormat, max_bytes: int
) -> DataFrame:
    """Return a stream of parsed records. Invalid ones have a ``reason`` and keep their text."""
    if format not in get_args(LineFormat):
        raise ValueError(
            f"format must be one of {get_args(LineFormat)}, not {format!r}"
        )
    # By default Spark ignores files more than a week older than the latest one it has read.
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": max_bytes,
        "maxFileAge": "36500d",
    }
    reader = spark.readStream.options(**options)
    if format == "json":
        raw_df = reader.text(folder).filter("trim(value) != ''")
        parsed = from_json_strict(col("value"), LINE_SCHEMA.simpleString())
        text_sql = "value"
    else:
        raw_df = reader.schema(LINE_SCHEMA.toNullable()).parquet(folder)
        parsed = struct(*LINE_SCHEMA.names)
        text_sql = "to_json(parsed)"
    reason_sql = f"""
        CASE WHEN parsed IS NULL THEN 'unreadable'
             WHEN {any_field_null_sql('parsed', REQUEST_KEY)} THEN 'no_request_key'
             WHEN {any_field_null_sql('parsed', RESPONSE_ORDER)} THEN 'no_id_or_time' END
    """
    return (
        raw_df.selectExpr("*", "_metadata.file_path AS source_file")
        .withColumn("parsed", evaluate_once(parsed))
        .withColumn("reason", expr(reason_sql))
        .selectExpr(
            "parsed.*",
            "reason",
            "source_file",
            f"nvl2(reason, {text_sql}, null) AS line",
        )
        # Spark skips empty files, so infer empty content from ``content_bytes``.
        .withColumn(
            "content", expr("coalesce(content, if(content_bytes = 0, X'', null))")
        )
        .withColumn("awaited_bytes", expr("if(content IS NULL, content_bytes, null)"))
        .drop("content_bytes")
    )


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    paths = [folder] if exists(spark, folder) else []
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True).selectExpr(
        "try_cast(regexp_extract(path, '/(-?[0-9]+)[.]bin$') AS BIGINT) AS response_id",
        "length AS awaited_bytes",
        "modificationTime",
        "content",
    )
