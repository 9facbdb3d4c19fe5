"""Spreadsheet-compatible CSV exports: UTF-8 with a byte-order mark and standard quoting."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct, to_csv
from pyspark.sql.types import StructType

from shelfspark.operators.ordered import number_rows
from shelfspark.session import settings_applied
from shelfspark.sources.files import write_lines
from shelfspark.storage import (
    create_exclusively,
    qualify_uri,
    is_published,
    list_names,
    replace_once,
)

_BYTE_ORDER_MARK = "\ufeff"
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_EXPORT_FILE_PATTERN = re.compile(r"\.?(?:part-.*\.csv|_SUCCESS|_temporary)(?:\.crc)?")

# The parser allocates a new buffer per file, which defaults to a million characters.
_READ_BUFFER_CHARACTERS = 2**16

# This config is session-wide, so threads hold a lock while overriding and restoring it.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TURN = Lock()


def write_csv(
    df: DataFrame,
    output_dir: str,
    headers: Mapping[str, str] | None = None,
    bom: bool = True,
    overwrite: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as CSV files, each with a header. Sort it first for a deterministic row order.

    Values are not trimmed. Nulls are written as empty fields and empty strings as ``""``.

    Args:
        headers: header overrides, keyed by column name.
        overwrite: replace an existing export, which ``replace_once`` moves aside. Fails if the
            folder contains anything other than export files.
        partition_by: partition columns, stored in folder names instead of in the files. Must not
            include the first column.
    """
    if overwrite:
        existing = list_names(df.sparkSession, output_dir)
        if unexpected := [
            name for name in existing if not _EXPORT_FILE_PATTERN.fullmatch(name)
        ]:
            raise FileExistsError(
                f"{output_dir} is not a CSV export: it holds {unexpected[0]}"
            )
    first, *rest = ((headers or {}).get(name, name) for name in df.columns)
    renamed_df = df.toDF(_BYTE_ORDER_MARK + first if bom else first, *rest)
    writer = renamed_df.write.options(**_CSV_OPTIONS).partitionBy(list(partition_by))
    if overwrite and is_published(df.sparkSession, output_dir):
        replace_once(df.sparkSession, output_dir, uuid.uuid4().hex, writer.csv)
    else:
        writer.csv(output_dir)


def write_partitioned_csv(
    df: DataFrame,
    output_dir: str,
    headers: Mapping[str, str],
    partition_by: Sequence[str],
) -> None:
    """Write a new, heavily partitioned export like ``write_csv``; use with ``publish_once``.

    Each partition of ``df`` must be sorted by ``partition_by``. On a mounted file system, Hadoop
    may spawn a process for every folder, file and checksum, which dominates the write time of
    small files. In that case Spark only formats the records, and the tasks write files directly.
    """
    spark = df.sparkSession
    if not qualify_uri(spark, output_dir).startswith("file:"):
        write_csv(df, output_dir, headers, partition_by=partition_by)
        return
    data_cols = df.drop(*partition_by).columns
    options = {**_CSV_OPTIONS, "header": "false"}
    header_struct = struct(*(lit(headers.get(name, name)) for name in data_cols))
    header = (
        spark.range(1, numPartitions=1)
        .select(to_csv(header_struct, options))
        .first()[0]
    )
    record = to_csv(struct(*data_cols), options)
    write_lines(df, output_dir, partition_by, _BYTE_ORDER_MARK + header, record, "csv")
    create_exclusively(spark, f"{output_dir}/_SUCCESS", "")


def write_csv_per_group(
    df: DataFrame,
    groups_df: DataFrame,
    order_by: Sequence[str],
    headers: Mapping[str, str],
    output_dir: str,
    rows_per_file: int,
) -> None:
    """Append ``df`` to ``output_dir``, one partition per ``groups_df`` row, sorted by ``order_by``.

    ``headers`` lists the string columns to write. Headers are written as ordinary rows, so that
    an empty group still gets a file. A group's files are distributed across tasks and numbered in
    sort order.
    """
    keys, (first, *rest) = groups_df.columns, headers.values()
    header_cols = dict(zip(headers, map(lit, [_BYTE_ORDER_MARK + first, *rest])))
    numbered_df = number_rows(
        df.select(*keys, *order_by, *headers), keys, order_by, "_line"
    )
    records_df = numbered_df.drop(*order_by).withColumn(
        "_file", expr(f"(_line - 1) DIV {rows_per_file}")
    )
    extra_files_df = records_df.filter(
        f"_file > 0 AND (_line - 1) % {rows_per_file} = 0"
    )
    files_df = groups_df.selectExpr("*", "0L AS _file").unionByName(
        extra_files_df.select(*keys, "_file")
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines_df = (
        records_df.unionByName(files_df.withColumns({**header_cols, "_line": lit(0)}))
        .repartitionByRange(num_partitions, *keys, "_file")
        .sortWithinPartitions(*keys, "_file", "_line")
        .select(*headers, *keys)
    )
    options = {
        **_CSV_OPTIONS,
        "header": "false",
        "maxRecordsPerFile": rows_per_file + 1,
    }
    lines_df.write.options(**options).partitionBy(*keys).csv(output_dir, mode="append")


def read_csv(
    spark: SparkSession,
    base_path: str,
    schema: StructType | str,
    partition_paths: Sequence[str] | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Read an export, or only its ``partition_paths``, matching columns by position.

    Empty strings are read as null, which is Spark's default, unless ``keep_empty`` is set.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", basePath=base_path
    )
    reader = reader.option("inputBufferSize", _READ_BUFFER_CHARACTERS)
    if keep_empty:
        # An empty field is always null; a quoted ``""`` is null only if it matches ``nullValue``.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    # By default Spark launches one listing task per partition folder, and every site has one.
    listing_conf = {_LISTING_TASKS: str(spark.sparkContext.defaultParallelism)}
    with _LISTING_TURN, settings_applied(spark, listing_conf):
        return reader.csv(
            base_path if partition_paths is None else list(partition_paths)
        )
