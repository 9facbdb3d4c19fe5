"""DataFrame helpers for document keys, materialising intermediate tables and skewed joins."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    translate,
    xxhash64,
)

from shelfspark.functions.evaluation import evaluate_once
from shelfspark.session import settings_applied
from shelfspark.storage import scratch_table

DOCUMENT_KEY_COLUMNS = ["id", "digest"]
NULL_ID = -(2**63)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROWS_PER_SALT = 128
_MAX_SALTED_KEYS = 50_000
_MAX_REPARTITION_BYTES = 256 * 2**20


def document_key() -> list[Column]:
    """Return the expressions for ``DOCUMENT_KEY_COLUMNS``.

    Keys are never null, sort in document order and are equal only for duplicate rows.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID)).alias("id"),
        xxhash64(text_or_empty()).alias("digest"),
    ]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_spare"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(
    df: DataFrame, fields: Column, carry: Sequence[str] = ("*",)
) -> DataFrame:
    """Select the ``carry`` columns and expand the struct ``fields`` into top-level columns.

    Struct fields replace columns of the same name. The struct is evaluated once per row, regardless
    of how downstream filters and projections use its fields.
    """
    temp_col = unused_column_name(df)
    packed = df.select(*carry, fields.alias(temp_col)).withColumn(
        temp_col, evaluate_once(col(temp_col))
    )
    field_names = packed.schema[temp_col].dataType.names
    return packed.withColumns(
        {field: col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def join_findings(
    docs: DataFrame, findings: DataFrame, fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``docs`` to ``findings`` on the document key and add the columns from ``fields``.

    ``fields`` receives the matching ``findings`` row as a struct, or null if there is no match.
    """
    temp_col = unused_column_name(docs)
    join_condition = [
        expr == col(temp_col)[key]
        for expr, key in zip(document_key(), DOCUMENT_KEY_COLUMNS)
    ]
    joined = docs.join(
        prevent_broadcast(findings.select(struct("*").alias(temp_col))),
        join_condition,
        "left",
    )
    return expand_struct(joined, fields(col(temp_col))).drop(temp_col)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus.

    Spark might otherwise broadcast it based on its file size.
    """
    return df.hint("merge")


def repartition_small_scan(
    scan: DataFrame, max_bytes: int = _MAX_REPARTITION_BYTES
) -> DataFrame:
    """Repartition a scan across all cores if it reads a few files totalling at most ``max_bytes``.

    Such a table may be a single row group, which would be processed by a single task. Larger tables
    are split on read and are not shuffled.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    n_files = len(scan.inputFiles())
    if not 0 < 2 * n_files <= parallelism:
        return scan
    max_file_size = (
        scan.agg(F.max(scan.metadataColumn("_metadata").file_size)).first()[0] or 0
    )
    return (
        scan.repartition(parallelism) if n_files * max_file_size <= max_bytes else scan
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` in shared storage to survive executor loss, and free its shuffle files."""
    with settings_applied(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return scratch_table(df, label)


def broadcast_by_value[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a bounded-size value with its classes, as executors may not have this package."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join the possibly skewed ``rows`` to a ``table`` with few rows per key, salting hot keys.

    Rows with a hot key are spread across tasks by a hash of ``salt_columns``, and ``table`` rows
    are replicated only for those keys. The broadcast list of hot keys is capped at N entries
    (``_MAX_SALTED_KEYS``), so a key excluded by the cap holds at most 1/N of the rows. The list
    always contains the null key, so that Spark uses the same plan at every data size.

    ``rows`` is scanned twice and should be materialised first.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    null_key = rows.sparkSession.range(1, numPartitions=1).select(lit(None).alias(on))
    hot_keys = broadcast(
        rows.select(on)
        .union(null_key)
        .groupBy(xxhash64(on).alias("_key"))
        .count()
        .filter(f"count > {_ROWS_PER_SALT} OR _key = xxhash64(null)")
        .orderBy(desc("count"), "_key")
        .limit(_MAX_SALTED_KEYS)
        .selectExpr(
            "_key",
            f"least(count div {_ROWS_PER_SALT} + 1, {4 * n_partitions}) AS _salts",
        )
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", xxhash64(on)).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    salted_rows = add_salt(rows, pmod(xxhash64(*salt_columns), n_salts))
    replicated_table = add_salt(
        table, explode(sequence(lit(0).cast("long"), n_salts - 1))
    )
    return salted_rows.join(replicated_table, [on, "_salt"], how).drop("_salt")


def find_duplicate_occurrences(
    rows: DataFrame, key: str, place: Sequence[str], context: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose ``key`` also occurs earlier, as ordered by the ``place`` columns.

    Adds a ``first`` struct with the ``place`` and ``context`` columns of the key's first
    occurrence. ``rows`` should be materialised first.
    """
    first_occurrences = (
        rows.groupBy(key)
        .agg(F.min(struct(*place, *context)).alias("first"), count("*").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    first_position = struct(*(col("first")[name].alias(name) for name in place))
    return salted_join(rows, first_occurrences, key, place).filter(
        struct(*place) != first_position
    )
