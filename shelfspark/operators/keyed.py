"""Deduplication and lookups by key.

Deduplication uses aggregates rather than windows: partial aggregation keeps one row per key in each
task before the shuffle, so a product that appears on every page does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    max_by,
    min_by,
    raise_error,
    struct,
    to_json,
)

from shelfspark.operators.hot_groups import MAX_TASK_ROWS, join_by_unique_key


def dedup_first_seen(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key according to ``order``. Null is treated as a regular key."""
    return _dedup_by_key(df, keys, order, min_by)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key according to ``order``."""
    return _dedup_by_key(df, keys, order, max_by)


def dedup_last_wins(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Deduplicate by key, keeping the last values and the first position, like a Python dict."""
    row = struct(*(name for name in df.columns if name not in keys))
    deduped = df.groupBy(*keys).agg(
        max_by(row, position_col).alias("_row"), F.min(position_col).alias(position_col)
    )
    return _unpack_row_struct(deduped, df.columns, [*keys, position_col])


def exclude_existing_keys(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Drop rows whose key exists in ``history``. Rows with a null key are always kept.

    Rows with hot keys in ``df`` are checked in place, without a shuffle. Detecting hot keys takes
    an extra pass over ``df``, so it should be a scan or a checkpoint.
    """
    existing_keys = history.select(*keys).distinct()
    return join_by_unique_key(
        df, existing_keys, keys, "left_anti", max_task_rows
    ).select(*df.columns)


def lookup_code(
    df: DataFrame,
    codes: DataFrame,
    keys: Sequence[str],
    on_missing: Literal["skip", "keep", "error"] = "skip",
) -> DataFrame:
    """Join ``df`` to the lookup table ``codes``, which must have one row per key.

    Depending on ``on_missing``, an unmatched row is dropped (``skip``), gets nulls (``keep``) or
    fails the job (``error``).
    """
    keys = list(keys)
    if on_missing == "skip":
        return df.join(codes, keys)
    if on_missing == "keep":
        return df.join(codes, keys, "left")
    if on_missing == "error":
        lookup_error = raise_error(concat(lit("unknown code "), to_json(struct(*keys))))
        joined = df.join(codes.withColumn("_found", lit(True)), keys, "left")
        return joined.filter(coalesce(col("_found"), lookup_error)).drop("_found")
    raise ValueError(
        f"on_missing must be 'skip', 'keep' or 'error', not {on_missing!r}"
    )


def _dedup_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    row = struct(*(name for name in df.columns if name not in keys))
    deduped = df.groupBy(*keys).agg(agg_func(row, struct(*order)).alias("_row"))
    return _unpack_row_struct(deduped, df.columns, keys)


def _unpack_row_struct(
    df: DataFrame, columns: Sequence[str], top_level_cols: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        *(f"`{c}`" if c in top_level_cols else f"_row.`{c}`" for c in columns)
    )
