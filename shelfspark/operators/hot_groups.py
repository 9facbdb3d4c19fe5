"""Handle data skew by detecting hot groups, which are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from shelfspark.storage import checkpoint

# Maximum rows per group that an operator processes in a single task: a few seconds of work.
MAX_TASK_ROWS = 200_000

_MAX_HOT_GROUPS = 100_000
_MAX_BROADCAST_BYTES = 32 * 2**20


class HotGroupSplit(NamedTuple):
    """Rows split into ordinary and hot groups; ``hot`` is None if there are no hot groups."""

    ordinary: DataFrame
    hot: DataFrame | None


def group_key(keys: Sequence[str]) -> Column:
    """Combine ``keys`` into one non-null string key. With no keys, all rows form one group.

    The key is prefixed with a hash because Spark sorts fastest when the first eight bytes differ.
    """
    values = ", ".join(f"string(`{key}`)" for key in keys) or "''"
    return expr(f"hash({values}) || to_json(array({values}))")


def find_hot_groups(df: DataFrame, keys: Sequence[str], max_rows: int) -> Column | None:
    """Return a predicate on ``keys`` matching groups over ``max_rows`` rows, or None if none exist.

    Small groups may also match, on a hash collision with a hot group or when there are too many
    hot groups to list. This is safe because the hot-group code path handles groups of any size.

    Groups are counted eagerly, so ``df`` should be a scan or a checkpoint.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    oversized = df.groupBy(expr(key_hash)).count().filter(f"count > {max_rows}")
    hot_hashes = [
        row[0] for row in oversized.orderBy("count").take(_MAX_HOT_GROUPS + 1)
    ]
    if len(hot_hashes) > _MAX_HOT_GROUPS:
        return lit(True)
    return (
        expr(f"{key_hash} IN ({', '.join(map(str, hot_hashes))})")
        if hot_hashes
        else None
    )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_TASK_ROWS
) -> HotGroupSplit:
    """Split ``df`` into ordinary and hot groups using ``find_hot_groups``."""
    is_hot = find_hot_groups(df, keys, max_rows)
    return (
        HotGroupSplit(df, None)
        if is_hot is None
        else HotGroupSplit(df.filter(~is_hot), df.filter(is_hot))
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = _MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint ``df`` and mark it for broadcast if its estimated size is at most ``max_bytes``.

    A larger DataFrame is returned as a checkpoint, so it gets its own shuffle in a join. Adaptive
    execution needs that to split a hot key; it skips joins that read directly from an aggregate.
    """
    checkpointed = checkpoint(df)
    size_bytes = (
        checkpointed.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    return (
        broadcast(checkpointed)
        if size_bytes <= max_bytes
        else checkpointed.hint("merge")
    )


def join_by_unique_key(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Join ``df`` to a ``table`` with one row per key, handling skew regardless of session config.

    Rows with hot keys are not shuffled; their few matching rows in ``table`` are broadcast instead.
    Detecting hot keys takes an extra pass over ``df``, so it should be a scan or a checkpoint.
    """
    keys, is_hot = list(keys), find_hot_groups(df, keys, max_rows)
    if is_hot is None:
        return df.join(table, keys, how)
    hot = df.filter(is_hot).join(broadcast_if_small(table.filter(is_hot)), keys, how)
    return df.filter(~is_hot).join(table, keys, how).unionByName(hot)
