"""Skew-tolerant lag, running totals and row numbers for groups of any size.

A window partitioned by a key sends all rows of that key to one task. To avoid this, hot groups are
first range-partitioned by sort key into evenly sized slices. Windows run within a slice, and one
summary row per slice carries state across slice boundaries. A regular group is a single slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, spark_partition_id, struct

from shelfspark.operators.hot_groups import (
    broadcast_if_small,
    group_key,
    split_hot_groups,
)
from shelfspark.storage import checkpoint

# Above roughly this many rows, slicing a group is faster than running a single window over it.
MAX_WINDOW_ROWS = 50_000

_SLICE_KEY = ["_group", "_slice"]
_UNCUT = -1
_IN_SLICE = "PARTITION BY _group, _slice ORDER BY _order"
_OVER_SLICES = "PARTITION BY _group ORDER BY _slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Builder returned by ``ordered_groups``. Chain ``with_*`` methods, then call ``rows``."""

    _sliced: DataFrame
    _has_cuts: bool

    def with_previous(self, output: str, value: Column) -> OrderedGroups:
        """Add the previous row's ``value``, which must be small; null for a group's first row."""
        return self._extend(
            output,
            value,
            summary="max_by(_value, _order)",
            carry=f"lag(_summary) OVER ({_OVER_SLICES})",
            result=f"lag(_value, 1, _carry) OVER ({_IN_SLICE})",
        )

    def with_running_total(self, output: str, value: Column) -> OrderedGroups:
        """Add the group's cumulative sum of the integer ``value``, including the current row."""
        return self._extend(
            output,
            coalesce(value, lit(0)),
            summary="sum(_value)",
            carry=f"sum(_summary) OVER ({_OVER_SLICES}"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
            result=f"coalesce(_carry, 0) + sum(_value) OVER ({_IN_SLICE} ROWS UNBOUNDED PRECEDING)",
        )

    def with_overall(
        self, output: str, aggregate: Literal["sum", "min", "max"], value: Column
    ) -> OrderedGroups:
        """Add an aggregate of ``value`` over the whole group to each of its rows."""
        return self._extend(
            output,
            value,
            summary=f"{aggregate}(_value)",
            carry=f"{aggregate}(_summary) OVER (PARTITION BY _group)",
            result=f"coalesce(_carry, {aggregate}(_value) OVER (PARTITION BY _group, _slice))",
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with the added columns and without the internal ones."""
        return self._sliced.drop("_group", "_order", "_slice")

    def _extend(
        self, output: str, value: Column, summary: str, carry: str, result: str
    ) -> OrderedGroups:
        df = self._sliced.withColumn("_value", value)
        if self._has_cuts:
            carry_df = (
                df.filter(f"_slice != {_UNCUT}")
                .groupBy(*_SLICE_KEY)
                .agg(expr(f"{summary} AS _summary"))
                .selectExpr(*_SLICE_KEY, f"{carry} AS _carry")
                .filter("_carry IS NOT NULL")
            )
            df = df.join(broadcast_if_small(carry_df), _SLICE_KEY, "left")
        else:
            df = df.selectExpr("*", "null AS _carry")
        result_df = df.withColumn(output, expr(result)).drop("_value", "_carry")
        return replace(self, _sliced=result_df)


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_rows: int = MAX_WINDOW_ROWS,
) -> OrderedGroups:
    """Prepare ``df`` for window operations partitioned by ``keys`` and sorted by ``order_by``.

    The sort key must be unique within a group. Groups of more than ``max_rows`` rows are sliced.
    """
    keyed = checkpoint(
        df.withColumns({"_group": group_key(keys), "_order": struct(*order_by)})
    )
    regular_df, hot_df = split_hot_groups(keyed, ["_group"], max_rows)
    sliced = regular_df.selectExpr("*", f"{_UNCUT} AS _slice")
    if hot_df is not None:
        # Slices are hash-partitioned, so several small ones per task balance better than one.
        # The driver collects 300 sample rows per slice, so cap the count based on the data size.
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_slices = 4 * min(
            shuffle_partitions, ceil(hot_df.count() / max(max_rows, 1))
        )
        ranged = hot_df.repartitionByRange(num_slices, "_group", "_order")
        # Spark resamples range boundaries for every job. Checkpoint to keep them consistent.
        sliced = sliced.unionByName(
            checkpoint(ranged.withColumn("_slice", spark_partition_id()))
        )
    return OrderedGroups(sliced, hot_df is not None)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output: str,
    max_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order_by``. Ties get distinct numbers."""
    return (
        ordered_groups(df, keys, order_by, max_rows)
        .with_running_total(output, lit(1))
        .rows()
    )
