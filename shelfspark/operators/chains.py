"""Traverse chains of next-page links of any length.

A recursive join would need one shuffle per page of the longest chain. Instead, a scope whose links
fit in one task is traversed there after a single shuffle. Larger scopes are split where their links
allow, and the remainder uses pointer doubling: one pass for each doubling of the chain length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from shelfspark.operators.hot_groups import (
    MAX_TASK_ROWS,
    HotGroupSplit,
    broadcast_if_small,
    group_key,
    split_hot_groups,
)
from shelfspark.operators.shape import union_all
from shelfspark.storage import checkpoint

REVISIT = "revisit"
MISSING = "missing"

_STEP_FIELDS = [
    StructField("page_no", IntegerType()),
    *(StructField(name, StringType()) for name in ("url", "outcome", "next_url")),
]
_STEP_COLUMNS = [field.name for field in _STEP_FIELDS]
_NODE_KEY = ["_scope", "url"]
_CHAIN_KEY = ["_scope", "origin"]
_ROWS_PER_BATCH = 10_000


def follow_links(
    starts: DataFrame,
    links: DataFrame,
    scope: Sequence[str],
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Follow the chain from each start row and return one row per URL reached.

    Args:
        starts: the ``scope`` columns, ``url``, and any other columns to copy to the chain's rows.
        links: the ``scope`` columns, ``url``, ``state`` and ``next_url``; one row per page.
        scope: the grouping columns, such as the crawl. Links are only followed within a group.

    Returns:
        The start row's columns, a 1-based ``page_no``, ``url``, ``outcome`` and ``next_url``. The
        outcome is ``revisit`` if the chain already visited the URL, ``missing`` if it is not in
        ``links``, and otherwise the page's state. Only a chain's last row has a null ``next_url``.
    """
    scope_key = group_key(scope).alias("_scope")
    start = struct(*(name for name in starts.columns if name != "url")).alias("_start")
    combined = checkpoint(
        union_all(
            [
                links.select(scope_key, "url", "state", "next_url"),
                starts.select(scope_key, "url", start),
            ]
        )
    )
    ordinary, hot = split_hot_groups(combined, ["_scope"], max_task_rows)
    if hot is not None:
        self_contained, hot = _split_self_contained_paths(hot, max_task_rows)
        ordinary = ordinary.unionByName(self_contained)
    steps = _traverse_in_partitions(ordinary)
    if hot is not None:
        steps = steps.unionByName(_traverse_by_pointer_doubling(hot))
    return steps.selectExpr("_start.*", *_STEP_COLUMNS)


def _split_self_contained_paths(df: DataFrame, max_task_rows: int) -> HotGroupSplit:
    """Give each URL path its own scope if it fits in one task and links to no other path.

    Pages in a chain usually differ only in their query string, so this often removes every chain
    from a large scope. Remaining chains keep all links, since they may lead into a split-off path.
    """
    path_sql = "substring_index({}, '?', 1)".format
    with_path = df.selectExpr("*", f"_scope || {path_sql('url')} AS _path")
    has_cross_path_link = expr(f"some({path_sql('url')} != {path_sql('next_url')})")
    unsplittable = broadcast_if_small(
        with_path.groupBy("_path")
        .agg(count("*").alias("rows"), has_cross_path_link.alias("leaks"))
        .filter(f"leaks OR rows > {max_task_rows}")
        .select("_path")
    )
    self_contained = with_path.join(unsplittable, "_path", "left_anti").withColumn(
        "_scope", col("_path")
    )
    remaining_starts = with_path.filter("_start IS NOT NULL").join(
        unsplittable, "_path", "left_semi"
    )
    if remaining_starts.isEmpty():
        return HotGroupSplit(self_contained.drop("_path"), None)
    remaining = df.filter("_start IS NULL").unionByName(remaining_starts.drop("_path"))
    return HotGroupSplit(self_contained.drop("_path"), remaining)


def _traverse_in_partitions(df: DataFrame) -> DataFrame:
    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        walker = _ChainWalker()
        for batch in batches:
            steps = walker.read(batch)
            while chunk := list(islice(steps, _ROWS_PER_BATCH)):
                start_indices, page_numbers, *string_columns = zip(*chunk)
                columns = [
                    batch["_start"].take(pa.array(start_indices)),
                    pa.array(page_numbers, pa.int32()),
                    *(pa.array(values, batch["url"].type) for values in string_columns),
                ]
                yield pa.record_batch(columns, ["_start", *_STEP_COLUMNS])

    links_first = col("_start").isNotNull()
    sorted_df = df.repartition("_scope").sortWithinPartitions("_scope", links_first)
    return sorted_df.mapInArrow(
        traverse_partition, StructType([df.schema["_start"], *_STEP_FIELDS])
    )


class _ChainWalker:
    """Buffers the current scope's links and traverses the chain from each of its start rows."""

    def __init__(self) -> None:
        self._scope, self._pages = None, {}

    def read(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the steps of each start row's chain, prefixed with the row's index in the batch."""
        columns = [batch[name] for name in (*_NODE_KEY, "state", "next_url")]
        records = zip(*map(np.array, [*columns, batch["_start"].is_valid()]))
        for row_index, (scope, url, state, next_url, is_start) in enumerate(records):
            if scope != self._scope:
                self._scope, self._pages = scope, {}
            if is_start:
                yield from self._walk(row_index, url)
            else:
                self._pages[url] = state, next_url

    def _walk(self, row_index: int, url: str | None) -> Iterator[tuple]:
        visited = set()
        while url is not None:
            page = (
                (REVISIT, None)
                if url in visited
                else self._pages.get(url, (MISSING, None))
            )
            yield row_index, len(visited) + 1, url, *page
            visited.add(url)
            url = page[1]


def _traverse_by_pointer_doubling(df: DataFrame) -> DataFrame:
    starts = df.filter("_start IS NOT NULL AND url IS NOT NULL").selectExpr(
        "_scope", "url AS origin", "_start"
    )
    pages = df.filter("_start IS NULL").drop("_start")
    visits = checkpoint(
        _find_first_visits(starts.select(*_CHAIN_KEY).distinct(), pages)
        .join(pages, _NODE_KEY, "left")
        .withColumn("outcome", coalesce("state", lit(MISSING)))
    )
    # If a chain's last distinct page still has a next link, that link must close a cycle.
    revisits = (
        visits.groupBy(*_CHAIN_KEY)
        .agg(
            expr("max(page_no) + 1 AS page_no"),
            expr("max_by(next_url, page_no) AS url"),
        )
        .filter("url IS NOT NULL")
        .withColumn("outcome", lit(REVISIT))
    )
    return (
        union_all([visits, revisits])
        .join(starts, _CHAIN_KEY)
        .select("_start", *_STEP_COLUMNS)
    )


def _find_first_visits(origins: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the ``page_no`` at which each chain first reaches each ``url``.

    Given a chain's first ``stride`` pages and each page's ``target`` that many links ahead, one
    join yields the next ``stride`` pages. A chain shorter than twice the stride has ended or
    closed a cycle, and is excluded from later iterations.
    """
    visited = origins.selectExpr(*_CHAIN_KEY, "origin AS url", "1 AS page_no")
    jumps = pages.filter("next_url IS NOT NULL").selectExpr(
        *_NODE_KEY, "next_url AS target"
    )
    finished = []
    stride = 1
    while True:
        next_visits = visited.join(jumps, _NODE_KEY).selectExpr(
            *_CHAIN_KEY, "target AS url", f"page_no + {stride} AS page_no"
        )
        visited = checkpoint(
            visited.unionByName(next_visits)
            .groupBy(*_CHAIN_KEY, "url")
            .agg(expr("min(page_no) AS page_no"))
        )
        stride *= 2
        active_chains = visited.filter(f"page_no = {stride}").select(*_CHAIN_KEY)
        if active_chains.isEmpty():
            return union_all([*finished, visited])
        finished.append(visited.join(active_chains, _CHAIN_KEY, "left_anti"))
        visited = visited.join(active_chains, _CHAIN_KEY, "left_semi")
        next_jumps = jumps.selectExpr("_scope", "url AS target", "target AS beyond")
        jumps = checkpoint(
            jumps.join(next_jumps, ["_scope", "target"]).selectExpr(
                *_NODE_KEY, "beyond AS target"
            )
        )
