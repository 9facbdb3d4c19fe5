"""Connected components of an arbitrarily large graph, given as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.frames import salted_join, store

_EDGE_SCHEMA = "node BIGINT, root BIGINT"


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in the (``a``, ``b``) edges to ``root``, its component's smallest node.

    Root nodes are omitted. Each iteration repartitions the edges evenly, about ``edges_per_task``
    per task, and contracts each partition into stars. Each node then selects its minimum root and
    moves to that root's parent (pointer jumping), halving the remaining depth. Edges of very large
    stars are distributed like any others, which avoids skew.
    """
    edges = input_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        num_partitions = max(1, ceil(edges.count() / edges_per_task))
        stars = store(
            edges.repartition(num_partitions).mapInArrow(_contract_edges, _EDGE_SCHEMA),
            "stars",
        )
        if num_partitions == 1:
            return stars
        min_roots = store(
            stars.groupBy("node").agg(F.min("root").alias("least")), "least-roots"
        )
        root_edges = (
            salted_join(stars, min_roots, "node", ["root"])
            .filter("root <> least")
            .selectExpr("root AS node", "least AS root", "true AS moved")
        )
        parents = min_roots.selectExpr("node AS least", "least AS above")
        shortcut_edges = salted_join(
            min_roots, parents, "least", ["node"], "left"
        ).selectExpr(
            "node", "coalesce(above, least) AS root", "above IS NOT NULL AS moved"
        )
        updated_edges = store(
            shortcut_edges.unionByName(root_edges.distinct()), "edges"
        )
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack(batch.columns) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(-1, 2)
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    is_non_root = nodes != nodes[roots]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
