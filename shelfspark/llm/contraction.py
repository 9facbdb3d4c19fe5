"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Unlike ``components``, this supports any orderable node type and uses only aggregations and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from shelfspark.llm.frames import salted_join, store
from shelfspark.storage import release


def equivalence_classes(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``a``, ``b``) edges to the ``label`` of its connected component.

    The label is one of the component's nodes. Self-loops and edges with a null endpoint are ignored.

    Each round merges every node into the lowest-ranked of itself and its neighbours by hash, which
    shrinks the graph by a constant factor. Skew from high-degree nodes is handled by map-side
    aggregation and salted joins. Each hash seed is used for two rounds, enough to collapse any star.
    Each table is released once the next is written, so at most two copies of the edges are stored.
    """
    symmetrize_expr = "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    edges = stored_edges = store(
        input_edges.filter("a <> b").selectExpr(symmetrize_expr).distinct(), "edges"
    )
    mappings = []
    while not edges.isEmpty():
        mappings.append(
            store(_select_min_neighbours(edges, seed=len(mappings) // 2), "merges")
        )
        for _ in "ab":
            # Relabel one endpoint and reverse the edge, so two passes relabel both endpoints.
            labelled_edges = salted_join(
                edges, mappings[-1].toDF("a", "label"), "a", ["b"]
            )
            reversed_edges = labelled_edges.selectExpr(
                "b AS a", "label AS b"
            ).distinct()
            edges = stored_edges = _materialize_and_release(
                [stored_edges], reversed_edges, "edges"
            )
        edges = edges.filter("a <> b")

    # Compose the mappings in reverse, so each round's table is only joined to a smaller one.
    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        joined = salted_join(
            mapping, labels.toDF("label", "last"), "label", ["node"], "left"
        )
        relabelled = joined.selectExpr("node", "coalesce(last, label) AS label")
        labels = _materialize_and_release([mapping, labels], relabelled, "labels")
    return labels


def _materialize_and_release(
    sources: list[DataFrame], df: DataFrame, purpose: str
) -> DataFrame:
    materialized = store(df, purpose)
    release(*sources)
    return materialized


def _select_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def make_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    min_node = F.min(least(make_sort_key("a"), make_sort_key("b"))).node
    return edges.groupBy(col("a").alias("node")).agg(min_node.alias("label"))
