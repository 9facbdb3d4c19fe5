"""Find the remaining links between connected components in a *family* of similar texts.

Texts are grouped into *tiles*. Each tile is processed by one task, which generates and verifies the
candidate pairs that share an LSH table key, so a text is shuffled once per tile rather than once
per pair. Each pair belongs to one tile.

A small family is a single tile. A larger one is partitioned into *blocks* of similar texts, and a
tile holds one or two blocks. Linked sets must share one of their rarest shingles (prefix filtering;
Xiao et al., 2008), so a tile only receives texts that share one with the other block. This prunes
texts that merely have a passage in common. Blocks of a family's largest component are never
compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, pmod, posexplode, xxhash64

from shelfspark.llm.arrays import lengths_to_offsets, expand_ranges, make_struct_array
from shelfspark.llm.frames import (
    salted_join,
    broadcast_by_value,
    store,
    prevent_broadcast,
)
from shelfspark.llm.minhash import SimilarityConfig
from shelfspark.storage import release

# Target shingles per block. Short texts get a minimum weight, which also bounds pairs per block.
BLOCK_SHINGLES = 2**18
_WEIGHT_SQL = "sum(greatest(size, 512))"

# Maximum number of shingles ranked by frequency. The ranking affects performance, not results.
_MAX_RANKED_SHINGLES = 200_000


def find_links_within_families(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough links (``a``, ``b``) to merge all components connected by a similar pair.

    ``members`` must be materialized and have ``node``, ``size``, ``halves``, ``component``,
    ``family`` and ``refused`` (nodes known not to match). ``texts`` has ``node`` and ``text``.
    """
    large_families = (
        members.groupBy("family", "component")
        .agg(expr(f"{_WEIGHT_SQL} AS weight"))
        .groupBy("family")
        .agg(
            expr("sum(weight) AS total"),
            expr("max(struct(weight, component)) AS largest"),
        )
        .filter(col("total") > BLOCK_SHINGLES)
        .selectExpr("family", "largest.component AS largest")
    )
    nodes = members.select("node", "size", "component", "family")
    tagged_nodes = store(
        salted_join(nodes, large_families, "family", ["node"], "left"), "families"
    )
    assignments = tagged_nodes.filter("largest IS NULL").selectExpr(
        "xxhash64(family) tile", "node", "0 side"
    )
    if not (large_family_nodes := tagged_nodes.filter("largest IS NOT NULL")).isEmpty():
        large_family_texts = store(
            large_family_nodes.join(prevent_broadcast(texts), "node"), "crowded"
        )
        blocks = _assign_blocks(large_family_texts, similarity)
        assignments = assignments.unionByName(
            store(_assign_tiles(blocks, similarity), "seats")
        )
        release(large_family_texts)

    def process_tile(tile: pa.Table) -> pa.Table:
        links = np.array(list(_find_links_in_tile(tile, similarity)), np.int64).reshape(
            -1, 2
        )
        return pa.table(list(links.T), ["a", "b"])

    tile_members = assignments.join(prevent_broadcast(members), "node").join(
        prevent_broadcast(texts), "node"
    )
    return store(
        tile_members.groupBy("tile").applyInArrow(process_tile, "a BIGINT, b BIGINT"),
        "links",
    )


def _assign_blocks(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each node's ``prefix`` of rarest shingles and a ``block`` keyed on its most frequent one."""
    frequencies = broadcast_by_value(
        texts.sparkSession, _find_frequent_shingles(texts, similarity)
    )

    @arrow_udf("prefix ARRAY<BIGINT>, commonest BIGINT")
    def rank_shingles(column: pa.Array) -> pa.Array:
        (frequent_hashes, counts), prefixes, most_frequent = frequencies.value, [], []
        for shingles in similarity.hashed_shingles(column):
            indices = np.searchsorted(frequent_hashes, shingles).clip(
                max=len(frequent_hashes) - 1
            )
            order = np.argsort(
                counts[indices] * (frequent_hashes[indices] == shingles), kind="stable"
            )
            ranked = shingles[order].view(np.int64)
            prefixes.append(
                ranked[: len(ranked) * (100 - similarity.percent) // 100 + 1]
            )
            most_frequent.append(ranked[-1])
        return make_struct_array(
            prefix=pa.array(prefixes), commonest=pa.array(most_frequent)
        )

    nodes = texts.withColumn("set", rank_shingles("text")).selectExpr(
        "* EXCEPT (text, set)",
        "set.prefix",
        "component = largest AS is_main",
        "xxhash64(family, component = largest, set.commonest) AS kind",
    )
    nodes = store(nodes, "prefixes")
    block_counts = nodes.groupBy("kind").agg(
        expr(f"ceil({_WEIGHT_SQL} / {BLOCK_SHINGLES}) AS blocks")
    )
    block_id = xxhash64("kind", pmod(xxhash64("node"), col("blocks")))
    return salted_join(nodes, block_counts, "kind", ["node"]).withColumn(
        "block", block_id
    )


def _assign_tiles(blocks: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign nodes to each ``tile``, with ``side`` set to 1 for nodes of its second block.

    The join runs on cells rather than nodes. A *cell* groups the nodes of a block that share a
    prefix shingle. The ``rarer`` shingles ranked before it cannot count towards a node's overlap.
    """
    max_partner_size = similarity.largest_partner(
        col("size"), col("size") - col("rarer")
    )
    cell_sql = """
        struct(block, min(component) AS lowest, max(component) AS highest, min(size) AS size,
               max(room) AS room, collect_list(struct(node, size, room)) AS members) AS own
    """
    cells = store(
        blocks.select("*", posexplode("prefix").alias("rarer", "shingle"))
        .withColumns(
            {"room": max_partner_size, "bucket": xxhash64("family", "shingle")}
        )
        .groupBy("bucket", "block", "is_main")
        .agg(expr(cell_sql)),
        "cells",
    )
    other_cells = cells.filter("NOT is_main").selectExpr("bucket", "own AS other")
    size_filter_sql = "filter({0}.members, each -> each.size <= {1}.room AND each.room >= {1}.size).node"
    collect_nodes_sql = "array_distinct(flatten(collect_set({0}))) AS {0}"
    return (
        salted_join(cells, other_cells, "bucket", ["block"])
        .filter("is_main OR own.block <= other.block")
        .filter(
            "least(own.lowest, other.lowest) != greatest(own.highest, other.highest)"
        )
        .selectExpr(
            "xxhash64(own.block, other.block) AS tile",
            "own.block != other.block AS has_second",
            f"{size_filter_sql.format('own', 'other')} AS first",
            f"{size_filter_sql.format('other', 'own')} AS second",
        )
        .filter("size(first) > 0 AND size(second) > 0")
        .groupBy("tile", "has_second")
        .agg(*(expr(collect_nodes_sql.format(side)) for side in ("first", "second")))
        .selectExpr(
            "tile",
            "posexplode(array(first, if(has_second, second, null))) (side, nodes)",
        )
        .selectExpr("tile", "explode(nodes) AS node", "side")
    )


def _find_frequent_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most frequent shingles and their counts. Never empty."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = np.concatenate([*similarity.hashed_shingles(batch["text"])])
            yield pa.record_batch(
                [*np.unique_counts(shingles.view(np.int64))], ["shingle", "n"]
            )

    top_shingles = (
        texts.select("text")
        .mapInArrow(count_shingles, "shingle BIGINT, n BIGINT")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .filter("n > 1")
        .orderBy(desc("n"), "shingle")
        .limit(_MAX_RANKED_SHINGLES)
        .toArrow()
    )
    shingles = np.append(top_shingles["shingle"].to_numpy(), 0).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.append(top_shingles["n"].to_numpy(), 0)[order]


def _find_links_in_tile(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield links that meet the Jaccard threshold on hashes and are then verified on the words."""
    nodes = tile["node"].to_numpy()
    texts = tile["text"]
    labels = tile["component"].to_numpy().copy()
    shingle_sets = list(similarity.hashed_shingles(texts.combine_chunks()))
    sizes = np.array(list(map(len, shingle_sets)))
    codes = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    offsets = lengths_to_offsets(sizes)
    last_seen_row = np.full(len(codes), -1, np.int32)

    for row, candidates in _iter_candidate_pairs(tile):
        candidates = candidates[labels[candidates] != labels[row]]
        last_seen_row[codes[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[codes[expand_ranges(offsets[candidates], sizes[candidates])]]
            == row
        )
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        meets_threshold = 100 * n_shared >= similarity.percent * (
            sizes[row] + sizes[candidates] - n_shared
        )
        for candidate in candidates[meets_threshold]:
            word_shingles = (
                similarity.shingles(texts[i].as_py()) for i in (row, candidate)
            )
            if labels[candidate] != labels[row] and similarity.links(*word_shingles):
                labels[labels == labels[candidate]] = labels[row]
                yield nodes[row], nodes[candidate]


def _iter_candidate_pairs(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row, candidate rows)`` for pairs that share an LSH table key, skipping rejected pairs."""
    nodes = np.array(tile["node"])
    sides = np.array(tile["side"])
    half_keys = (
        tile["halves"].combine_chunks().flatten().to_numpy().reshape(len(tile), 2, -1)
    )
    row_by_node = dict(zip(nodes.tolist(), range(len(tile))))
    is_rejected = np.zeros((len(tile), len(tile)), bool)
    for row, rejected_nodes in enumerate(tile["refused"].to_pylist()):
        other_rows = [
            row_by_node[node] for node in rejected_nodes or () if node in row_by_node
        ]
        is_rejected[row, other_rows] = is_rejected[other_rows, row] = True

    first_block = np.flatnonzero(sides == 0)
    has_second_block = sides.any()
    for row in np.flatnonzero(sides == has_second_block):
        other_rows = first_block if has_second_block else first_block[:row]
        shares_key = (half_keys[other_rows] == half_keys[row]).any(axis=2).all(axis=1)
        yield row, other_rows[shares_key & ~is_rejected[row, other_rows]]
