"""Cluster near duplicates using MinHash LSH with tensored banding and exact Jaccard verification.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no
   further work.
2. Half keys unique to one node are dropped. Pairs of the remaining keys form the LSH *buckets*.
3. In the diagonal tables, which pair half keys with the same index, each bucket's members are
   compared with one *pivot*, the member with the most shared half keys. Verified matches form
   connected components. In all tables, each component then represents its members, and a bucket
   with a single component needs no further comparisons.
4. Components that share a bucket may still match. They are grouped transitively into *families*,
   within which ``tiles`` verifies every remaining pair that shares a table key.

No bucket is capped or collected into one task, and n duplicates take about n comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    getbit,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    row_number,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfspark.llm.components import connected_components
from shelfspark.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    NULL_ID,
    document_key,
    salted_join,
    store,
    prevent_broadcast,
    text_or_empty,
)
from shelfspark.llm.minhash import SIGNATURE_SCHEMA, SimilarityConfig
from shelfspark.llm.tiles import find_links_within_families
from shelfspark.operators.bloom import mark_members
from shelfspark.storage import release


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``digest`` (the text hash), ``n_shingles``, ``component_id`` and ``kept``;
    other columns are dropped. The first document of each component is kept, and its id, even if
    null, becomes the component id. A text that is null or has no words has an empty shingle set,
    matches nothing and is kept. Different texts with the same id are separate documents. Texts are
    never truncated, and empty input returns no rows.
    """
    signatures = store(_compute_signatures(docs, similarity), "signatures")
    nodes = store(_build_nodes(signatures), "nodes")
    candidates = store(_find_candidate_nodes(nodes, similarity), "candidates")
    texts = store(_get_candidate_texts(candidates, docs), "candidate-texts")
    roots = _cluster_candidates(candidates, texts, similarity)
    release(candidates, texts)

    clustered_nodes = _with_components(
        nodes.select("node", "set_hash", *DOCUMENT_KEY_COLUMNS), roots
    )
    leaders = clustered_nodes.groupBy("component").agg(
        F.min(struct(*DOCUMENT_KEY_COLUMNS)).alias("leader")
    )
    leaders_by_set = salted_join(
        clustered_nodes, leaders, "component", ["set_hash"]
    ).select("set_hash", "leader")
    leader = coalesce("leader", struct(*DOCUMENT_KEY_COLUMNS))
    return salted_join(
        signatures, leaders_by_set, "set_hash", DOCUMENT_KEY_COLUMNS, "left"
    ).select(
        nullif("id", lit(NULL_ID)).alias("doc_id"),
        "digest",
        "n_shingles",
        nullif(leader.id, lit(NULL_ID)).alias("component_id"),
        (leader == struct(*DOCUMENT_KEY_COLUMNS)).alias("kept"),
    )


def deduplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, deduplicated by id and text.

    Rows that a Bloom filter shows to be neither dropped nor duplicated bypass the shuffle.
    """
    (id_col, _), key_hash = document_key(), xxhash64(*DOCUMENT_KEY_COLUMNS)
    key_counts = (
        find_near_duplicates(docs, similarity).groupBy(id_col, "digest", "kept").count()
    )
    duplicate_keys = store(
        key_counts.filter("NOT kept OR count > 1").withColumn("hash", key_hash),
        "surplus",
    )
    keyed_rows = docs.select(struct("*").alias("row"), *document_key()).withColumn(
        "hash", key_hash
    )
    flagged = mark_members(keyed_rows, duplicate_keys, "hash", "may_go")
    deduplicated = (
        flagged.filter("may_go")
        .withColumn(
            "copy",
            row_number().over(
                Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(lit(0))
            ),
        )
        .filter("copy = 1")
        .join(
            prevent_broadcast(duplicate_keys.filter("NOT kept")),
            DOCUMENT_KEY_COLUMNS,
            "left_anti",
        )
    )
    return (
        flagged.filter("NOT may_go").select("row.*").union(deduplicated.select("row.*"))
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @arrow_udf(SIGNATURE_SCHEMA)
    def signature_udf(texts: pa.Array) -> pa.Array:
        return similarity.sign(texts)

    return docs.select(
        *document_key(), signature_udf(text_or_empty()).alias("set")
    ).select(*DOCUMENT_KEY_COLUMNS, "set.*")


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Build one node per distinct non-empty shingle set, represented by its first document.

    The result must be materialised for node ids to be stable.
    """
    return (
        signatures.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(
            F.min(
                struct(*DOCUMENT_KEY_COLUMNS, col("n_shingles").alias("size"), "halves")
            ).alias("first")
        )
        .select("set_hash", "first.*", monotonically_increasing_id().alias("node"))
    )


def _cluster_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each matched ``node`` to its component's ``root``, omitting the roots themselves."""
    checked_pairs = _verify_pairs(
        _pair_with_pivots(candidates, similarity), texts, similarity
    )
    roots = connected_components(checked_pairs.filter("linked").select("a", "b"))

    clustered_nodes = _with_components(candidates, roots)
    families = connected_components(
        _find_component_collisions(clustered_nodes, similarity)
    )
    if families.isEmpty():
        return roots
    families = families.union(families.select("root", "root").distinct())
    rejected_pivots = (
        checked_pairs.filter("NOT linked").groupBy("a").agg(collect_list("b"))
    )
    members = salted_join(
        clustered_nodes.select("node", "size", "halves", "component"),
        families.toDF("component", "family"),
        "component",
        ["node"],
    ).join(rejected_pivots.toDF("node", "refused"), "node", "left")
    links = find_links_within_families(store(members, "members"), texts, similarity)
    return connected_components(links.union(roots))


def _find_candidate_nodes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes with shared half keys in both collections, listed in ``left`` and ``right``.

    Only half keys unique to one node are joined back, as a bitmask per node. An aggregation finds
    them together with their node, so a frequent half key is never used as a join key.
    """
    collection_size = similarity.collection_size
    mask_exprs = (
        f"bit_or(if(number DIV 64 = {word_index}, shiftleft(1L, number % 64), 0))"
        for word_index in range(-(-2 * collection_size // 64))
    )
    unique_key_masks = (
        nodes.select("node", posexplode("halves").alias("number", "half"))
        .groupBy("half", "number")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(expr(f"array({', '.join(mask_exprs)}) AS alone"))
    )

    def get_shared_half_keys(offset: int) -> Column:
        def keep_if_shared(half_key: Column, index: Column) -> Column:
            mask_word = coalesce(col("alone")[shiftright(offset + index, 6)], lit(0))
            is_shared = getbit(mask_word, (offset + index) % 64) == 0
            return when(
                is_shared, struct(index.alias("number"), half_key.alias("half"))
            )

        return array_compact(
            transform(F.slice("halves", offset + 1, collection_size), keep_if_shared)
        )

    return (
        nodes.join(prevent_broadcast(unique_key_masks), "node", "left")
        .withColumns(
            {
                "left": get_shared_half_keys(0),
                "right": get_shared_half_keys(collection_size),
            }
        )
        .select("node", "size", "halves", "left", "right", *DOCUMENT_KEY_COLUMNS)
        .filter("size(left) > 0 AND size(right) > 0")
    )


def _get_candidate_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select(*document_key(), text_or_empty().cast("binary").alias("text"))
    candidate_keys = prevent_broadcast(candidates.select("node", *DOCUMENT_KEY_COLUMNS))
    return (
        texts.join(candidate_keys, DOCUMENT_KEY_COLUMNS)
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .drop(*DOCUMENT_KEY_COLUMNS)
    )


def _assign_lsh_buckets(
    candidates: DataFrame, similarity: SimilarityConfig, diagonal: bool = False
) -> DataFrame:
    """Assign each node a bucket in every LSH table where both of its half keys are shared.

    If ``diagonal`` is set, use only the tables that pair half keys with the same index.
    """

    def build_bucket_keys(a: Column) -> Column:
        right_halves = (
            F.filter("right", lambda b: b.number == a.number) if diagonal else "right"
        )
        return transform(right_halves, lambda b: xxhash64(a.half, b.half))

    n_shared = (size("left") + size("right")).alias("shared")
    buckets = explode(flatten(transform("left", build_bucket_keys))).alias("bucket")
    max_match_size = similarity.largest_partner(col("size"), col("size")).alias("room")
    return candidates.select("*", max_match_size, n_shared, buckets).drop(
        "halves", "left", "right", *DOCUMENT_KEY_COLUMNS
    )


def _pair_with_pivots(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the distinct pairs of a node ``a`` and the pivot ``b`` of each of its diagonal buckets."""
    members = _assign_lsh_buckets(candidates, similarity, diagonal=True)
    pivot = F.max(struct("shared", "node", "size", "room")).alias("pivot")
    return (
        salted_join(members, members.groupBy("bucket").agg(pivot), "bucket", ["node"])
        .filter("node <> pivot.node AND size <= pivot.room AND pivot.size <= room")
        .selectExpr("node AS a", "pivot.node AS b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the full shingle sets of each node ``a`` and pivot ``b``; flag matches as ``linked``."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pivot = pivot_shingles = None
        for batch in batches:
            match_flags = []
            for pivot, node_text, pivot_text in zip(
                batch["b"].to_pylist(), batch["a_text"], batch["b_text"]
            ):
                if pivot != current_pivot:
                    current_pivot = pivot
                    pivot_shingles = similarity.shingles(pivot_text.as_py())
                match_flags.append(
                    similarity.links(
                        similarity.shingles(node_text.as_py()), pivot_shingles
                    )
                )
            yield batch.select(["a", "b"]).append_column(
                "linked", pa.array(match_flags, pa.bool_())
            )

    a_texts, b_texts = (
        prevent_broadcast(texts.selectExpr(f"node {side}", f"text {side}_text"))
        for side in "ab"
    )
    with_a_text = store(pairs.join(a_texts, "a"), "pairs")
    with_both_texts = salted_join(with_a_text, b_texts, "b", ["a"])
    checked_pairs = store(
        with_both_texts.mapInArrow(
            verify_partition, "a BIGINT, b BIGINT, linked BOOLEAN"
        ),
        "judged",
    )
    release(with_a_text)
    return checked_pairs


def _find_component_collisions(
    clustered_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the components that share a bucket in any LSH table."""
    bucket_components = store(
        _assign_lsh_buckets(clustered_nodes, similarity)
        .groupBy("bucket", "component")
        .agg(F.min("size").alias("size"), F.max("room").alias("room")),
        "buckets",
    )
    bucket_stats = bucket_components.groupBy("bucket").agg(
        F.min("component").alias("first"),
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
        (count("*") > 1).alias("mixed"),
    )
    pairs = (
        salted_join(
            bucket_components, bucket_stats.filter("mixed"), "bucket", ["component"]
        )
        .filter("component <> first AND size <= most_room AND room >= least_size")
        .selectExpr("component AS a", "first AS b")
    )
    collisions = store(pairs.distinct(), "meetings")
    release(bucket_components)
    return collisions


def _with_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    clustered_nodes = nodes.join(roots, "node", "left").withColumn(
        "component", coalesce("root", "node")
    )
    return store(clustered_nodes.drop("root"), "components")
