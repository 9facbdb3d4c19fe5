"""Exact BM25 search for batches of queries over a length-stratified inverted index.

``build_index`` shards the corpus within its input partitions, so no text is shuffled and neither
frequent terms nor common document lengths skew shard sizes. ``search`` joins the query terms to the
index, finds each shard's top-k documents (see ``stratified_index``) and merges the results.

Indexes can be updated incrementally without rereading the corpus: ``merge_indexes`` combines an
index of the new documents with one written by ``save_index``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    ln,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfspark.llm.arrays import Texts, iter_row_slices, run_start_mask
from shelfspark.llm.frames import (
    NULL_ID,
    ascii_lower,
    document_key,
    store,
    text_or_empty,
)
from shelfspark.llm.stratified_index import (
    TERM_PATTERN,
    Postings,
    BM25Scoring,
    Shard,
    count_terms,
)
from shelfspark.operators.hot_groups import broadcast_if_small
from shelfspark.operators.shape import union_all

_RUN_TYPE = pa.struct({"stratum": pa.int32(), "tf": pa.int32(), "size": pa.int32()})
_TERM_FIELDS = {
    "term": pa.string(),
    "df": pa.int64(),
    "runs": pa.list_(_RUN_TYPE),
    "documents": pa.list_(pa.int32()),
}
_SHARD_FIELDS = {"doc_ids": pa.list_(pa.int64()), "normalisers": pa.list_(pa.int64())}
_ENTRY_SCHEMA = pa.schema({"shard": pa.int64(), **_TERM_FIELDS, **_SHARD_FIELDS})
_HIT_SCHEMA = pa.schema({"query": pa.int64(), "id": pa.int64(), "score": pa.int64()})

_COUNT_BATCH_BYTES = 4 * 2**20


class SearchIndex(NamedTuple):
    """A reusable search index that can be persisted with ``save_index``.

    Attributes:
        shards: one row per ``shard``, with its ``doc_ids`` and per-stratum ``normalisers``.
        postings: one row per ``shard`` and ``term``, with the shard-local document frequency
            ``df``, the ``runs`` (``stratum``, ``tf``, ``size``) and their ``documents``. Strata and
            documents are indices into the shard's lists.
    """

    shards: DataFrame
    postings: DataFrame
    scoring: BM25Scoring


def build_index(
    docs: DataFrame, scoring: BM25Scoring = BM25Scoring(), shard_bytes: int = 16 * 2**20
) -> SearchIndex:
    """Index every term in the full text of each document, lowercasing ASCII letters.

    Each row is a separate document, even if it is a duplicate or has a null id. Texts that are null
    or have no terms are excluded from all statistics and never match. Empty input produces an empty
    index. Extra columns are ignored. A shard exceeds ``shard_bytes`` by at most one text.
    """
    text, (id_col, _) = make_valid_utf8(text_or_empty()), document_key()
    totals = _corpus_totals(docs)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_row_slices(batch["text"], shard_bytes):
                postings = Postings.of(batch["text"][rows])
                shard_id = batch["n"][rows.start]
                yield from _build_shard_entries(
                    shard_id, batch["id"][rows], postings, scoring, *totals
                )

    texts = docs.select(
        id_col, text.alias("text"), monotonically_increasing_id().alias("n")
    )
    return _index_from_entries(
        texts.mapInArrow(index_partition, from_arrow_schema(_ENTRY_SCHEMA)), scoring
    )


def merge_indexes(first: SearchIndex, *others: SearchIndex) -> SearchIndex:
    """Merge indexes into one that ranks as if it had been built from the combined corpus.

    Normalisers depend on the corpus-wide mean document length, so each shard is restratified from
    its postings alone, using the scoring of ``first``. Documents stay in their shards, which keeps
    shard sizes bounded. A document in several indexes is counted once per index, and empty indexes
    contribute nothing.
    """
    indexes = list(enumerate([first, *others]))
    scoring = first.scoring
    postings = union_all(
        index.postings.withColumn("source", lit(i)) for i, index in indexes
    )
    shards = union_all(
        index.shards.withColumn("source", lit(i)) for i, index in indexes
    )
    shards = store(shards.withColumn("number", monotonically_increasing_id()), "shards")
    n_documents = shards.agg(F.sum(size("doc_ids"))).first()[0]
    n_terms = (
        postings.select(inline("runs")).selectExpr("sum(bigint(tf) * size)").first()[0]
    )

    def restratify_shard(term_rows: pa.Table, shard_metadata: pa.Table) -> pa.Table:
        shard_id = shard_metadata["number"][0]
        doc_ids = shard_metadata["doc_ids"][0].values
        entries = _build_shard_entries(
            shard_id,
            doc_ids,
            Postings.of_rows(term_rows),
            scoring,
            n_documents,
            n_terms,
        )
        return pa.Table.from_batches(entries, _ENTRY_SCHEMA)

    by_shard = postings.groupBy("source", "shard").cogroup(
        shards.groupBy("source", "shard")
    )
    return _index_from_entries(
        by_shard.applyInArrow(restratify_shard, from_arrow_schema(_ENTRY_SCHEMA)),
        scoring,
    )


def save_index(index: SearchIndex, path: str) -> None:
    """Write the index to a new directory.

    The scoring parameters are written last, so a partially written index cannot be loaded.
    """
    index.shards.write.parquet(f"{path}/shards")
    index.postings.write.parquet(f"{path}/postings")
    scoring_columns = (
        lit(value).alias(name) for name, value in asdict(index.scoring).items()
    )
    one_row = index.shards.sparkSession.range(1, numPartitions=1)
    one_row.select(*scoring_columns).write.parquet(f"{path}/scoring")


def load_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load an index written by ``save_index``, with the scoring used to build its strata."""
    scoring = BM25Scoring(**spark.read.parquet(f"{path}/scoring").first().asDict())
    shards, postings = (
        spark.read.parquet(f"{path}/{name}") for name in ("shards", "postings")
    )
    return SearchIndex(shards, postings, scoring)


def search(
    index: SearchIndex, queries: DataFrame, k: int = 10, queries_per_block: int = 2048
) -> DataFrame:
    """Return the top ``k`` documents per query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` must have ``item_id`` and ``text``; other columns are ignored. Terms are weighted by
    their frequency in the query. Ranks start at 1, and ties are broken by ``doc_id``, nulls first.
    Only positive scores are ranked, so a query that is null, empty or has no indexed term returns
    no rows. Queries are deduplicated by id and text; different texts with the same id, including
    a null id, are ranked independently.

    Each task searches one shard for about ``queries_per_block`` queries at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distinct_queries = queries.select(
        "item_id", text_or_empty().alias("text")
    ).distinct()
    numbered_queries = store(
        distinct_queries.withColumn("query", monotonically_increasing_id()), "queries"
    )
    n_blocks = max(1, ceil(numbered_queries.count() / queries_per_block))
    scoring = index.scoring

    def search_shard(term_rows: pa.Table, shard_metadata: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard_top_k(term_rows, shard_metadata, scoring, k), _HIT_SCHEMA
        )

    matched_postings = index.postings.join(
        _weight_query_terms(index, numbered_queries, n_blocks), "term"
    ).drop("term", "df")
    shards = index.shards.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    hits = (
        matched_postings.groupBy("shard", "block")
        .cogroup(shards.toDF(*shards.columns).groupBy("shard", "block"))
        .applyInArrow(search_shard, from_arrow_schema(_HIT_SCHEMA))
    )
    rank = row_number().over(Window.partitionBy("query").orderBy(desc("score"), "id"))
    return (
        hits.withColumn("rank", rank)
        .where(col("rank") <= k)
        .join(numbered_queries.select("query", "item_id"), "query")
        .select("item_id", "rank", nullif("id", lit(NULL_ID)).alias("doc_id"), "score")
    )


def _corpus_totals(docs: DataFrame) -> tuple[int, int]:
    """Return the number of documents with at least one term, and the total term count."""

    @arrow_udf("BIGINT")
    def count_terms_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_row_slices(texts, _COUNT_BATCH_BYTES):
                yield pa.array(count_terms(Texts.of(texts[rows])))

    doc_lengths = docs.select(
        count_terms_udf(text_or_empty().cast("binary")).alias("n")
    )
    return tuple(doc_lengths.agg(count_if(col("n") > 0), F.sum("n")).first())


def _index_from_entries(entries: DataFrame, scoring: BM25Scoring) -> SearchIndex:
    entries = store(entries, "search-index")
    return SearchIndex(
        entries.where("term IS NULL").select("shard", *_SHARD_FIELDS),
        entries.where("term IS NOT NULL").select("shard", *_TERM_FIELDS),
        scoring,
    )


def _build_shard_entries(
    shard_id: pa.Scalar,
    doc_ids: pa.Array,
    postings: Postings,
    scoring: BM25Scoring,
    n_documents: int,
    n_terms: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's metadata entry, followed by its term entries."""
    doc_lengths = np.bincount(
        postings.documents, postings.frequencies, len(doc_ids)
    ).astype(np.int64)
    if not (has_terms := doc_lengths > 0).any():
        return
    renumbered = np.int32(np.cumsum(has_terms) - 1)[postings.documents]
    doc_normalisers = [
        scoring.normaliser(n, n_documents, n_terms)
        for n in doc_lengths[has_terms].tolist()
    ]
    normalisers, strata = np.unique(doc_normalisers, return_inverse=True)
    shard_columns = {
        "doc_ids": [doc_ids.to_numpy()[has_terms]],
        "normalisers": [normalisers],
    }
    term_columns = postings._replace(documents=renumbered).stratified(strata)
    for columns, n_rows in (
        (shard_columns, 1),
        (term_columns, len(postings.vocabulary)),
    ):
        null_columns = {
            field.name: pa.nulls(n_rows, field.type) for field in _ENTRY_SCHEMA
        }
        yield pa.record_batch(
            {**null_columns, **columns, "shard": pa.repeat(shard_id, n_rows)},
            _ENTRY_SCHEMA,
        )


def _weight_query_terms(
    index: SearchIndex, queries: DataFrame, n_blocks: int
) -> DataFrame:
    """Return the IDF ``weight`` and per-query counts (``uses``) for each ``term`` and ``block``."""
    terms = regexp_extract_all(ascii_lower(col("text")), lit(TERM_PATTERN), 0)
    query_terms = store(
        queries.select("query", explode(terms).alias("term"))
        .groupBy("query", "term")
        .count()
        .groupBy("term", pmod(F.hash("query"), lit(n_blocks)).alias("block"))
        .agg(collect_list(struct("query", "count")).alias("uses")),
        "query-terms",
    )
    n_documents = index.shards.agg(F.sum(size("doc_ids"))).scalar()
    idf = floor(1000 * ln((2 * n_documents + 2) / (2 * col("df") + 1)))
    weights = (
        index.postings.join(
            broadcast_if_small(query_terms.select("term")), "term", "left_semi"
        )
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
        .select("term", idf.alias("weight"))
    )
    return broadcast_if_small(query_terms.join(weights.where("weight > 0"), "term"))


def _search_shard_top_k(
    term_rows: pa.Table, shard_metadata: pa.Table, scoring: BM25Scoring, k: int
) -> Iterator[pa.RecordBatch]:
    if not len(term_rows):
        return
    shard = Shard(
        term_rows,
        *(shard_metadata[name][0].values.to_numpy() for name in _SHARD_FIELDS),
        scoring,
    )
    uses = term_rows["uses"].combine_chunks()
    term_indices = uses.value_parent_indices().to_numpy()
    query_ids, term_counts = map(np.asarray, uses.flatten().flatten())
    weights = term_counts * term_rows["weight"].to_numpy()[term_indices]
    query_order = np.argsort(query_ids)
    for indices in np.split(
        query_order, np.flatnonzero(run_start_mask(query_ids[query_order]))[1:]
    ):
        doc_ids, scores = shard.best(term_indices[indices], weights[indices], k)
        yield pa.record_batch(
            [np.full(len(doc_ids), query_ids[indices[0]]), doc_ids, scores], _HIT_SCHEMA
        )
