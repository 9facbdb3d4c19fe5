import re
from collections import Counter
from math import floor, log

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, make_valid_utf8, regexp_count

from shelfspark.llm import queries
from shelfspark.llm.arrays import Texts
from shelfspark.llm.lexical_search import (
    build_index,
    load_index,
    merge_indexes,
    save_index,
    search,
)
from shelfspark.llm.stratified_index import (
    TERM_PATTERN,
    Postings,
    BM25Scoring,
    Shard,
    count_terms,
)
from tests.compare import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, table


def extract_terms(text):
    return re.findall("[a-z0-9\x80-\U0010ffff]+", plain.lower(text))


def score_every_document(rows, items, k=10, k1=8, b=75):
    documents = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    n_docs = len(documents)
    total_terms = sum(term_freqs.total() for _, term_freqs in documents)
    doc_freqs = Counter(term for _, term_freqs in documents for term in term_freqs)
    for item_id, text in set(items):
        query_terms, scored_docs = extract_terms(text), []
        for doc_id, term_freqs in documents:
            length_norm = 100 - b + b * term_freqs.total() * n_docs // total_terms
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
                * (
                    10**9
                    * term_freqs[term]
                    // (1000 * term_freqs[term] + k1 * length_norm)
                )
                for term in query_terms
                if term in term_freqs
            )
            scored_docs += [(-score, doc_id is not None, doc_id)] * (score > 0)
        for rank, (score, _, doc_id) in enumerate(sorted(scored_docs)[:k], 1):
            yield item_id, rank, doc_id, -score


def make_items_df(spark, items):
    return spark.createDataFrame(items, "item_id STRING, text STRING")


@pytest.fixture(scope="module")
def rows():
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 3 + seed * 7 % 200) for seed in range(300)),
    ]
    texts += [*["Tied KA ka_lo"] * 40, generate_prose(1, 40_000), "ka " * 70_000]
    doc_rows = list(enumerate(texts))[::-1]
    edge_case_rows = [(None, "tied ka ka lo"), (7, "x ÄÖ"), (None, None)]
    return [*doc_rows, doc_rows[5], doc_rows[100], *edge_case_rows]


ITEMS = [
    *((f"odd{i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *((f"prose{seed}", generate_prose(seed, 12)) for seed in range(25)),
    *[("repeated", "tied TIED lo")] * 2,
    ("repeated", "mi"),
    ("unknown", "zzz"),
    ("case", "äö"),
    ("long", generate_prose(2, 2000)),
    (None, "ka"),
]


@pytest.mark.parametrize(("shard_bytes", "block_queries"), [(2**24, 2048), (9000, 5)])
def test_ranking_matches_brute_force_scoring(spark, rows, shard_bytes, block_queries):
    conflicting_columns = {
        name: lit(name) for name in "id n shard term score rank query a.b".split()
    }
    index = build_index(
        table(spark, rows).withColumns(conflicting_columns), shard_bytes=shard_bytes
    )
    items_df = make_items_df(spark, ITEMS).withColumns(conflicting_columns)
    assert_rows_equal(
        search(index, items_df, 10, block_queries), score_every_document(rows, ITEMS)
    )


def test_saved_index_preserves_scoring_parameters(spark, rows, tmp_path):
    index = build_index(table(spark, rows), BM25Scoring(k1_tenths=12, b_percent=100))
    save_index(index, f"{tmp_path}/index")
    result_df = search(
        load_index(spark, f"{tmp_path}/index"), make_items_df(spark, ITEMS), k=3
    )
    assert_rows_equal(result_df, score_every_document(rows, ITEMS, k=3, k1=12, b=100))


def test_merged_index_ranking_matches_combined_corpus(spark, rows):
    batches = [rows[:60], [], rows[50:]]
    merged_index = merge_indexes(
        *(build_index(table(spark, batch), shard_bytes=9000) for batch in batches)
    )
    result_df = search(merged_index, make_items_df(spark, ITEMS))
    assert_rows_equal(result_df, score_every_document(sum(batches, []), ITEMS))


def test_merging_empty_indexes_returns_empty_index(spark):
    empty_index = build_index(table(spark, [(1, None)]))
    assert merge_indexes(empty_index, empty_index).shards.isEmpty()


@pytest.mark.parametrize(
    ("texts", "items"), [([], ITEMS), ([None, "", "?!"], ITEMS), (["ka lo"], [])]
)
def test_search_returns_no_rows_without_terms_or_queries(spark, texts, items):
    index = build_index(table(spark, enumerate(texts)))
    assert search(index, make_items_df(spark, items)).collect() == []


def test_term_in_every_document_has_zero_idf(spark):
    index = build_index(spark.range(2000).selectExpr("id AS doc_id", "'same' AS text"))
    assert search(index, make_items_df(spark, [("q", "same")])).collect() == []


def test_count_terms_matches_regexp_count(spark):
    # The last three inputs are intentionally invalid UTF-8.
    texts = [
        (text or "").encode() for text in [*EDGE_CASE_TEXTS, "ab", "cd", "", "e_f "]
    ]
    texts += [b"a\xe8 b", b"\xff", b"\xf0\x9f,x\xc3"]
    match_count = regexp_count(
        make_valid_utf8(col("raw").cast("string")), lit(TERM_PATTERN)
    )
    counts_df = spark.createDataFrame(
        list(enumerate(texts)), "n INT, raw BINARY"
    ).select("n", match_count)
    assert_rows_equal(
        counts_df, enumerate(count_terms(Texts.of(pa.array([b"cut off", *texts])[1:])))
    )


def test_postings_are_sorted_by_stratum_then_descending_frequency():
    postings = Postings.of(pa.array(["a b", "a a", "A", "b a"])).stratified(
        np.array([1, 1, 0, 1])
    )
    first_row = pa.table(postings).to_pylist()[0]
    assert [tuple(run.values()) for run in first_row["runs"]] == [
        (0, 1, 1),
        (1, 2, 1),
        (1, 1, 2),
    ]
    assert (first_row["term"], first_row["df"], first_row["documents"]) == (
        "a",
        4,
        [2, 1, 0, 3],
    )


def test_prunes_strata_that_cannot_reach_top_k():
    doc_ids = np.arange(200)
    postings = Postings.of(
        pa.array(["wanted" + " other" * n for n in doc_ids])
    ).stratified(doc_ids)
    shard = Shard(pa.table(postings), doc_ids, 25 + doc_ids, BM25Scoring())
    top_ids, _ = shard.best(np.array([0]), np.array([1000]), k=3)
    assert top_ids.tolist() == [0, 1, 2] and shard.visits < 10


def test_top_documents_report_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    expected = conn.sql(queries.TOP_DOCUMENTS_SQL).fetchall()
    assert expected
    assert_rows_equal(queries.top_documents(spark, sample_dir), expected)
