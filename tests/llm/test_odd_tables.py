"""Test all operators and stages on empty tables, nulls, duplicate rows and column name conflicts."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from shelfspark.llm import frames
from shelfspark.llm.compression_quality import CompressionModel, score_quality
from shelfspark.llm.decontamination import find_contamination
from shelfspark.llm.line_dedup import remove_repeated_lines
from shelfspark.llm.near_dedup import find_near_duplicates
from shelfspark.llm.quality_rules import classify_quality
from shelfspark.llm.queries import chat_digests
from shelfspark.llm.secret_scan import find_secrets
from shelfspark.llm.substring_dedup import remove_repeated_substrings
from shelfspark.llm.token_counts import count_tokens, line_sections
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, table

CLEAN_ROWS = [
    (None, generate_prose(1, 80)),
    (20, generate_prose(2, 80)),
    (21, generate_prose(3, 80)),
    (21, generate_prose(4, 80)),
]
ROWS = [*enumerate(EDGE_CASE_TEXTS), *CLEAN_ROWS, CLEAN_ROWS[1], (None, None)]
CONFLICTING_COLUMNS = "id digest _spare _salt spans kept votes secrets sections others score n_words".split()

OPERATORS = {
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("1 item_id", "text")
    ),
    "substrings": remove_repeated_substrings,
    "token_counts": lambda docs: count_tokens(docs, line_sections()),
    "secrets": find_secrets,
    "rules": lambda docs: classify_quality(docs)[0],
    "compression": lambda docs: score_quality(docs, CompressionModel(b"bad", b"good")),
    "lines": remove_repeated_lines,
    "near_duplicates": find_near_duplicates,
}


@pytest.fixture
def docs(spark):
    return table(spark, ROWS).withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(docs, name):
    result_df = OPERATORS[name](docs)
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(doc_id) for doc_id, _ in ROWS
    )
    first, second = (row for row in rows if row.doc_id == 20)
    assert first == second
    assert OPERATORS[name](docs.limit(0)).collect() == []


@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES[:-1]))
def test_stage_preserves_clean_rows_and_schema(spark, sample_dir, docs, name):
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    expected = {"quality_rules": [*CLEAN_ROWS, CLEAN_ROWS[1]], "near_dedup": set(ROWS)}
    result_df = stage(spark, docs, sample_dir)
    assert result_df.dtypes == docs.dtypes
    assert_rows_equal(
        result_df,
        [(*row, *CONFLICTING_COLUMNS, "a.b") for row in expected.get(name, ROWS)],
    )
    assert stage(spark, docs.limit(0), sample_dir).collect() == []


def test_pipeline_does_not_truncate_long_text(spark, sample_dir, tokenizer):
    text = "\n".join(generate_prose(seed, 100) for seed in range(300))
    docs = table(spark, [(1, text)])
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = frames.store(stage(spark, docs, sample_dir), name)
    assert_rows_equal(
        docs.agg(F.sum("length")), [(len(tokenizer.encode(text).ids) + 1,)]
    )


def test_every_row_is_packed(spark, sample_dir, docs):
    packed_df = corpus_pipeline.pack_sequences(spark, docs, sample_dir)
    assert_rows_equal(packed_df.select("doc_id"), [row[:1] for row in ROWS])
    assert (
        corpus_pipeline.pack_sequences(spark, docs.limit(0), sample_dir).collect() == []
    )


def test_quality_rules_line_dedup_and_chat_digests_use_no_python_udfs(
    spark, monkeypatch, capsys
):
    def explain_and_write(df, purpose, write=frames.scratch_table):
        df.explain()
        return write(df, purpose)

    monkeypatch.setattr(frames, "scratch_table", explain_and_write)
    input_df = spark.range(3).selectExpr(
        "id doc_id", "id conv_id", "id turn", "'' role", "'a' text"
    )
    for result_df in (
        classify_quality(input_df)[0],
        remove_repeated_lines(input_df),
        chat_digests(input_df),
    ):
        result_df.explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 3
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plans)
