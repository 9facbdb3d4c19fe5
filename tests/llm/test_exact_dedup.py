"""Tests for exact substring and line deduplication."""

import random

import pytest

from shelfspark.llm.line_dedup import remove_repeated_lines
from shelfspark.llm.substring_dedup import remove_repeated_substrings
from tests.compare import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted,
    generate_prose,
    setting,
    table,
)


@pytest.mark.parametrize(("width", "bucket_size"), [(100, 4096), (100, 3), (11, 4096)])
def test_substring_dedup_matches_reference(spark, width, bucket_size):
    passage = generate_prose(0, 60)
    long_text = generate_prose(1, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "é" * 700,
        passage + passage,
    ]
    texts += [
        generate_prose(n, n % 7) + passage[n % 50 : 90 + n] + generate_prose(-n, 9)
        for n in range(2, 200)
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 900),
        long_text[:70],
        long_text[70:140],
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 40):
        result_df = remove_repeated_substrings(
            documents(spark, texts), width, bucket_size
        )
    assert collect_sorted(result_df, "removed_spans", "kept_bytes") == [
        *plain.substring_dedup(texts, width)
    ]


def test_null_id_sorts_first_and_duplicate_rows_count_as_one_document(spark):
    text = "\n".join(generate_prose(n, 30) for n in range(3))
    other_text = "\n".join(generate_prose(n, 30) for n in "abc")
    docs = table(
        spark, [(1, text), (None, text), (2, other_text), (2, other_text), (2, text)]
    )
    expected = [(1, False), (None, True), (2, True), (2, True), (2, False)]
    assert_rows_equal(
        remove_repeated_substrings(docs).selectExpr("doc_id", "n_removed = 0"), expected
    )
    assert_rows_equal(
        remove_repeated_lines(docs).selectExpr("doc_id", "text != ''"), expected
    )


@pytest.mark.parametrize("size", [1, 3, 5])
def test_line_dedup_matches_reference(spark, size):
    rng = random.Random(size)
    lines = [
        "a",
        "b",
        "c",
        "d",
        " a\r",
        "",
        " ",
        "é",
        generate_prose(1, 25),
        generate_prose(2, 50),
        generate_prose(3, 51),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(str(n % 9000) for n in range(20_000))]
    result_df = remove_repeated_lines(documents(spark, texts), size)
    assert collect_sorted(result_df, "n_removed_lines", "text") == [
        *plain.line_dedup(texts, size)
    ]


def test_line_match_extends_to_entire_duplicate_run(spark):
    texts = ["x\n1\n2\n3\n4\n5\ny", "own\n1\n2\n\n3\n4\n5\nend", "1\n2\nother"]
    result_df = remove_repeated_lines(documents(spark, texts))
    expected = [(texts[0], []), ("own\nend", [(1, 7)]), (texts[2], [])]
    assert collect_sorted(result_df, "text", "removed_runs") == expected
