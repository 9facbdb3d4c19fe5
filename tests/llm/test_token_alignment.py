import os
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfspark.llm import queries
from shelfspark.llm.intervals import Intervals, coalesce
from shelfspark.llm.token_alignment import (
    align_tokens,
    count_links,
    parse_groups,
    score_links,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    table,
)

# Edge cases for word splitting: whitespace variants, punctuation and special tokens.
EDGE_CASE_FRAGMENTS = [
    *"     \n\t\r\x0b\x1c\x00\x85\xa0\u1680\u2003\u2028\u205f\u3000\ufeff\ufffd",
    *"a Z é À 中 。 😀 7 42 . , ! ' 's 'll the ing <|endoftext|> <s> </s> <unk> <0x41>".split(),
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def align_plainly():
    """Return a reference aligner that encodes a full text and derives groups and links byte by byte."""
    tokenizer_a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model")
    )

    def piece_to_bytes(piece):
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        b_ids = tokenizer_b.encode(text or "")
        pieces = [
            piece_to_bytes(tokenizer_b.id_to_piece(token_id)) for token_id in b_ids
        ]
        if not text or b"".join(pieces) != f" {text}".encode():
            return [], []
        a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        token_sizes = [
            len(tokenizer_a.id_to_token(token_id)) for token_id in a_ids
        ], list(map(len, pieces))
        byte_to_a, byte_to_b = (
            [i for i, size in enumerate(sizes) for _ in range(size)]
            for sizes in token_sizes
        )
        shared_boundaries = sorted(
            {0} | set(accumulate(token_sizes[0])) & set(accumulate(token_sizes[1]))
        )
        groups = [
            (
                a_ids[byte_to_a[start] : byte_to_a[end - 1] + 1],
                b_ids[byte_to_b[start] : byte_to_b[end - 1] + 1],
            )
            for start, end in pairwise(shared_boundaries)
        ]
        return groups, [
            (a_ids[i], b_ids[j]) for i, j in set(zip(byte_to_a, byte_to_b, strict=True))
        ]

    return align


def compute_reference_scores(rows, align):
    alignments = [align(text) for _, text in rows]
    pair_counts = Counter(pair for _, links in alignments for pair in links)
    max_counts = Counter()
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), (groups, links) in zip(rows, alignments):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        serialized_groups = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        n_best = sum(pair_counts[pair] == max_counts[pair[1]] for pair in links)
        yield doc_id, *token_counts, len(groups), len(
            links
        ), serialized_groups, n_best, sum(map(pair_counts.get, links))


@pytest.mark.parametrize("max_broadcast_pairs", [1, 300, 2_000_000])
def test_edge_case_alignment_matches_full_text_encoding(
    spark, align_plainly, max_broadcast_pairs
):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 14)))
        for _ in range(4000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " ",
        "  ",
        "a ",
        "a▁b c",
        "▁",
        generate_prose(1, 30_000),
        "x" * 9000,
        "中" * 5000,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, "another text"),
        (None, "no id"),
        (None, None),
    ]
    conflicting_columns = {name: lit(1) for name in ("groups", "links", "n_a", "a.b")}
    aligned_df = align_tokens(table(spark, rows).withColumns(conflicting_columns))
    scored_df = score_links(
        aligned_df.withColumn("n_best", lit("replaced")), max_broadcast_pairs
    )
    assert_rows_equal(scored_df, compute_reference_scores(rows, align_plainly))


def test_parse_groups_returns_token_ids(spark, align_plainly):
    texts = [*EDGE_CASE_TEXTS, generate_prose(2, 50)]
    parsed_df = align_tokens(documents(spark, texts)).withColumn(
        "read", parse_groups(col("groups"))
    )
    actual = [
        list(map(tuple, groups)) for (groups,) in collect_sorted(parsed_df, "read")
    ]
    assert actual == [align_plainly(text)[0] for text in texts]


def test_marks_all_tied_pairs_as_best_and_preserves_other_columns(spark):
    rows = [
        ([(1, 9, 2), (2, 9, 1)], "x"),
        ([(2, 9, 1), (3, 9, 1)], "y"),
        ([], "z"),
        (None, None),
    ]
    schema = "links ARRAY<STRUCT<a_id: INT, b_id: INT, count: INT>>, total STRING"
    aligned_df = spark.createDataFrame(rows, schema)
    assert_rows_equal(
        count_links(aligned_df), [(1, 9, 2, True), (2, 9, 2, True), (3, 9, 1, False)]
    )
    assert_rows_equal(
        score_links(aligned_df), [("x", 3, 6), ("y", 1, 3), ("z", 0, 0), (None, 0, 0)]
    )


@pytest.mark.parametrize("texts", [[], [None], ["▁"]])
def test_input_without_tokens_returns_zero_counts(spark, texts):
    scored_df = score_links(align_tokens(documents(spark, texts)))
    assert_rows_equal(scored_df, [(0, 0, 0, 0, 0, "", 0, 0)] * len(texts))


def test_rejects_tokenizer_that_drops_bytes(spark):
    with pytest.raises(ValueError, match="byte-level"):
        align_tokens(documents(spark, []), tokenizer_file("word_bpe_49k.json"))


spans = st.lists(st.tuples(st.integers(0, 2), st.integers(1, 5)), max_size=8).map(
    lambda steps: np.cumsum(np.array(steps, np.int64)).reshape(-1, 2)
)


@settings(deadline=None, database=None, max_examples=300)
@given(spans, spans)
def test_intervals_with_gaps_are_grouped_and_linked_by_overlap(a, b):
    result = coalesce(Intervals(*a.T), Intervals(*b.T))
    overlaps = (a[:, None, 0] < b[None, :, 1]) & (b[None, :, 0] < a[:, None, 1])
    assert np.array_equal([result.a_linked, result.b_linked], np.nonzero(overlaps))
    intervals = [*a, *b]
    group_starts = {
        offset
        for offset, _ in intervals
        if not any(start < offset < end for start, end in intervals)
    }
    expected_groups = [
        sum(group_start <= start for group_start in group_starts) - 1
        for start, _ in intervals
    ]
    assert [*result.a_groups, *result.b_groups] == expected_groups


def test_token_alignments_report_matches_reference(
    spark, sample_dir, sample_documents, align_plainly
):
    expected = [
        (
            *counts,
            n_best,
            total,
            serialized_groups and sha256(serialized_groups.encode()).hexdigest(),
        )
        for *counts, serialized_groups, n_best, total in compute_reference_scores(
            sample_documents, align_plainly
        )
    ]
    assert_rows_equal(queries.token_alignments(spark, sample_dir), expected)
