"""Tests for tokenization, sequence packing and token counting."""

import os
import random
import struct
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from shelfspark.llm import tokenizing
from shelfspark.llm.arrays import Texts
from shelfspark.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from shelfspark.llm.token_counts import count_tokens, join_fields
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    setting,
)


@pytest.mark.parametrize("file", [tokenizing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(spark, monkeypatch, file):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 20_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rng = random.Random(1)
    encoder = tokenizing.Encoder(tokenizing.broadcast_vocabulary(spark, path).value)
    reference_tokenizer = Tokenizer.from_file(path)
    fragments = [
        *"  \n\t.,!#×÷'ab1éɏ—😀  　\x85\x1c\x7f",
        "'s",
        ".\n",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)
        ]
        tokens, starts, ends = encoder.encode_with_spans(Texts.of(pa.array(texts)))
        for text, token_start, token_end in zip(
            texts, tokens.offsets, tokens.offsets[1:]
        ):
            expected = reference_tokenizer.encode(text, add_special_tokens=False)
            assert tokens.ids[token_start:token_end].tolist() == expected.ids
            assert (
                list(zip(starts[token_start:token_end], ends[token_start:token_end]))
                == expected.offsets
            )


def test_packer_selects_best_fit_open_bin():
    rng, packer, free_spaces, used_by_bin = (
        random.Random(2),
        BestFitPacker(50, 4),
        [],
        defaultdict(int),
    )
    for _ in range(3000):
        size = rng.randint(1, 50)
        best_fit_space = min(
            (space for space in free_spaces if space >= size), default=50
        )
        if best_fit_space < 50:
            free_spaces.remove(best_fit_space)
        elif len(free_spaces) == 4 and size < 50:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit_space - size] * (best_fit_space > size)
        bin_id, offset = packer.place(size)
        assert offset == 50 - best_fit_space == used_by_bin[bin_id]
        used_by_bin[bin_id] += size


@pytest.mark.parametrize("lookahead", [1, 10])
def test_streaming_packing_is_independent_of_batch_boundaries(spark, lookahead):
    pieces_df = spark.range(300).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * id % 47 AS length"
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        packed_df = pack_pieces(
            pieces_df, 300, capacity=50, open_bins=3, lookahead=lookahead
        )
        lengths, offsets = zip(*collect_sorted(packed_df, "length", "offset"))
    assert list(offsets) == plain.best_fit_offsets(lengths, 50, 3, lookahead)[0]


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_prose(0, 20_000),
    ]
    texts += [generate_prose(n, n % 25) for n in range(300)]
    pieces_df = split_into_pieces(documents(spark, texts), capacity=64)
    packed_df = pack_pieces(
        pieces_df, len(texts), capacity=64, open_bins=16, stream_documents=100
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        token_ids = struct.unpack_from(
            f"<{row.length}I", sequences[row.sequence_id], 4 * row.offset
        )
        tokens_by_doc[row.doc_id] += token_ids
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert list(tokens_by_doc.values()) == expected
    assert max(map(len, sequences.values())) == 4 * 64
    assert sum(map(len, sequences.values())) == 4 * sum(map(len, expected))


@pytest.mark.parametrize(
    ("rule", "counts"),
    [("first", [1, 0, 0, 1]), ("largest", [0, 0, 1, 1]), ("last", [0, 0, 0, 2])],
)
def test_token_spanning_fields_is_assigned_by_rule(spark, rule, counts):
    input_df = spark.sql(
        "SELECT 'in' AS a, null AS b, 'format' AS c, 'ion theory' AS d"
    )
    row = count_tokens(join_fields(input_df, "abcd", ""), col("sections"), rule).first()
    assert [section.n_tokens for section in row.sections] == counts
    assert (row.n_tokens, sum(section.n_crossing for section in row.sections)) == (2, 1)


def test_tokens_outside_all_sections_are_counted_as_unassigned(spark):
    docs = documents(spark, ["one two three", "one two", "one", None])
    sections = expr(
        "if(doc_id = 1, null, array(named_struct('name', 'head', 'length', 7)))"
    )
    counts_df = count_tokens(docs, sections)
    assert collect_sorted(counts_df, "n_tokens", "n_unassigned") == [
        (3, 1),
        (2, 2),
        (1, 0),
        (0, 0),
    ]
