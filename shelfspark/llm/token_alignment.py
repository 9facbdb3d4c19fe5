"""Align the tokens of two tokenizers by byte span, for cross-tokenizer distillation.

``align_tokens`` runs map-side. ``count_links`` aggregates its links into a translation table
between the vocabularies, and ``score_links`` measures how common each document's links are.
Texts and token sequences are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from shelfspark.llm.arrays import (
    Texts,
    lists_by_row,
    lengths_to_offsets,
    expand_ranges,
    make_struct_array,
    iter_row_slices,
    run_start_mask,
)
from shelfspark.llm.frames import (
    broadcast_by_value,
    unused_column_name,
    store,
    prevent_broadcast,
)
from shelfspark.llm.intervals import IntervalAlignment, Intervals, coalesce
from shelfspark.llm.tokenizer_pair import EncodedWords, TokenizerModels, TokenizerPair
from shelfspark.llm.tokenizing import ENCODE_BATCH_BYTES, Tokens

_ALIGNMENT_SCHEMA = """
    doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups STRING,
    links ARRAY<STRUCT<a_id: INT, b_id: INT, count: INT>>
"""
_PAIR_KEY = ["a_id", "b_id"]


def align_tokens(
    docs: DataFrame, a_path: str | None = None, b_path: str | None = None
) -> DataFrame:
    """Align each text's tokens from a byte-level BPE (A) and a SentencePiece model (B).

    Each text is encoded in full with a leading space, and special-token strings are treated as plain
    text. Tokens are split into groups at the byte offsets where both tokenizers end a token. A
    *link* pairs an A token with a B token whose byte span overlaps it.

    Returns:
        One row per input row, including those with null or duplicate ids: ``doc_id``; the counts
        ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups``, the token ids serialized as
        ``a1,a2|b1;a3|b2,b3`` (see ``parse_groups``); and ``links``, each linked ``a_id`` and
        ``b_id`` with its ``count``. A text has no tokens if it is null or empty, or if either
        tokenizer fails to round-trip it exactly. Other columns are dropped, and empty input
        produces empty output.
    """
    models = broadcast_by_value(docs.sparkSession, TokenizerModels.read(a_path, b_path))

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = None
        for batch in batches:
            tokenizers = tokenizers or TokenizerPair(models.value)
            for rows in iter_row_slices(batch["text"], ENCODE_BATCH_BYTES):
                columns = _align_texts(Texts.of(batch["text"][rows]), tokenizers)
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], **columns})

    prefixed_text_sql = "' ' || coalesce(try_validate_utf8(text), '') AS text"
    return docs.selectExpr("bigint(doc_id) AS doc_id", prefixed_text_sql).mapInArrow(
        align_batches, _ALIGNMENT_SCHEMA
    )


def parse_groups(groups: Column) -> Column:
    """Parse the ``groups`` column into an array of structs with ``a_ids`` and ``b_ids``."""

    def parse_ids(group: Column, side: int) -> Column:
        return split(substring_index(group, "|", side), ",").cast("ARRAY<INT>")

    return transform(
        array_remove(split(groups, ";"), ""),
        lambda group: struct(
            parse_ids(group, 1).alias("a_ids"), parse_ids(group, -1).alias("b_ids")
        ),
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Sum ``count`` for each linked ``a_id`` and ``b_id`` over all rows, including duplicates.

    ``is_best`` flags the pairs with the highest count for their ``b_id``, including ties.
    """
    counts = (
        aligned.select(inline("links"))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("count").alias("count"))
    )
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts.withColumn("is_best", col("count") == max_count)


def score_links(aligned: DataFrame, max_broadcast_pairs: int = 2_000_000) -> DataFrame:
    """Replace each row's ``links`` with ``n_best`` and ``count_sum``, preserving other columns.

    ``n_best`` counts the row's links whose pair ``count_links`` flags as best, and ``count_sum``
    sums the corpus-wide pair count over all of its links. Both are 0 for rows without links and
    overwrite existing columns of the same name.

    Only pairs that make up more than ``1 / max_broadcast_pairs`` of all links are broadcast, which
    caps the broadcast at that many pairs. They resolve most links map-side. The remaining links
    have no hot keys and go through a shuffle join.
    """
    row_id_col = unused_column_name(aligned)
    rows = store(
        aligned.withColumn(row_id_col, monotonically_increasing_id()), "alignments"
    )
    counts = store(count_links(rows), "link-counts").withColumnRenamed("count", "total")
    total_links = counts.agg(F.sum("total")).scalar()
    frequent_pairs = counts.filter(col("total") > total_links / max_broadcast_pairs)
    score_exprs = {"n_best": "if(is_best, count, 0)", "count_sum": "count * total"}
    score_aggs = [
        expr(f"sum({value}) AS {name}") for name, value in score_exprs.items()
    ]

    rare_pair_key = (when(isnull("total"), col(name)).alias(name) for name in _PAIR_KEY)
    partial_scores = store(
        rows.select(row_id_col, inline("links"))
        .join(broadcast(frequent_pairs), _PAIR_KEY, "left")
        .groupBy(row_id_col, *rare_pair_key)
        .agg(F.sum("count").alias("count"), *score_aggs),
        "link-scores",
    )
    rare_scores = (
        partial_scores.join(prevent_broadcast(counts), _PAIR_KEY)
        .groupBy(row_id_col)
        .agg(*score_aggs)
    )
    totals = (
        rare_scores.unionByName(
            partial_scores.filter("a_id IS NULL").select(row_id_col, *score_exprs)
        )
        .groupBy(row_id_col)
        .agg(*(F.sum(name).alias(name) for name in score_exprs))
    )
    scored = rows.drop("links", *score_exprs).join(
        prevent_broadcast(totals), row_id_col, "left"
    )
    return scored.withColumns(
        {name: F.coalesce(name, lit(0)) for name in score_exprs}
    ).drop(row_id_col)


class _AlignedWords(NamedTuple):
    """Alignment of each distinct word: round-trip flag, counts, groups and linked token id pairs."""

    is_exact: np.ndarray
    counts: dict[str, np.ndarray]
    groups: pa.Array
    pairs: np.ndarray


def _align_texts(
    texts: Texts, tokenizers: TokenizerPair
) -> dict[str, pa.Array | np.ndarray]:
    """Align texts word by word, which is safe because tokens never cross word boundaries."""
    boundaries = tokenizers.word_boundaries(texts)
    dict_encoded = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
    aligned, word_ids = (
        _align_words(*tokenizers.encode(dict_encoded.dictionary)),
        dict_encoded.indices.to_numpy(),
    )
    word_rows = np.repeat(
        np.arange(texts.size), np.diff(np.searchsorted(boundaries, texts.offsets))
    )
    is_valid = ~np.isin(word_rows, word_rows[~aligned.is_exact[word_ids]])
    word_ids, word_rows = word_ids[is_valid], word_rows[is_valid]
    row_offsets = np.searchsorted(word_rows, np.arange(texts.size + 1))

    counts = {
        name: np.diff(lengths_to_offsets(per_word[word_ids])[row_offsets])
        for name, per_word in aligned.counts.items()
    }
    groups = pc.binary_replace_slice(
        _concat_parts(aligned.groups.take(word_ids), row_offsets), 0, 1, b""
    )
    links = _distinct_links(aligned, word_ids, word_rows, texts.size)
    return {**counts, "groups": groups.cast(pa.string()), "links": links}


def _align_words(a: EncodedWords, b: EncodedWords) -> _AlignedWords:
    is_exact = a.is_exact & b.is_exact
    (a_tokens, a_spans), (b_tokens, b_spans) = (
        _select_word_tokens(encoded, is_exact) for encoded in (a, b)
    )
    alignment = coalesce(a_spans, b_spans)
    counts = {
        "n_a": np.diff(a_tokens.offsets),
        "n_b": np.diff(b_tokens.offsets),
        "n_groups": np.diff(
            lengths_to_offsets(run_start_mask(alignment.a_groups))[a_tokens.offsets]
        ),
        "n_links": np.diff(np.searchsorted(alignment.a_linked, a_tokens.offsets)),
    }
    serialized = _serialize_groups(a_tokens.ids, b_tokens.ids, alignment)
    groups = _concat_parts(serialized, a_tokens.offsets + b_tokens.offsets)
    pairs = (
        a_tokens.ids[alignment.a_linked].astype(np.int64) << 32
        | b_tokens.ids[alignment.b_linked]
    )
    return _AlignedWords(is_exact, counts, groups, pairs)


def _select_word_tokens(
    encoded: EncodedWords, word_mask: np.ndarray
) -> tuple[Tokens, Intervals]:
    """Return the selected words' tokens and their byte spans in the concatenation of those words."""
    counts = np.diff(encoded.tokens.offsets)
    token_mask = np.repeat(word_mask, counts)
    byte_offsets = lengths_to_offsets(encoded.lengths[token_mask])
    tokens = Tokens(
        encoded.tokens.ids[token_mask], lengths_to_offsets(counts * word_mask)
    )
    return tokens, Intervals(byte_offsets[:-1], byte_offsets[1:])


def _serialize_groups(
    a_ids: np.ndarray, b_ids: np.ndarray, alignment: IntervalAlignment
) -> pa.Array:
    """Format each id in decimal with its leading delimiter, ordered by group with A before B."""
    order = np.argsort(
        np.concatenate([alignment.a_groups, alignment.b_groups]), kind="stable"
    )
    delimiter_indices = np.concatenate(
        [run_start_mask(alignment.a_groups), 2 * run_start_mask(alignment.b_groups)]
    )[order]
    id_strings = pa.array(np.concatenate([a_ids, b_ids])[order]).cast(pa.string())
    return pc.binary_join_element_wise(
        pa.array([",", ";", "|"]).take(delimiter_indices), id_strings, ""
    )


def _concat_parts(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the parts between each pair of consecutive ``offsets`` into one value."""
    texts = Texts.of(parts)
    return Texts(texts.data, texts.offsets[offsets]).to_arrow()


def _distinct_links(
    aligned: _AlignedWords, word_ids: np.ndarray, word_rows: np.ndarray, n_texts: int
) -> pa.Array:
    pairs = pa.array(aligned.pairs).dictionary_encode()
    links_per_word = aligned.counts["n_links"]
    codes = pairs.indices.to_numpy()[
        expand_ranges(
            lengths_to_offsets(links_per_word)[word_ids], links_per_word[word_ids]
        )
    ]
    keys, counts = np.unique(
        np.repeat(word_rows << 32, links_per_word[word_ids]) | codes, return_counts=True
    )
    packed_ids = pairs.dictionary.to_numpy()[keys & 0xFFFFFFFF]
    links = make_struct_array(
        a_id=np.int32(packed_ids >> 32),
        b_id=packed_ids.astype(np.int32),
        count=np.int32(counts),
    )
    return lists_by_row(links, keys >> 32, n_texts)
