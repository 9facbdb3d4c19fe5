"""Detect benchmark contamination in training text using one FM-index per shard.

The corpus is never shuffled. Each task splits its documents into shards, indexes each shard's
words, runs a backward search for all benchmark phrases, and merges their occurrences into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    lit,
)

from shelfspark.llm.arrays import (
    Texts,
    Words,
    lists_by_row,
    merge_spans,
    lengths_to_offsets,
    find_segment_indices,
    expand_ranges,
    make_struct_array,
    iter_row_slices,
)
from shelfspark.llm.fm_index import FMIndex
from shelfspark.llm.frames import (
    broadcast_by_value,
    store,
    text_or_empty,
    expand_struct,
)
from shelfspark.llm.spans import SPANS_SCHEMA, remove_byte_spans

# Words consist of ASCII alphanumerics and any non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Index symbols: 0 terminates the shard, 1 terminates a document, and word codes start at 2.
_DOCUMENT_END, _FIRST_WORD = 1, 2

_CONTAMINATION_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, spans {SPANS_SCHEMA}, item_ids ARRAY<STRING>"
)


class _PhraseIndex(NamedTuple):
    """An inverted index from distinct, equal-length phrases to benchmark items.

    Phrase ``i`` occurs in ``items[item_offsets[i]:item_offsets[i + 1]]``.
    """

    words: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray


class _BenchmarkBlock(NamedTuple):
    """A subset of the benchmark that is small enough to broadcast."""

    item_ids: pa.Array
    vocabulary: pa.Array
    phrases: list[_PhraseIndex]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = 4 * 2**20,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Flag every occurrence of ``ngram_size`` consecutive words from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Shorter items are matched as a single phrase,
    and items with null text or no words are ignored. Rows sharing an ID count as one item; a null
    ID is reported as ''. Matching ignores ASCII case, punctuation and whitespace. Adds the columns:

    - ``n_words``, ``n_hit`` (the number of words covered by a match) and ``contaminated``;
    - ``item_ids``, the IDs of the matched items, as sorted strings;
    - ``spans``, the merged UTF-8 byte ranges to remove, and ``clean_text``, the text without them.

    The benchmark is processed in blocks of ``block_bytes``, with one corpus pass per block.
    Null or empty texts have no words and are clean; document IDs and duplicate rows have no effect.
    Texts are never truncated, the new columns overwrite any of the same name, and empty input gives
    no rows.
    """
    result = docs.withColumns(
        {"spans": array().cast(SPANS_SCHEMA), "item_ids": array().cast("ARRAY<STRING>")}
    )
    for block_index, items in enumerate(_iter_item_blocks(benchmark, block_bytes)):
        previous = store(result, "contamination") if block_index else result
        result = expand_struct(
            previous, _search_block(docs, _make_block(items, ngram_size), shard_bytes)
        )
    return result.withColumns(
        {
            "item_ids": array_sort(array_distinct("item_ids")),
            "contaminated": col("n_hit") > 0,
            "clean_text": remove_byte_spans(text_or_empty(), col("spans")).cast(
                "string"
            ),
        }
    )


def _iter_item_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield one or more item batches, each exceeding ``block_bytes`` by at most one item."""
    rows = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")), text_or_empty().cast("binary")
    )
    items, size_bytes = [], 0
    for item_id, text in rows.toLocalIterator():
        if size_bytes >= block_bytes:
            yield items
            items, size_bytes = [], 0
        items.append((item_id, bytes(text)))
        size_bytes += len(item_id) + len(text) + 1
    yield items


def _make_block(items: list[tuple[str, bytes]], ngram_size: int) -> _BenchmarkBlock:
    words = Words.of(
        Texts.of(pa.array([text for _, text in items], pa.binary())), _SEPARATORS
    )
    word_counts = np.diff(words.offsets)
    phrase_lengths = np.minimum(word_counts, ngram_size)
    phrases = []
    for length in np.unique(phrase_lengths[phrase_lengths > 0]):
        item_indices = np.flatnonzero(phrase_lengths == length)
        counts = word_counts[item_indices] - length + 1
        windows = np.lib.stride_tricks.sliding_window_view(words.codes, length)
        distinct_phrases, phrase_ids = np.unique(
            windows[expand_ranges(words.offsets[item_indices], counts)],
            axis=0,
            return_inverse=True,
        )
        phrase_ids, postings = _distinct_pairs(
            phrase_ids.ravel(), np.repeat(item_indices, counts)
        )
        phrases.append(
            _PhraseIndex(
                distinct_phrases, postings, lengths_to_offsets(np.bincount(phrase_ids))
            )
        )
    item_ids = pa.array([item_id for item_id, _ in items], pa.string())
    return _BenchmarkBlock(item_ids, words.vocabulary, phrases)


def _search_block(docs: DataFrame, block: _BenchmarkBlock, shard_bytes: int) -> Column:
    """Return a struct column that merges the matches for ``block`` with previous matches."""
    broadcast_block = broadcast_by_value(docs.sparkSession, block)

    @arrow_udf(_CONTAMINATION_SCHEMA)
    def search(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans, item_ids in batches:
            for rows in iter_row_slices(texts, shard_bytes):
                shard = Texts.of(texts[rows])
                yield _search_shard(
                    shard, broadcast_block.value, spans[rows], item_ids[rows]
                )

    return search(text_or_empty(), "spans", "item_ids")


def _search_shard(
    shard: Texts, block: _BenchmarkBlock, spans: pa.Array, item_ids: pa.Array
) -> pa.Array:
    words = Words.of(shard, _SEPARATORS)
    doc_offsets = shard.offsets[pc.list_parent_indices(spans).to_numpy()]
    starts = [spans.flatten().field("start").to_numpy() + doc_offsets]
    ends = [spans.flatten().field("end").to_numpy() + doc_offsets]
    id_rows = [pc.list_parent_indices(item_ids).to_numpy()]
    ids = [item_ids.flatten().cast(pa.string())]

    for phrases, phrase_ids, first_words in _find_occurrences(words, block):
        starts.append(words.starts[first_words])
        ends.append(words.ends[first_words + phrases.words.shape[1] - 1])
        rows, phrase_ids = _distinct_pairs(
            find_segment_indices(words.offsets, first_words), phrase_ids
        )
        counts = phrases.item_offsets[phrase_ids + 1] - phrases.item_offsets[phrase_ids]
        item_indices = phrases.items[
            expand_ranges(phrases.item_offsets[phrase_ids], counts)
        ]
        rows, item_indices = _distinct_pairs(np.repeat(rows, counts), item_indices)
        id_rows.append(rows)
        ids.append(block.item_ids.take(item_indices))

    starts, ends = merge_spans(np.concatenate(starts), np.concatenate(ends))
    rows = find_segment_indices(shard.offsets, starts)
    id_rows = np.concatenate(id_rows)
    words_per_span = np.searchsorted(words.starts, ends) - np.searchsorted(
        words.starts, starts
    )
    doc_offsets = shard.offsets[rows]
    row_order = np.argsort(id_rows, kind="stable")
    merged_spans = make_struct_array(
        start=np.int32(starts - doc_offsets), end=np.int32(ends - doc_offsets)
    )
    return make_struct_array(
        n_words=np.diff(words.offsets),
        n_hit=np.bincount(rows, words_per_span, shard.size).astype(np.int64),
        spans=lists_by_row(merged_spans, rows, shard.size),
        item_ids=lists_by_row(
            pa.concat_arrays(ids).take(row_order), id_rows[row_order], shard.size
        ),
    )


def _find_occurrences(
    words: Words, block: _BenchmarkBlock
) -> Iterator[tuple[_PhraseIndex, np.ndarray, np.ndarray]]:
    """Yield each ``_PhraseIndex`` with the phrase ID and first word position of every match."""
    index = FMIndex(
        np.insert(words.codes + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END)
    )
    indexed_offsets = words.offsets + np.arange(len(words.offsets))
    shard_codes = pc.index_in(block.vocabulary, words.vocabulary)
    symbols = pc.add(shard_codes, _FIRST_WORD).fill_null(0).to_numpy().astype(np.int32)
    for phrases in block.phrases:
        encoded_phrases = symbols[phrases.words]
        candidates = np.flatnonzero(encoded_phrases.all(axis=1))
        matched, first_rows, counts = index.search(encoded_phrases[candidates])
        positions = index.locate(expand_ranges(first_rows, counts))
        first_words = positions - find_segment_indices(indexed_offsets, positions)
        yield phrases, np.repeat(candidates[matched], counts), first_words


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the pairs formed by two arrays of 32-bit integers."""
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 2**32)
