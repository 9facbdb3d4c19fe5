"""Exact substring deduplication using suffix arrays.

A *window* is the first ``min_bytes`` of a suffix. A corpus-wide suffix array is not needed, as long
as identical windows end up in the same suffix array:

1. Bucket each window by its minimizer, the q-gram with the smallest hash. Adjacent windows usually
   share a minimizer and are shuffled together as one *segment*.
2. Skip buckets that contain a single segment. This step shuffles only hashes and positions.
3. Repartition the remaining segments by bucket. Each task builds suffix arrays over whole buckets
   by bucket-pointer refinement. Identical windows sort together, and all but the first are removed.

Segments are deduplicated map-side before the shuffle, and buckets that are still oversized are
split by full window content, so very frequent passages do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    inline,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    substring,
    transform,
)

from shelfspark.functions.evaluation import with_bound_value
from shelfspark.llm.arrays import (
    Texts,
    merge_spans,
    find_segment_indices,
    expand_ranges,
    iter_row_slices,
    run_start_mask,
)
from shelfspark.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    find_duplicate_occurrences,
    store,
    prevent_broadcast,
    text_or_empty,
    join_findings,
)
from shelfspark.llm.spans import (
    collect_merged_spans,
    total_span_length,
    spans_or_empty,
    remove_byte_spans,
)
from shelfspark.llm.suffix_sort import sort_suffixes
from shelfspark.operators.hot_groups import broadcast_if_small

_POSITION_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "start"]
_RANGE_SCHEMA = "id BIGINT, digest BIGINT, start INT, end INT"

# Chunk sizes in bytes for hashing, map-side deduplication and suffix sorting.
_HASH_BYTES = 2**15
_COMBINE_BYTES = 2**22
_SORT_BYTES = 2**18

# An odd multiplier with good bit mixing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Segments(NamedTuple):
    """Runs of windows that share a minimizer. ``starts`` are offsets into the concatenated texts."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    buckets: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, max_bucket_segments: int = 4096
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_bytes`` substring that has an earlier occurrence.

    An occurrence is earlier if it is in an earlier document or at a lower offset in the same one.
    Occurrences may overlap, never span documents, and are matched against the original input. Adds
    ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges) and ``kept_bytes``, which is
    binary because a range may end inside a character.

    Null, empty and short texts are left intact. Duplicate rows do not count as earlier occurrences
    of each other. ``max_bucket_segments`` bounds per-task memory and does not affect the result.
    Texts are not truncated, output columns overwrite existing columns of the same name, and empty
    input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = docs.select(*document_key(), text_or_empty().cast("binary").alias("data"))
    candidates = store(_find_candidate_ranges(texts, min_bytes), "shared-stretches")
    segments = store(_extract_segments(texts, candidates, min_bytes), "segments")

    duplicate_segments = segments.filter("data IS NULL").select(
        *_POSITION_COLUMNS, "end"
    )
    repeated_windows = _find_repeated_windows(
        segments.filter("data IS NOT NULL"), min_bytes, max_bucket_segments
    )
    removed_spans = (
        duplicate_segments.unionByName(repeated_windows)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_merged_spans(col("start"), col("end")).alias("spans"))
    )

    def build_result(findings: Column) -> Column:
        spans = spans_or_empty(findings.spans)
        return struct(
            octet_length(text_or_empty()).cast("long").alias("n_bytes"),
            total_span_length(spans).alias("n_removed"),
            spans.alias("removed_spans"),
            remove_byte_spans(text_or_empty(), spans).alias("kept_bytes"),
        )

    return join_findings(docs, store(removed_spans, "removed-spans"), build_result)


def _find_candidate_ranges(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's ranges of window starts whose bucket contains multiple segments."""
    return (
        texts.mapInArrow(
            partial(_assign_segment_buckets, width=width),
            f"{_RANGE_SCHEMA}, bucket BIGINT, shared BOOLEAN",
        )
        .withColumn("segments", count("*").over(Window.partitionBy("bucket")))
        .filter("shared OR segments > 1")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_merged_spans(col("start"), col("end")).alias("stretches"))
    )


def _assign_segment_buckets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the range of window starts and the bucket for each segment.

    Within a chunk, only the first segment of each bucket keeps its bucket key. The others are
    already known to be shared and get salted keys, which spreads a frequent passage across tasks.
    """
    for batch in batches:
        for rows in iter_row_slices(batch["data"], _COMBINE_BYTES):
            texts = Texts.of(batch["data"][rows])
            segments = _segment_by_minimizer(texts, width)
            _, first_indices, inverse, counts = np.unique(
                segments.buckets, True, True, True
            )
            starts = segments.starts - texts.offsets[segments.rows]
            ranges = _make_range_batch(
                batch[rows], segments.rows, starts, starts + segments.windows
            )
            buckets = (
                segments.buckets + ranges["id"].to_numpy() + (segments.starts << 32)
            )
            buckets[first_indices] = segments.buckets[first_indices]
            ranges = ranges.append_column("bucket", pa.array(buckets))
            yield ranges.append_column("shared", pa.array(counts[inverse] > 1))


def _extract_segments(texts: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Extract candidate segments as byte ranges with ``data``, which is null for known duplicates."""

    def extract_ranges(data: Column) -> Column:
        def extract_range(span: Column) -> Column:
            length = span.end - span.start + width - 1
            content = substring(data, span.start + 1, length)
            return struct(span.start.alias("start"), content.alias("data"))

        return transform("stretches", extract_range)

    return (
        texts.join(prevent_broadcast(candidates), DOCUMENT_KEY_COLUMNS)
        .withColumn(
            "copy",
            row_number().over(
                Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(lit(0))
            ),
        )
        .filter("copy = 1")
        .select(
            *DOCUMENT_KEY_COLUMNS, inline(with_bound_value(col("data"), extract_ranges))
        )
        .mapInArrow(
            partial(_combine_duplicates, width=width),
            f"{_RANGE_SCHEMA}, bucket BIGINT, data BINARY",
        )
    )


def _combine_duplicates(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        for rows in iter_row_slices(batch["data"], _COMBINE_BYTES):
            texts = Texts.of(batch["data"][rows])
            base_offsets = batch["start"][rows].to_numpy()
            segments = _segment_by_minimizer(texts, width)
            lengths = segments.windows + width - 1
            data = texts.data.tobytes()
            seen = set()
            contents = []
            for start, end in zip(
                segments.starts.tolist(), (segments.starts + lengths).tolist()
            ):
                content = data[start:end]
                contents.append(None if content in seen else content)
                seen.add(content)
            starts = (
                segments.starts
                - texts.offsets[segments.rows]
                + base_offsets[segments.rows]
            )
            ranges = _make_range_batch(
                batch[rows], segments.rows, starts, starts + lengths
            )
            ranges = ranges.append_column("bucket", pa.array(segments.buckets))
            yield ranges.append_column("data", pa.array(contents, pa.binary()))


def _segment_by_minimizer(texts: Texts, width: int) -> _Segments:
    n_windows = len(texts.data) - width + 1
    if n_windows < 1:
        return _Segments(*[np.empty(0, np.int64)] * 4)
    run_starts, buckets = [], []
    for start in range(0, n_windows, _HASH_BYTES):
        base_offset = max(start - 1, 0)
        positions, hashes = _find_minimizers(
            texts.data[base_offset : start + _HASH_BYTES + width - 1], width
        )
        run_starts.append(positions[start - base_offset :] + base_offset)
        buckets.append(hashes[start - base_offset :])
    run_starts = np.concatenate(run_starts)
    buckets = np.concatenate(buckets)

    start_limits = np.maximum(texts.offsets[1:] - width + 1, texts.offsets[:-1])
    boundaries = np.sort(np.concatenate([run_starts, texts.offsets, start_limits]))
    boundaries = boundaries[run_start_mask(boundaries)]
    rows = find_segment_indices(texts.offsets, boundaries[:-1])
    in_bounds = boundaries[:-1] < start_limits[rows]
    starts = boundaries[:-1][in_bounds]
    return _Segments(
        rows[in_bounds],
        starts,
        np.diff(boundaries)[in_bounds],
        buckets[find_segment_indices(run_starts, starts)],
    )


def _find_minimizers(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the leftmost minimizer changes, and each minimizer's hash."""
    hashes = _sliding_uint64_view(data) * _HASH_MULTIPLIER
    q = 8
    while 6 * q <= width:
        hashes ^= hashes >> np.uint64(29)
        hashes = (hashes[:-q] * _HASH_MULTIPLIER + hashes[q:]) * _HASH_MULTIPLIER
        q = 2 * q
    position_mask = np.uint64(2**24 - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    while step := min(n_covered, width - q + 1 - n_covered):
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    run_starts = np.flatnonzero(run_start_mask(minima))
    return run_starts, hashes[minima[run_starts] & position_mask].view(np.int64)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _find_repeated_windows(
    segments: DataFrame, width: int, max_segments: int
) -> DataFrame:
    """Return the byte ranges of all windows that duplicate an earlier window."""
    hot_buckets = broadcast_if_small(
        segments.groupBy("bucket")
        .count()
        .filter(col("count") > max_segments)
        .select("bucket")
    )
    repeats = (
        segments.join(hot_buckets, "bucket", "left_anti")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_suffix_sort_buckets, width=width), _RANGE_SCHEMA)
    )
    if hot_buckets.isEmpty():
        return repeats
    hot_windows = (
        segments.join(hot_buckets, "bucket", "left_semi")
        .withColumn("shift", explode(sequence(lit(0), F.length("data") - width)))
        .selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "start + shift AS start",
            f"substring(data, shift + 1, {width}) AS data",
        )
    )
    hot_repeats = find_duplicate_occurrences(
        store(hot_windows, "crowded-windows"), "data", _POSITION_COLUMNS
    )
    return repeats.unionByName(
        hot_repeats.selectExpr(*_POSITION_COLUMNS, f"start + {width} AS end")
    )


def _suffix_sort_buckets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort segments in blocks of whole buckets. The input must be sorted by bucket."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bucket_starts = np.flatnonzero(run_start_mask(batch["bucket"].to_numpy()))
        block_starts = bucket_starts[
            run_start_mask(
                Texts.of(batch["data"]).offsets[bucket_starts] // _SORT_BYTES
            )
        ].tolist()
        for start, end in pairwise(block_starts):
            yield _find_repeats_in_block(batch[start:end], width)
        pending = [batch[block_starts[-1] :]]
    for batch in pending:
        yield _find_repeats_in_block(batch, width)


def _find_repeats_in_block(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the byte ranges of duplicate windows in one block.

    Segments are sorted in document order so that a window's first occurrence has the lowest offset.
    """
    segments = segments.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    texts = Texts.of(segments["data"])
    is_window_start = np.zeros(len(texts.data), bool)
    is_window_start[
        expand_ranges(texts.offsets[:-1], np.diff(texts.offsets) - width + 1)
    ] = True
    suffixes = sort_suffixes(texts.data, depth=width)
    windows = suffixes[is_window_start[suffixes]]

    words = _sliding_uint64_view(texts.data)
    match_indices = np.arange(1, len(windows))
    for shift in [width - 8, *range(0, width - 8, 8)]:
        match_indices = match_indices[
            words[windows[match_indices] + shift]
            == words[windows[match_indices - 1] + shift]
        ]
    is_group_start = np.ones(len(windows), bool)
    is_group_start[match_indices] = False
    first_occurrences = np.minimum.reduceat(windows, np.flatnonzero(is_group_start))
    duplicates = windows[windows != first_occurrences[np.cumsum(is_group_start) - 1]]

    starts, ends = merge_spans(duplicates, duplicates + width)
    rows = find_segment_indices(texts.offsets, starts)
    offset_deltas = segments["start"].to_numpy()[rows] - texts.offsets[rows]
    return _make_range_batch(
        segments, rows, starts + offset_deltas, ends + offset_deltas
    )


def _make_range_batch(
    source: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of ranges, taking document keys from the given ``rows`` of ``source``."""
    key_columns = {name: pc.take(source[name], rows) for name in DOCUMENT_KEY_COLUMNS}
    return pa.record_batch(
        {**key_columns, "start": np.int32(starts), "end": np.int32(ends)}
    )
