"""Vectorized helpers for processing batches of texts as flat NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Texts(NamedTuple):
    """UTF-8 texts in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def size(self) -> int:
        """The number of texts."""
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers)


def iter_row_slices(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` each, not counting the slice's last text."""
    starts = np.flatnonzero(run_start_mask(Texts.of(column).offsets[:-1] // max_bytes))
    for start, end in pairwise([*starts.tolist(), len(column)]):
        yield slice(start, end)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans and merge those that overlap. Adjacent spans are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def lists_by_row(values: pa.Array, row_indices: np.ndarray, row_count: int) -> pa.Array:
    """Group values into one list per row. ``row_indices`` must be in ascending order."""
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=row_count))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class Words(NamedTuple):
    """ASCII-lowercased word tokens of ``Texts``. Text ``i`` starts at token ``offsets[i]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, separators: bytes) -> Words:
        """Tokenize on ``separators``. ``starts`` and ``ends`` are offsets into ``texts.data``."""
        data = texts.data.tobytes().lower()
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(b"\0" + data.translate(word_byte_table) + b"\0", bool)
        boundary = in_word[1:] != in_word[:-1]
        boundary[texts.offsets] = True
        starts = np.flatnonzero(boundary & in_word[1:])
        ends = np.flatnonzero(boundary & in_word[:-1])
        word_bytes = np.frombuffer(data.translate(None, separators), np.uint8)
        encoded = (
            Texts(word_bytes, lengths_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(
            encoded.indices.to_numpy(), encoded.dictionary, starts, ends, offsets
        )
