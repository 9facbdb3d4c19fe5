"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007) within a single task."""

from __future__ import annotations

import numpy as np

from shelfspark.llm.arrays import run_start_mask

# Approximate number of suffixes per refinement batch, chosen to fit in the CPU cache.
_BATCH_SIZE = 2**15


def sort_suffixes(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the suffix array. With ``depth``, sort by at least that many leading symbols.

    Suffixes are first bucketed by their leading q-gram, and each stores a pointer to its bucket.
    Members of a bucket share their first ``offset`` symbols, so sorting them by the pointer
    ``offset`` positions ahead splits the bucket. Pointers are updated immediately, so subsequent
    buckets sort on the refined values. Buckets that still hold multiple suffixes are refined again.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    pointers = np.zeros(size + 1, np.int64)

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort whole buckets by ``keys``, update their pointers, and return the slots still tied."""
        order, keys = _sort_with_indices(keys)
        members = suffixes[slots][order]
        suffixes[slots] = members
        is_bucket_start = run_start_mask(keys)
        pointers[members] = np.maximum.accumulate(is_bucket_start * (slots + 1))
        return slots[~(is_bucket_start & np.roll(is_bucket_start, -1))]

    def refine_buckets(slots: np.ndarray, offset: int) -> np.ndarray:
        members = suffixes[slots]
        next_pointers = pointers[np.minimum(members + offset, size)]
        return split_buckets(
            slots, (pointers[members] - slots[0]) << size.bit_length() | next_pointers
        )

    if not size:
        return suffixes
    qgrams, offset = _encode_leading_qgrams(symbols)
    tied_slots = split_buckets(np.arange(size), qgrams)
    while len(tied_slots) and offset < (depth or size):
        batch_starts = np.unique(
            np.searchsorted(
                tied_slots, pointers[suffixes[tied_slots[::_BATCH_SIZE]]] - 1
            )
        )
        tied_slots = np.concatenate(
            [
                refine_buckets(batch, offset)
                for batch in np.split(tied_slots, batch_starts[1:])
            ]
        )
        offset *= 2
    return suffixes


def _encode_leading_qgrams(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each suffix's leading q-gram as a packed integer, and q. End of input sorts first."""
    size = len(symbols)
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    q = max(1, (63 - size.bit_length()) // symbol_bits)
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(q, np.int64)])
    qgrams = padded[:size].copy()
    for shift in range(1, q):
        qgrams <<= symbol_bits
        qgrams |= padded[shift : shift + size]
    return qgrams, q


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted keys.

    When a key and its index fit in one int64, sorting packed values is much faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1), packed >> index_bits
