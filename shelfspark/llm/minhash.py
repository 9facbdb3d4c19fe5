"""Word shingles and their MinHash keys for tensored LSH banding (Christiani, 2019).

Standard banding computes ``k`` independent minhashes for each of its ``L`` tables. Here a document
has two collections of ``sqrt(L)`` half keys, each made of ``k / 2`` minhashes, and a table's key
combines one half from each collection. This needs ``k * sqrt(L)`` minhashes instead of ``k * L``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import floor

from shelfspark.llm.arrays import (
    Texts,
    Words,
    make_struct_array,
    iter_row_slices,
    run_start_mask,
)

SIGNATURE_SCHEMA = "n_shingles BIGINT, set_hash BINARY, halves ARRAY<BIGINT>"

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SHINGLE_BYTES = 2**21
_MINHASH_SHINGLES = 1024

# Fibonacci hashing constant (2**64 divided by the golden ratio): odd, with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings for near-duplicate detection.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. A text's shingle set holds
    its distinct n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two sets
    match if their Jaccard similarity is at least ``percent`` percent. A pair exactly at the
    threshold shares no table key with probability at most ``miss_rate``; the false negative rate
    is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5
    half_key_hashes: int = 4

    @property
    def collection_size(self) -> int:
        """The number of half keys per collection.

        A pair is missed unless it shares a half key in both collections.
        """
        mismatch_prob = 1 - (self.percent / 100) ** self.half_key_hashes
        return (
            ceil(log(self.miss_rate / 2) / log(mismatch_prob)) if mismatch_prob else 1
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's shingle set as tuples of words."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def links(self, left: set, right: set) -> bool:
        """Return whether two shingle sets meet the Jaccard similarity threshold."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def largest_partner(self, size: Column, max_overlap: Column) -> Column:
        """Return the largest set size that can match a set of ``size``, given ``max_overlap``."""
        return floor(max_overlap * (100 + self.percent) / self.percent) - size

    def hashed_shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted 64-bit hashes."""
        for rows in iter_row_slices(texts, _SHINGLE_BYTES):
            words = Words.of(Texts.of(texts[rows]), _WHITE_SPACE)
            vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
            word_hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
            )[words.codes]
            shingle_hashes = _hash_windows(word_hashes, self.shingle_words)
            for start, end in pairwise(words.offsets.tolist()):
                if end - start < self.shingle_words:
                    yield _hash_windows(word_hashes[start:end], max(end - start, 1))
                else:
                    sorted_hashes = np.sort(
                        shingle_hashes[start : end - self.shingle_words + 1]
                    )
                    yield sorted_hashes[run_start_mask(sorted_hashes)]

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's MinHash signature as a ``SIGNATURE_SCHEMA`` struct.

        ``halves`` lists the first collection's half keys, followed by the second's.
        """
        n_half_keys = 2 * self.collection_size
        seeds = np.arange(1, n_half_keys * self.half_key_hashes + 1, dtype=np.uint64)
        permutations = (_mix(_mix(seeds)).astype(np.uint32) | 1)[:, None]
        minhashes = np.full((len(texts), len(seeds)), 2**32 - 1, np.uint32)
        sizes, set_hashes = [], []
        for row, shingles in zip(minhashes, self.hashed_shingles(texts)):
            sizes.append(len(shingles))
            set_hashes.append(xxhash.xxh3_128_digest(shingles))
            for start in range(0, len(shingles), _MINHASH_SHINGLES):
                chunk = shingles[start : start + _MINHASH_SHINGLES].astype(np.uint32)
                np.minimum(row, (permutations * chunk).min(axis=1), out=row)

        half_keys = _mix(seeds[:n_half_keys])
        for part in np.split(minhashes, self.half_key_hashes, axis=1):
            half_keys = _mix(half_keys ^ part)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * n_half_keys
        return make_struct_array(
            n_shingles=pa.array(sizes, pa.int64()),
            set_hash=pa.array(set_hashes, pa.binary()),
            halves=pa.ListArray.from_arrays(offsets, half_keys.ravel().view(np.int64)),
        )


def _hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        window_hashes = _mix(window_hashes + hashes[offset : offset + n_windows])
    return window_hashes


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(32)
