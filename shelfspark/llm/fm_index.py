"""FM-index over one text shard (Ferragina and Manzini, 2000), with vectorised phrase queries."""

from __future__ import annotations

import numpy as np

from shelfspark.llm.arrays import lengths_to_offsets
from shelfspark.llm.suffix_sort import sort_suffixes


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )


class WaveletTree:
    """A wavelet tree in the pointer-free wavelet matrix layout, with one bit vector per level."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels: list[tuple[int, _RankBitVector]] = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            is_right = (symbols & 1 << shift).astype(bool)
            self._levels.append((shift, _RankBitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            is_right = level.at(positions)
            symbols = 2 * symbols + is_right
            positions = self._child(level, positions, is_right)
        return symbols, positions - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, level in self._levels:
            positions = self._child(level, positions, symbols >> shift & 1)
        return positions

    @staticmethod
    def _child(
        level: _RankBitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(is_right, level.zeros + ones, positions - ones)


class FMIndex:
    """A phrase index over positive symbols that stores neither the text nor the full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = 16) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = sort_suffixes(text)
        self._first_rows = lengths_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffix_array - 1], len(self._first_rows) - 1)
        is_sampled = suffix_array % sample_interval == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a backward search for a matrix of phrases whose symbols all occur in the text.

        Returns the index, first suffix array row and row count of each matching phrase.
        """
        matched = np.arange(len(phrases))
        low = self._first_rows[phrases[:, -1]]
        high = self._first_rows[phrases[:, -1] + 1]
        for column in reversed(range(phrases.shape[1] - 1)):
            symbols = phrases[matched, column]
            low = self._first_rows[symbols] + self._preceding.rank(symbols, low)
            high = self._first_rows[symbols] + self._preceding.rank(symbols, high)
            has_match = low < high
            matched = matched[has_match]
            low = low[has_match]
            high = high[has_match]
        return matched, low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._first_rows[symbols] + ranks
            steps = steps + 1
        return positions
