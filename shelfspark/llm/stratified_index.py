"""One shard of a length-stratified inverted index: building it, and searching it inside a task.

Documents with the same length normaliser form a *stratum*. A term's postings are laid out by
stratum and, within one, by falling term frequency. All documents of such a *run* get the same
impact from the term, so it is computed once for the run, and a stratum's first run bounds the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfspark.llm.arrays import (
    Texts,
    Words,
    lists_by_row,
    lengths_to_offsets,
    expand_ranges,
    make_struct_array,
    iter_row_slices,
    run_start_mask,
)

# A term is a run of ASCII letters, digits and characters beyond ASCII.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_IS_TERM_BYTE = ~np.isin(np.arange(256), list(_SEPARATORS))

_SPLIT_BYTES = 2**21
_INITIAL_STRATA_VISITS = 8


@dataclass(frozen=True)
class BM25Scoring:
    """BM25 in whole numbers, so that sums are exact in any order: k1 in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def normaliser(self, length: int, n_documents: int, n_terms: int) -> int:
        """A document's length against the mean length, in percent and damped by b."""
        return 100 - self.b_percent + self.b_percent * length * n_documents // n_terms

    def impacts(self, frequencies: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        """The millionths of a term's weight that a document earns."""
        frequencies = frequencies.astype(np.int64)
        return (
            10**9 * frequencies // (1000 * frequencies + self.k1_tenths * normalisers)
        )


def count_terms(texts: Texts) -> np.ndarray:
    """Each text's number of terms, repeats included, from the bytes at which one begins."""
    inside = _IS_TERM_BYTE[texts.data]
    continues = np.insert(inside, 0, False)
    continues[texts.offsets] = False
    return np.diff(
        np.searchsorted(np.flatnonzero(inside & ~continues[:-1]), texts.offsets)
    )


class Postings(NamedTuple):
    """Text ``documents[i]`` holds the term ``vocabulary[terms[i]]`` ``frequencies[i]`` times."""

    vocabulary: pa.Array
    terms: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Postings:
        """Count the terms of some texts, a few megabytes at a time."""
        vocabularies, parts, known = [], [], 0
        for rows in iter_row_slices(texts, _SPLIT_BYTES):
            words = Words.of(Texts.of(texts[rows]), _SEPARATORS)
            owners = np.repeat(np.arange(rows.start, rows.stop), np.diff(words.offsets))
            pairs, counts = np.unique(owners << 32 | words.codes, return_counts=True)
            parts.append(np.int32([known + (pairs & 0xFFFFFFFF), pairs >> 32, counts]))
            vocabularies.append(words.vocabulary)
            known += len(words.vocabulary)
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        terms, documents, frequencies = np.concatenate(parts, axis=1)
        return cls(
            merged.dictionary, merged.indices.to_numpy()[terms], documents, frequencies
        )

    @classmethod
    def of_rows(cls, rows: pa.Table) -> Postings:
        """The postings in the rows that ``stratified`` made, whatever their strata were."""
        terms, runs, lists = (
            rows[name].combine_chunks() for name in ("term", "runs", "documents")
        )
        _, frequencies, sizes = map(np.asarray, runs.flatten().flatten())
        holders = lists.value_parent_indices().to_numpy()
        documents = lists.flatten().to_numpy()
        return cls(terms, holders, documents, np.repeat(frequencies, sizes))

    def stratified(self, strata: np.ndarray) -> dict[str, pa.Array]:
        """Columns with a row per term: ``term``, ``df``, its ``runs`` and their ``documents``."""
        lists = (
            self.terms.astype(np.int64) * (strata.max() + 1) + strata[self.documents]
        )
        order = np.lexsort((-self.frequencies, lists))
        terms, documents, frequencies = (column[order] for column in self[1:])
        starts = np.flatnonzero(
            run_start_mask(lists[order]) | run_start_mask(frequencies)
        )
        runs = make_struct_array(
            stratum=np.int32(strata)[documents[starts]],
            tf=frequencies[starts],
            size=np.int32(np.diff(starts, append=len(order))),
        )
        n_terms = len(self.vocabulary)
        return {
            "term": self.vocabulary.cast(pa.string()),
            "df": pa.array(np.bincount(terms)),
            "runs": lists_by_row(runs, terms[starts], n_terms),
            "documents": lists_by_row(pa.array(documents), terms, n_terms),
        }


class Shard:
    """Some terms' rows of one shard, ready to be searched. ``visits`` counts the strata scored."""

    def __init__(
        self,
        rows: pa.Table,
        doc_ids: np.ndarray,
        normalisers: np.ndarray,
        scoring: BM25Scoring,
    ) -> None:
        runs = rows["runs"].combine_chunks()
        self._strata, frequencies, self._sizes = map(
            np.asarray, runs.flatten().flatten()
        )
        self._run_counts = runs.value_lengths().to_numpy()
        self._first_runs = lengths_to_offsets(self._run_counts)[:-1]
        self._leads_stratum = run_start_mask(self._strata)
        self._leads_stratum[self._first_runs] = True
        self._impacts = scoring.impacts(frequencies, normalisers[self._strata])
        self._documents = rows["documents"].combine_chunks().flatten().to_numpy()
        self._first_documents = lengths_to_offsets(self._sizes)
        self._doc_ids = doc_ids
        self._n_strata = len(normalisers)
        self.visits = 0

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best documents for the terms in these rows.

        Strata are visited by falling bound, in waves that double, until none that is left can
        reach the ``k``-th score. One that can only equal it is visited: it may hold a smaller id.
        """
        runs = expand_ranges(self._first_runs[terms], self._run_counts[terms])
        gains = self._impacts[runs] * np.repeat(weights, self._run_counts[terms])
        strata = self._strata[runs]
        leads = self._leads_stratum[runs]
        bounds = np.zeros(self._n_strata, np.int64)
        np.add.at(bounds, strata[leads], gains[leads])

        scores = np.zeros(len(self._doc_ids), np.int64)
        waiting = np.argsort(-bounds)
        wave = _INITIAL_STRATA_VISITS
        needed = 1
        while len(waiting := waiting[bounds[waiting] >= needed]):
            visited = waiting[:wave]
            waiting = waiting[wave:]
            wave = 2 * wave
            chosen = np.flatnonzero(np.isin(strata, visited, kind="table"))
            sizes = self._sizes[runs[chosen]]
            documents = self._documents[
                expand_ranges(self._first_documents[runs[chosen]], sizes)
            ]
            np.add.at(scores, documents, np.repeat(gains[chosen], sizes))
            if len(leading := scores[scores >= needed]) >= k:
                needed = np.partition(leading, -k)[-k]
            self.visits += len(visited)

        found = np.flatnonzero(scores >= needed)
        found = found[np.lexsort((self._doc_ids[found], -scores[found]))[:k]]
        return self._doc_ids[found], scores[found]
