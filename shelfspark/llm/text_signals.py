"""Text quality signals, implemented as row-level Spark expressions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    btrim,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfspark.functions.evaluation import with_bound_value

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Covers most prose. None of the patterns below match it, so it is collapsed once before counting.
_PLAIN_TEXT_PATTERN = "[a-z ]+"

# Maps each signal name to the regex whose matches it counts.
_PATTERN_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_mark_runs": r"([!?#*$%&|<>=~^])\1++",
}

# Low bits of a packed n-gram key that hold its start index; enough for any array.
_START_BITS = 31


def text_signals(text: Column) -> Column:
    """Return a struct of quality signals for non-null text. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (total characters in words) and ``n_distinct_words``;
    - ``n_letter_words``: words that contain a letter;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_symbols``, ``n_capitals``, ``n_digits`` and ``n_mark_runs`` (runs such as ``!!``).
    """

    def compute_signals(words: Column, lines: Column, stripped_text: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "word_chars": length(array_join(words, "")),
            "n_distinct_words": F.size(array_distinct(words)),
            "n_letter_words": regexp_count(text, lit(r"\p{L}[^\x20\x09-\x0D]*")),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            **{
                name: regexp_count(stripped_text, lit(p))
                for name, p in _PATTERN_COUNTS.items()
            },
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    stripped = regexp_replace(text, _PLAIN_TEXT_PATTERN, " ")
    return with_bound_value(
        all_words,
        lambda words: with_bound_value(
            non_blank_lines,
            lambda lines: with_bound_value(
                stripped, partial(compute_signals, words, lines)
            ),
        ),
    )


def _count_repeated_words(words: Column, size: int = 3) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes this O(n log n) rather than O(n^2).

    N-grams are first sorted as packed keys, with the hash in the high bits and the start index in
    the low bits. Only those that share a hash are materialized as strings and sorted again, so hash
    collisions do not affect the result.
    """
    n_ngrams = F.size(words) - size + 1

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + shift] for shift in range(size)]

    def pack_key(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _START_BITS).bitwiseOR(start)

    def materialize_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_hashes(keys: Column) -> Column:
        def has_duplicate_hash(key: Column, i: Column) -> Column:
            adjacent_hashes = (
                shiftright(get(keys, i + step), _START_BITS) for step in (-1, 1)
            )
            return shiftright(key, _START_BITS).isin(*adjacent_hashes)

        return F.filter(keys, has_duplicate_hash)

    def find_repeated_starts(ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == get(ngrams, i - 1).words) | (
                ngram.words == get(ngrams, i + 1).words
            )

        return sort_array(F.filter(ngrams, has_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(size))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    sorted_keys = sort_array(transform(sequence(lit(0), n_ngrams - 1), pack_key))
    sorted_ngrams = sort_array(
        transform(
            with_bound_value(sorted_keys, find_duplicate_hashes), materialize_ngram
        )
    )
    return when(
        n_ngrams > 1,
        with_bound_value(
            with_bound_value(sorted_ngrams, find_repeated_starts), count_covered_words
        ),
    ).otherwise(0)
