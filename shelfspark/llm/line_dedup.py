"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A *window* is ``min_lines`` consecutive lines. Each window selects its minimum line hash as a
fingerprint, so identical windows select the same line, and adjacent windows often share one.

1. Each later occurrence of a fingerprint is joined only to the first, avoiding an all-pairs join.
2. The match is extended line by line in both directions, to the edges of the windows that selected
   it; lines beyond that are handled by the next fingerprint. Windows inside the match are
   duplicates.
3. A window that differs from the text around the first occurrence can only duplicate another such
   window. These few windows are joined again on all their lines, so no duplicate is missed.

All steps use native Spark expressions. Only hashes are shuffled until the runs are joined back to
the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    array_position,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    inline_outer,
    least,
    lit,
    octet_length,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfspark.functions.evaluation import with_bound_value
from shelfspark.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    find_duplicate_occurrences,
    store,
    text_or_empty,
    join_findings,
)
from shelfspark.llm.spans import (
    collect_merged_spans,
    total_span_length,
    complement_spans,
    spans_or_empty,
    span,
)
from shelfspark.storage import release

_PADDING = " \t\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, line_words: int = 25
) -> DataFrame:
    """Remove every run of at least ``min_lines`` lines that duplicates a run starting earlier.

    A long line counts as if it were wrapped after every ``line_words`` spaces. By default, repeated
    lines totalling over fifty words are therefore also removed, even a single paragraph.

    Earlier means in a previous document or higher up in the same one, based on the original input.
    Lines are split on line feeds, trimmed of spaces, tabs and carriage returns, and compared by
    64-bit hashes. Blank lines neither count towards a run nor break it, and are removed when they
    fall between two removed lines.

    Replaces ``text`` with the remaining text and adds ``n_lines``, ``n_removed_lines`` and
    ``removed_runs`` (spans of line numbers), overwriting any columns with those names. A null or
    empty text counts as one blank line and is unchanged. Duplicate rows do not count as earlier
    occurrences of each other. Texts are never truncated, and empty input returns no rows.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    hash_line = partial(_hash_line_parts, line_words=line_words, most=min_lines)
    fingerprints = store(
        _select_fingerprints(docs, hash_line, min_lines), "line-fingerprints"
    )
    matches = find_duplicate_occurrences(
        fingerprints, "fingerprint", [*DOCUMENT_KEY_COLUMNS, "line"], ["above", "below"]
    )
    windows = store(_check_window_coverage(matches, min_lines), "line-windows")
    uncovered_duplicates = find_duplicate_occurrences(
        windows.filter("NOT repeats"), "lines", [*DOCUMENT_KEY_COLUMNS, "start"]
    )
    runs = (
        windows.filter("repeats")
        .select(*DOCUMENT_KEY_COLUMNS, "start")
        .unionByName(uncovered_duplicates.select(*DOCUMENT_KEY_COLUMNS, "start"))
        .distinct()
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_merged_spans(col("start"), col("start") + min_lines).alias("runs"))
    )
    findings = store(runs, "line-runs")
    release(fingerprints, windows)
    return join_findings(
        docs, findings, lambda finding: _remove_line_runs(finding.runs, hash_line)
    )


def _hash_line_parts(line: Column, line_words: int, most: int) -> Column:
    """Hash the trimmed line once per wrapped line it counts as, up to ``most`` times.

    A blank line produces no hashes. Each hash uses a different seed, so that no run is matched on
    a single 64-bit hash, even if it consists of one long line.
    """
    trimmed = btrim(line, lit(_PADDING))
    n_spaces = octet_length(trimmed) - octet_length(replace(trimmed, lit(" ")))
    n_parts = least(floor(n_spaces / line_words).cast("int") + 1, lit(most))
    hashes = array(*(xxhash64(lit(seed), trimmed) for seed in range(most)))
    return F.slice(hashes, 1, when(trimmed != "", n_parts).otherwise(0))


def _select_fingerprints(
    docs: DataFrame, hash_line: Callable[[Column], Column], window_size: int
) -> DataFrame:
    """Return one row per fingerprint, with its neighbouring hashes and the windows selecting it."""

    def winnow(hashes: Column) -> Column:
        def find_min_hash_line(start: Column) -> Column:
            window = F.slice(hashes, start + 1, window_size)
            return start + array_position(window, array_min(window)).cast("int") - 1

        def get_neighbour_hashes(line: Column, step: int) -> Column:
            neighbours = [
                get(hashes, line + step * distance)
                for distance in range(1, window_size)
            ]
            return array(*neighbours).cast("ARRAY<BIGINT>")

        def build_fingerprint(selected_lines: Column, line: Column) -> Column:
            starts = sequence(line - window_size + 1, line)
            return struct(
                get(hashes, line).alias("fingerprint"),
                line.alias("line"),
                get_neighbour_hashes(line, -1).alias("above"),
                get_neighbour_hashes(line, 1).alias("below"),
                F.filter(
                    starts, lambda start: get(selected_lines, start) == line
                ).alias("windows"),
            )

        fingerprints = with_bound_value(
            transform(sequence(lit(0), size(hashes) - window_size), find_min_hash_line),
            lambda selected_lines: transform(
                array_distinct(selected_lines),
                lambda line: build_fingerprint(selected_lines, line),
            ),
        )
        return when(size(hashes) >= window_size, fingerprints)

    hashes = flatten(
        transform(split(text_or_empty(), "\n"), lambda line: hash_line(line))
    )
    selected = docs.select(
        *document_key(), with_bound_value(hashes, winnow).alias("selected")
    )
    return selected.select(*DOCUMENT_KEY_COLUMNS, inline_outer("selected")).filter(
        "line IS NOT NULL"
    )


def _check_window_coverage(matches: DataFrame, window_size: int) -> DataFrame:
    """Flag the windows covered by their fingerprint's match, and keep line hashes for the rest."""

    def count_matching_lines(side: str) -> Column:
        is_equal = zip_with(
            side, f"first.{side}", lambda a, b: coalesce(a == b, lit(False))
        )
        return array_position(array_append(is_equal, False), False) - 1

    line, start = col("line"), col("start")
    is_covered = (start >= line - count_matching_lines("above")) & (
        start + window_size - 1 <= line + count_matching_lines("below")
    )
    context_hashes = concat(reverse("above"), array("fingerprint"), "below")
    window_hashes = F.slice(context_hashes, start - line + window_size, window_size)
    return matches.withColumn("start", explode("windows")).select(
        *DOCUMENT_KEY_COLUMNS,
        "start",
        is_covered.alias("repeats"),
        when(~is_covered, window_hashes).alias("lines"),
    )


def _remove_line_runs(runs: Column, hash_line: Callable[[Column], Column]) -> Column:
    """Return a struct with one document's deduplicated text and removal statistics.

    ``runs`` holds positions in the hashes produced by ``hash_line``, not physical line numbers.
    """

    def build_result(lines: Column, removed_spans: Column) -> Column:
        retained_segments = transform(
            complement_spans(removed_spans, size(lines)),
            lambda gap: F.slice(lines, gap.start + 1, gap.end - gap.start),
        )
        remaining_text = when(runs.isNull(), col("text")).otherwise(
            concat_ws("\n", flatten(retained_segments))
        )
        return struct(
            remaining_text.alias("text"),
            size(lines).cast("long").alias("n_lines"),
            total_span_length(removed_spans).alias("n_removed_lines"),
            removed_spans.alias("removed_runs"),
        )

    def get_line_spans(lines: Column) -> Column:
        line_numbers = flatten(
            transform(lines, lambda line, i: array_repeat(i, size(hash_line(line))))
        )
        spans = with_bound_value(
            line_numbers,
            lambda numbers: transform(
                runs, lambda run: span(numbers[run.start], numbers[run.end - 1] + 1)
            ),
        )
        return spans_or_empty(when(runs.isNotNull(), spans))

    return with_bound_value(
        split(text_or_empty(), "\n"),
        lambda lines: with_bound_value(
            get_line_spans(lines),
            lambda removed_spans: build_result(lines, removed_spans),
        ),
    )
