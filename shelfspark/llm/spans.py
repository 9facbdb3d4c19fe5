"""Column functions for arrays of spans: zero-based, half-open (``start``, ``end``) structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    collect_list,
    concat,
    get,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from shelfspark.functions.evaluation import with_bound_value

SPANS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct from ``start`` and ``end`` offsets."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return coalesce(spans, array().cast(SPANS_SCHEMA))


def collect_merged_spans(start: Column, end: Column) -> Column:
    """Collect a group's spans, merging overlapping or adjacent ones. Spans must not be nested."""

    def merge(spans: Column) -> Column:
        last_idx = size(spans) - 1
        opening = F.filter(
            spans, lambda s, i: (i == 0) | (s.start > get(spans, i - 1).end)
        )
        closing = F.filter(
            spans, lambda s, i: (i == last_idx) | (s.end < get(spans, i + 1).start)
        )
        return zip_with(
            opening, closing, lambda first, last: span(first.start, last.end)
        )

    return with_bound_value(sort_array(collect_list(span(start, end))), merge)


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, s: total + s.end - s.start
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps, possibly empty, around sorted, disjoint ``spans`` within ``[0, length)``."""
    starts = concat(array(lit(0)), spans.end)
    return zip_with(starts, concat(spans.start, array(length)), span)


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint byte ``spans`` from UTF-8 ``text`` and return the rest as binary."""

    def remove_spans(data: Column) -> Column:
        segments = transform(
            complement_spans(spans, F.length(data)),
            lambda gap: substring(data, gap.start + 1, gap.end - gap.start).cast(
                "string"
            ),
        )
        return array_join(segments, "").cast("binary")

    return with_bound_value(text.cast("binary"), remove_spans)
