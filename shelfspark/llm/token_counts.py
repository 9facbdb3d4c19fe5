"""Count tokens per document section from a single encoding of the full text.

Tokens can cross section boundaries, so encoding sections separately gives counts that do not add up
to what a model is trained on. Instead, each token's character span is joined to the sections it
overlaps. Both are in the same row, so the interval join is a binary search and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    size,
    split,
    struct,
    transform,
)

from shelfspark.functions.evaluation import evaluate_once, with_bound_value
from shelfspark.llm.arrays import (
    Texts,
    lists_by_row,
    lengths_to_offsets,
    expand_ranges,
    make_struct_array,
    iter_row_slices,
    run_start_mask,
)
from shelfspark.llm.frames import text_or_empty, expand_struct
from shelfspark.llm.tokenizing import ENCODE_BATCH_BYTES, Encoder, broadcast_vocabulary

AssignmentRule = Literal["largest", "first", "last"]

_COUNTS_SCHEMA = """
    n_tokens BIGINT, n_unassigned BIGINT,
    sections ARRAY<STRUCT<name: STRING, start: BIGINT, end: BIGINT, n_tokens: BIGINT,
                          n_crossing: BIGINT>>
"""


def line_sections() -> Column:
    """Return one section named 'line' per line of ``text``, including its trailing newline."""

    def build_sections(lines: Column) -> Column:
        def build_section(line: Column, index: Column) -> Column:
            return _make_section(
                "line", F.length(line) + (index < size(lines) - 1).cast("int")
            )

        return transform(lines, build_section)

    return with_bound_value(split(text_or_empty(), "\n"), build_sections)


def join_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and add ``sections``, one named after each field.

    Each separator counts towards the preceding field. Null fields are treated as empty strings.
    """
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    parts = [concat(value, lit(separator)) for value in values[:-1]] + values[-1:]
    sections = array(
        *(_make_section(field, F.length(part)) for field, part in zip(fields, parts))
    )
    return df.withColumns({"text": concat(*parts), "sections": sections})


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rule: AssignmentRule = "largest",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Encode each text once and count the tokens assigned to each of its sections.

    ``sections`` is an array of ``name`` and ``length`` (in characters) structs, contiguous from the
    start of the text. Null or negative lengths are treated as 0. ``rule`` assigns a token that
    overlaps multiple sections to the ``first``, the ``last``, or the one with the ``largest``
    overlap (ties go to the first).

    Adds ``n_tokens``; ``n_unassigned``, the tokens past the last section; and ``sections`` with
    ``name``, ``start``, ``end``, ``n_tokens`` and ``n_crossing``, the boundary-crossing tokens
    assigned by ``rule``. Section and unassigned counts always sum to ``n_tokens``, which is 0 for
    null or empty text. Ids and duplicate rows do not affect the counts.
    Texts are not truncated, output columns overwrite existing columns of the same name, and empty
    input produces empty output.
    """
    if rule not in get_args(AssignmentRule):
        raise ValueError(f"rule must be one of {get_args(AssignmentRule)}")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    @arrow_udf(_COUNTS_SCHEMA)
    def count_tokens_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary.value)
        for texts, section_lists in batches:
            for rows in iter_row_slices(texts, ENCODE_BATCH_BYTES):
                yield _count_section_tokens(
                    encoder, Texts.of(texts[rows]), section_lists[rows], rule
                )

    docs_with_sections = docs.withColumn("sections", evaluate_once(sections))
    return expand_struct(
        docs_with_sections, count_tokens_udf(text_or_empty(), "sections")
    )


def _make_section(name: str, length: Column) -> Column:
    return struct(lit(name).alias("name"), length.alias("length"))


def _count_section_tokens(
    encoder: Encoder, texts: Texts, sections: pa.Array, rule: AssignmentRule
) -> pa.Array:
    tokens, token_starts, token_ends = encoder.encode_with_spans(texts)
    totals = np.diff(tokens.offsets)
    flat_sections = sections.flatten()
    sections_per_doc = pc.list_value_length(sections).fill_null(0).to_numpy()
    rows = np.repeat(np.arange(texts.size), sections_per_doc)
    offsets = lengths_to_offsets(
        np.maximum(flat_sections.field("length").fill_null(0).to_numpy(), 0)
    )
    base_offsets = offsets[lengths_to_offsets(sections_per_doc)[rows]]
    starts = offsets[:-1] - base_offsets
    ends = offsets[1:] - base_offsets

    # Shift each document into a disjoint offset range so that one search joins all of them.
    stride = int(offsets[-1]) + len(texts.data) + 1
    token_shifts = np.repeat(np.arange(texts.size) * stride, totals)
    non_empty = np.flatnonzero(ends > starts)
    assignments, is_crossing = _join_intervals(
        (
            token_starts + token_shifts,
            np.maximum(token_ends, token_starts + 1) + token_shifts,
        ),
        ((starts + rows * stride)[non_empty], (ends + rows * stride)[non_empty]),
        rule,
    )
    tokens_per_section = np.bincount(non_empty[assignments], minlength=len(rows))
    section_stats = make_struct_array(
        name=flat_sections.field("name"),
        start=starts,
        end=ends,
        n_tokens=tokens_per_section,
        n_crossing=np.bincount(
            non_empty[assignments[is_crossing]], minlength=len(rows)
        ),
    )
    return make_struct_array(
        n_tokens=totals,
        n_unassigned=totals
        - np.bincount(rows, tokens_per_section, texts.size).astype(np.int64),
        sections=lists_by_row(section_stats, rows, texts.size),
    )


def _join_intervals(
    tokens: tuple[np.ndarray, np.ndarray],
    sections: tuple[np.ndarray, np.ndarray],
    rule: AssignmentRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each overlapping token's assigned section and whether it spans multiple sections."""
    (token_starts, token_ends), (starts, ends) = tokens, sections
    first_section = np.searchsorted(ends, token_starts, "right")
    n_overlaps = np.searchsorted(starts, token_ends) - first_section
    assignments = first_section + n_overlaps - 1 if rule == "last" else first_section
    if rule == "largest":
        crossing_tokens = np.flatnonzero(n_overlaps > 1)
        token_indices = np.repeat(crossing_tokens, n_overlaps[crossing_tokens])
        section_indices = expand_ranges(
            first_section[crossing_tokens], n_overlaps[crossing_tokens]
        )
        overlap = np.minimum(token_ends[token_indices], ends[section_indices])
        overlap -= np.maximum(token_starts[token_indices], starts[section_indices])
        assignments[crossing_tokens] = section_indices[
            np.lexsort((-overlap, token_indices))
        ][run_start_mask(token_indices)]
    return assignments[n_overlaps > 0], n_overlaps[n_overlaps > 0] > 1
