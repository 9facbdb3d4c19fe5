"""Render conversations as training text with a loss mask, and parse that text back into turns.

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][REPLY]Hello.</s>[ROLE]tool[TEXT]42[/ROLE]

Control strings within a message are escaped by inserting a backslash after their first character;
already escaped ones get an additional backslash. This prevents message content from opening or
closing a turn, leaves all other text unchanged, and is reversible. Everything is implemented with
native Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from shelfspark.functions.evaluation import with_bound_value
from shelfspark.llm.chat_layouts import LAYOUTS, Layout, normalize_turns

BOS_TOKEN = "<s>"

# Start and end markers for each role. Any other role is written by name between [ROLE] and [TEXT].
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_ROLE_END = "[/ROLE]"

_END_MARKERS = [end_marker for _, end_marker in ROLE_MARKERS.values()] + [_ROLE_END]
CONTROL_STRINGS = [
    BOS_TOKEN,
    _ROLE,
    _TEXT,
    *(start_marker for start_marker, _ in ROLE_MARKERS.values()),
    *_END_MARKERS,
]

# Matches a control string's first character when the rest follows after zero or more backslashes.
_CONTROL_PREFIX_PATTERN = "|".join(
    rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})" for token in CONTROL_STRINGS
)


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``."""
    return regexp_replace(text, _CONTROL_PREFIX_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return regexp_replace(text, rf"({_CONTROL_PREFIX_PATTERN})\\", "$1")


def format_chats(
    records: DataFrame,
    conversation_col: str = "conv_id",
    order: str | None = "turn",
    layouts: Sequence[Layout] = LAYOUTS,
    part_records: int | None = None,
) -> DataFrame:
    """Render each conversation as a row of ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Records are sorted by the numeric ``order`` column, nulls first, with ties broken by role and
    text; duplicates are kept. Pass ``order=None`` if each record is a complete conversation.
    Records with a null ``conversation_col`` are grouped into one conversation. Records with no
    turns or an unknown layout are dropped; ``find_unrecognised_records`` returns the latter. Other
    columns are ignored.

    Loss spans cover the assistant's text, excluding markers, as both character offsets (``start``,
    ``end``) and UTF-8 byte offsets. Each conversation is a single value and must fit in a task's
    memory. If one might not, set ``part_records`` to split all conversations into separately
    rendered parts, each covering that many ``order`` values. Null and negative values go to part 0,
    so record order is preserved across parts.
    """
    position = col(order) if order else lit(0)
    part = greatest(floor(position / part_records), lit(0)) if part_records else lit(0)
    role = col("said.role")
    text = escape(col("said.text"))
    rendered = (
        normalize_turns(records, layouts)
        .select(
            col(conversation_col).alias("conv_id"),
            part.cast("long").alias("part"),
            struct(position, get("turns", 0), xxhash64("turns")).alias("record"),
            posexplode("turns").alias("number", "said"),
        )
        .withColumns(
            {"opener": _start_marker(role), "text": text, "closer": _end_marker(role)}
        )
        .withColumn("piece", concat("opener", "text", "closer"))
    )
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("record", "number")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end = (
        len(BOS_TOKEN)
        + F.sum(F.length("piece")).over(running_window)
        - F.length("closer")
    )
    byte_end = (
        len(BOS_TOKEN)
        + F.sum(octet_length("piece")).over(running_window)
        - F.length("closer")
    )
    span = struct(
        (end - F.length("text")).alias("start"),
        end.alias("end"),
        (byte_end - octet_length("text")).alias("byte_start"),
        byte_end.alias("byte_end"),
    )
    sorted_turns = sort_array(collect_list(struct("span.start", "piece"))).piece
    loss_span = when(role == "assistant", col("span"))
    return (
        rendered.withColumn("span", span)
        .groupBy("conv_id", "part")
        .agg(
            concat(lit(BOS_TOKEN), concat_ws("", sorted_turns)).alias("formatted"),
            sort_array(collect_list(loss_span)).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns with ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = unescape(substr(substring_index(turn, _TEXT, 1), lit(len(_ROLE) + 1)))
        text = substring_index(turn, _TEXT, -1)
        for name, (start_marker, _) in ROLE_MARKERS.items():
            has_marker = turn.startswith(start_marker)
            role = when(has_marker, name).otherwise(role)
            text = when(has_marker, substr(turn, lit(len(start_marker) + 1))).otherwise(
                text
            )
        return struct(role.alias("role"), unescape(text).alias("text"))

    body = substr(formatted, lit(len(BOS_TOKEN) + 1))
    return transform(
        array_remove(split(body, "|".join(map(re.escape, _END_MARKERS))), ""),
        parse_turn,
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""

    def extract_span(data: Column, span: Column) -> Column:
        start = span.byte_start + 1
        length = span.byte_end - span.byte_start
        return unescape(
            substring(data, start.cast("int"), length.cast("int")).cast("string")
        )

    return with_bound_value(
        formatted.cast("binary"),
        lambda data: transform(loss_spans, lambda s: extract_span(data, s)),
    )


def _start_marker(role: Column) -> Column:
    start_marker = concat(lit(_ROLE), escape(role), lit(_TEXT))
    for name, (marker, _) in ROLE_MARKERS.items():
        start_marker = when(role == name, marker).otherwise(start_marker)
    return start_marker


def _end_marker(role: Column) -> Column:
    end_marker = lit(_ROLE_END)
    for name, (_, marker) in ROLE_MARKERS.items():
        end_marker = when(role == name, marker).otherwise(end_marker)
    return end_marker
