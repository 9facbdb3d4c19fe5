"""Parse and serialize a JSON document within a task, with no limit on depth or token length.

Category trees and settings files require this, and their key order must be preserved. Spark's JSON
functions and Python's ``json`` both limit nesting depth, so this module uses explicit stacks.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

_TOKEN = re.compile(
    r'[ \t\n\r]*+(?:("[^"\\]*+(?:\\.[^"\\]*+)*+")'
    r"|(true|false|null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)|(.|\Z))",
    re.DOTALL,
)
_CLOSING_BRACKETS = {dict: "}", list: "]"}


@dataclass(frozen=True)
class RawLiteral:
    """A JSON number or boolean, stored as its exact source text."""

    text: str


def parse(text: str) -> dict | list | str | RawLiteral | None:
    """Parse ``text`` as exactly one JSON value, or raise ``ValueError``.

    A duplicate key keeps its first position and its last value.
    """
    document: list = []
    stack, key, expected = [document], "", "value"
    for token in _TOKEN.finditer(text):
        (string, literal, delimiter), container = token.groups(), stack[-1]
        terminator = "" if container is document else _CLOSING_BRACKETS[type(container)]
        if delimiter == terminator and expected in (
            "comma",
            "first key",
            "first value",
        ):
            if container is document:
                return document[0]
            stack.pop()
            expected = "comma"
        elif delimiter == "," and expected == "comma" and container is not document:
            expected = "key" if isinstance(container, dict) else "value"
        elif string and expected.endswith("key"):
            key, expected = json.loads(string), "colon"
        elif delimiter == ":" and expected == "colon":
            expected = "value"
        elif delimiter in (None, "{", "[") and expected.endswith("value"):
            if delimiter:
                value, expected = (
                    ({}, "first key") if delimiter == "{" else ([], "first value")
                )
                stack.append(value)
            else:
                value = (
                    json.loads(string)
                    if string
                    else None if literal == "null" else RawLiteral(literal)
                )
                expected = "comma"
            if isinstance(container, dict):
                container[key] = value
            else:
                container.append(value)
        else:
            break
    raise ValueError("not a JSON document")


def serialize(value: object, indent: int = 4) -> bytes:
    """Serialize a ``parse`` result as indented UTF-8 JSON without escaping non-ASCII characters."""
    parts, stack = [], [("", value, "\n")]
    while stack:
        prefix, value, line_indent = stack.pop()
        if value and isinstance(value, (dict, list)):
            is_object, child_indent = (
                isinstance(value, dict),
                line_indent + " " * indent,
            )
            key_prefixes = [
                f"{_serialize_scalar(key)}: " if is_object else "" for key in value
            ]
            members = list(
                enumerate(zip(key_prefixes, value.values() if is_object else value))
            )
            parts.append(prefix + ("{" if is_object else "["))
            stack.append(
                (line_indent, RawLiteral(_CLOSING_BRACKETS[type(value)]), line_indent)
            )
            for index, (key_prefix, member) in reversed(members):
                stack.append(
                    (
                        "," * bool(index) + child_indent + key_prefix,
                        member,
                        child_indent,
                    )
                )
        else:
            parts.append(prefix + _serialize_scalar(value))
    # Lone surrogates cannot be encoded as UTF-8, so they remain escaped.
    return "".join(parts).encode(errors="backslashreplace")


def get_nested_value(value: object, *keys: str) -> object:
    """Return the value at a key path in nested objects, or None if the path does not exist."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def as_text(value: object) -> str | None:
    """Convert a string or ``RawLiteral`` to text valid in a string column; otherwise return None."""
    if isinstance(value, str):
        return value.encode(errors="replace").decode()
    return value.text if isinstance(value, RawLiteral) else None


def _serialize_scalar(value: object) -> str:
    return (
        value.text
        if isinstance(value, RawLiteral)
        else json.dumps(value, ensure_ascii=False)
    )
