"""Strict JSON parsing with Spark built-in functions.

The expressions are large, so they are written as SQL, which Spark builds in one step.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr

from shelfspark.functions.text import to_sql_literal

_NO_LIMIT = 2**31 - 1
_PARSER_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unreadable',
    'maxStringLen', '{_NO_LIMIT}', 'maxNumLen', '{_NO_LIMIT}', 'maxNestingDepth', '{_NO_LIMIT}')
"""

# Matches any string and captures its content, unless it is a key far longer than any we read.
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_STRING_OR_LONG_KEY = (
    rf'"(?:{_CHARACTER}{{1000,}}+"(?=\s*:)|([^"\\]*+(?:\\.[^"\\]*+)*+)")'
)
_MAX_KEY_LENGTH = 50_000

# Matches everything up to the next bracket outside a string, or the bracket itself.
_CONTENT_OR_BRACKET = r'(?s)(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")++|.'

# Spark parses JSON of any depth, but cannot serialize a value nested 1,000 or more levels deep.
_MAX_TEXT_NESTING_DEPTH = 900

# Record fields are nested three levels deep: document, array, record.
_FIELD_NESTING_OFFSET = 3


def from_json_strict(text: Column, data_type: str) -> Column:
    """Parse like ``from_json`` without size limits; return null unless all ``text`` fits the type."""
    return _bind_text(text, _parse_strict_sql("text", data_type))


def json_member(text: Column, member: str, data_type: str = "STRING") -> Column:
    """Extract a member of a JSON object, or null if the JSON is invalid or the member is missing."""
    return _bind_text(text, _parse_member_sql("text", member, data_type))


def json_records(text: Column, member: str, fields: Mapping[str, str]) -> Column:
    """Parse the array ``member`` as structs of strings; ``fields`` maps output names to JSON keys.

    If any element is not an object, elements are parsed individually so the others are unaffected.
    Non-string fields are returned as JSON text, regardless of nesting depth.
    """
    source_schema = f"STRUCT<{', '.join(f'`{key}` STRING' for key in fields.values())}>"
    target_schema = f"STRUCT<{', '.join(f'`{name}` STRING' for name in fields)}>"
    fast_path = _parse_member_sql("text", member, f"ARRAY<{source_schema}>")
    is_valid = f"{_parse_strict_sql('text', 'STRUCT< >')} IS NOT NULL"
    shallow_json = f"if({is_valid}, {_quote_deep_fields('text')}, null)"
    elements = _let(
        "shallow", shallow_json, _parse_member_sql("shallow", member, "ARRAY<STRING>")
    )
    fallback = f"transform({elements}, each -> from_json(each, {to_sql_literal(source_schema)}, {_PARSER_OPTIONS}))"
    return _bind_text(text, f"coalesce({fast_path}, {fallback})").cast(
        f"ARRAY<{target_schema}>"
    )


def _parse_member_sql(text: str, member: str, data_type: str) -> str:
    return f"{_parse_strict_sql(text, f'STRUCT<`{member}`: {data_type}>')}.`{member}`"


def _parse_strict_sql(text: str, data_type: str) -> str:
    """Build SQL that parses ``text`` strictly, retrying with long keys replaced by empty strings.

    The retry is needed because Spark's key length limit is not configurable.
    """
    shortened = f"""regexp_replace({text}, r'{_STRING_OR_LONG_KEY}', '"$1"')"""
    retry = _let("shortened", shortened, _parse_complete_sql("shortened", data_type))
    may_have_long_key = f"octet_length({text}) > {_MAX_KEY_LENGTH}"
    return f"coalesce({_parse_complete_sql(text, data_type)}, if({may_have_long_key}, {retry}, null))"


def _parse_complete_sql(text: str, data_type: str) -> str:
    """Build SQL that parses ``text`` and rejects trailing content, which ``from_json`` ignores.

    The text is wrapped as the first member of an object that must have exactly two members. Both
    are keyed by the hash of the text, so the input cannot forge the key.
    """
    key = f"string(xxhash64({text}))"
    wrapped = (
        f"""concat('{{"all":{{"', {key}, '":', {text}, ',"', {key}, '":null}}}}')"""
    )
    schema = to_sql_literal(f"all MAP<STRING, {data_type}>, unreadable STRING")
    # Pass the key in explicitly: Spark may miss a UDF whose input has a lambda with free variables.
    parsed = f"struct(from_json({wrapped}, {schema}, {_PARSER_OPTIONS}) AS parsed, {key} AS key)"
    is_complete = "map_keys(read.parsed.all) = array(read.key, read.key)"
    value = f"if(read.parsed.unreadable IS NULL AND {is_complete}, map_values(read.parsed.all), null)"
    return _let("read", parsed, f"{value}[0]")


def _quote_deep_fields(text: str) -> str:
    """Build SQL that encodes deeply nested record fields in valid JSON as JSON strings.

    The text is split at field boundaries found by tracking bracket depth, so these fields are never
    parsed or reserialized.
    """
    depth = "seen.depth + int(piece IN ('[', '{')) - int(piece IN (']', '}'))"
    in_field = f"{depth} > {_FIELD_NESTING_OFFSET}"
    split_points = f"""
        aggregate(
            pieces,
            struct(1 AS next, 0 AS depth, 1 AS opened, 0 AS deepest, array(1) AS cuts),
            (seen, piece) -> struct(
                seen.next + 1 AS next,
                {depth} AS depth,
                if({in_field}, seen.opened, seen.next + 1) AS opened,
                if({in_field}, greatest(seen.deepest, seen.depth), 0) AS deepest,
                if({in_field} OR seen.deepest <= {_MAX_TEXT_NESTING_DEPTH},
                   seen.cuts, seen.cuts || array(seen.opened, seen.next + 1)) AS cuts),
            seen -> seen.cuts)
    """
    segment = "array_join(slice(pieces, cut, coalesce(get(cuts, n + 1), size(pieces) + 1) - cut), '')"
    encoded = f"if(n % 2 = 1, btrim(to_json(array({segment})), '[]'), {segment})"
    rebuilt = _let(
        "cuts", split_points, f"array_join(transform(cuts, (cut, n) -> {encoded}), '')"
    )
    return _let(
        "pieces", f"regexp_extract_all({text}, r'{_CONTENT_OR_BRACKET}', 0)", rebuilt
    )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _bind_text(text: Column, body: str) -> Column:
    """Evaluate ``body`` with the column bound to the name ``text``. Null input returns null."""
    function = expr(f"text -> if(text IS NULL, null, {body})")
    return call_function("transform", array(text), function)[0]
