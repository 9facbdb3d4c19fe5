"""Parse prices and pack sizes into comparable numeric values.

The load jobs store both as raw strings from the source sites; these functions parse them for
analysis.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from shelfspark.functions.evaluation import with_bound_value
from shelfspark.functions.text import normalize_digits, first_int

_MAX_AMOUNT = 999_999_999

# Lowercase spellings of each unit.
_GRAMS = ["g", "公克", "克"]
_KILOGRAMS = ["kg", "公斤"]
_MILLILITRES = ["ml", "毫升"]
_LITRES = ["l", "公升"]

# Matches a number, a unit (not a word prefix) and an optional piece count: *6入, x6 or (6入).
_NET_CONTENT = (
    r"(?iU)([0-9][0-9,]*+(?:\.[0-9]++)?)\s*"
    rf"({'|'.join([*_GRAMS, *_KILOGRAMS, *_MILLILITRES, *_LITRES])})"
    r"(\s*[*x×]\s*[0-9]+入?|\([0-9]+入\)|(?![a-z]))"
)


def price_amount(price: Column) -> Column:
    """Parse the first integer, ignoring commas. Return null if missing, zero or out of range."""
    amount = first_int(replace(price, lit(",")))
    return when(amount.between(1, _MAX_AMOUNT), amount)


def net_content(text: Column) -> Column:
    """Parse the first pack size into ``unit`` (g or ml), ``size`` per piece and ``pieces``.

    For example, ``1.5L*6入`` is 6 pieces of 1500 ml. Returns null if it is missing or invalid.
    """

    def parse_match(match: Column) -> Column:
        number, unit, count = (
            regexp_extract(match, _NET_CONTENT, group) for group in (1, 2, 3)
        )
        factor = when(unit.isin(*_KILOGRAMS, *_LITRES), 1000).otherwise(1)
        size = replace(number, lit(",")).try_cast("decimal(12, 3)") * factor
        pieces = when(count == "", 1).otherwise(first_int(count).try_cast("int"))
        content = struct(
            when(unit.isin(*_GRAMS, *_KILOGRAMS), "g").otherwise("ml").alias("unit"),
            size.cast("double").alias("size"),
            pieces.alias("pieces"),
        )
        return with_bound_value(
            content, lambda x: when((x["size"] > 0) & (x.pieces > 0), x)
        )

    raw_match = regexp_extract(normalize_digits(text), _NET_CONTENT, 0)
    return with_bound_value(translate(raw_match, "GKLM", "gklm"), parse_match)


def without_net_content(text: Column) -> Column:
    """Remove pack sizes, whitespace and any remaining empty parentheses from ``text``."""
    stripped = regexp_replace(normalize_digits(text), rf"{_NET_CONTENT}|\s", "")
    return regexp_replace(stripped, r"\(\)|（）", "")
