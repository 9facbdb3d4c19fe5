"""Cleaning and parsing of product titles, pack sizes and prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    translate,
    when,
)

_DIGITS = "[0-9０-９]+"

# Matches a pack size: an integer or decimal, optional whitespace, and a volume or weight unit.
_QUANTITY = rf"(?iU){_DIGITS}(?:\.{_DIGITS})?\s*(?:ml|l|g|kg)"

# Capture a title's name and spec, from nested parentheses or from a single trailing pair.
_NESTED_SPEC = r"(?s)^([^(]*)\((.*?).?\z"
_TRAILING_SPEC = r"(?d)^(.*)\(([^()]*)\)$"


def to_sql_literal(text: str | None) -> str:
    """Convert ``text`` to a SQL literal, hex-encoded so that it needs no escaping."""
    return "string(null)" if text is None else f"string(X'{text.encode().hex()}')"


def remove_whitespace(text: Column) -> Column:
    """Remove line breaks, tabs and ASCII spaces. Ideographic spaces are preserved as content."""
    return translate(text, "\n\r\t ", "")


def trim_whitespace(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` only strips ASCII spaces."""
    return regexp_replace(text, r"(?U)^\s+|(?<!\s)\s++\z", "")


def remove_marker(text: Column, marker: Column | str, trim: bool = False) -> Column:
    """Remove every occurrence of a shop tag or field label.

    ``trim`` strips the text first, so whitespace exposed by removing the marker is preserved.
    """
    return replace(trim_whitespace(text) if trim else text, lit(marker))


def normalize_digits(text: Column) -> Column:
    """Convert full-width digits to ASCII."""
    return translate(text, "０１２３４５６７８９", "0123456789")


def first_int(text: Column) -> Column:
    """Extract the first digit sequence as a BIGINT, or null if there is none or it overflows.

    Parsing stops at the next non-digit, so ``$1,299`` gives 1 and ``39.9`` gives 39.
    """
    return normalize_digits(regexp_substr(text, lit(_DIGITS))).try_cast("bigint")


def extract_quantity(text: Column) -> Column:
    """Extract the first pack size in a title as a lowercase string (``1.5l``, ``500 ml``)."""
    return lower(regexp_substr(text, lit(_QUANTITY)))


def split_name_spec(title: Column) -> Column:
    """Split ``鮮乳(936ml)`` into a struct of ``name`` and ``spec``, without trimming either.

    A title containing ``))`` is assumed to end in a nested spec: it is split at the first ``(``
    and its last character is dropped. Any other title must end in a pair of ASCII parentheses with
    none nested inside. If there is no match, the name is the whole title and the spec is null.
    """

    def split_by(pattern: str) -> Column:
        name, spec = (regexp_extract(title, pattern, group) for group in (1, 2))
        return when(
            title.rlike(pattern), struct(name.alias("name"), spec.alias("spec"))
        )

    return coalesce(
        when(title.contains("))"), split_by(_NESTED_SPEC)).otherwise(
            split_by(_TRAILING_SPEC)
        ),
        struct(title.alias("name"), lit(None).cast("string").alias("spec")),
    )
