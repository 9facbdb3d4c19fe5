"""URL builders. URLs must match those recorded by the fetcher exactly, so nothing is escaped."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    try_element_at,
)

from shelfspark.functions.text import to_sql_literal


def fill_template(template: str, **columns: str) -> Column:
    """Fill each ``{name}`` placeholder from the column of that name, or its ``columns`` override.

    Returns null if any referenced column is null.
    """
    sql_parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        if literal:
            sql_parts.append(to_sql_literal(literal))
        if field_name:
            sql_parts.append(f"`{columns.get(field_name, field_name)}`")
    return expr(f"concat({', '.join(sql_parts)})")


def strip_last_query(url: Column) -> Column:
    """Remove the last ``?`` and everything after it. URLs without one are unchanged."""
    return regexp_replace(url, r"\?[^?]*\z", "")


def query_in_handler(onclick: Column) -> Column:
    """Extract the query string from a handler like ``go('/list?start=24')``, or null if absent."""
    return nullif(regexp_extract(onclick, r"^[^']*'[^']*\?([^'?]*)'", 1), lit(""))


def rewrite_share_link(link: Column, download_template: str) -> Column:
    """Derive ``viewer_url``, ``file_id`` and ``download_url`` from an embedded file's preview link.

    The ID is the second-to-last slash-separated segment and fills ``{file_id}`` in the template.
    """
    viewer_url = replace(link, lit("preview"), lit("view"))
    file_id = try_element_at(split(viewer_url, "/"), lit(-2))
    prefix, suffix = download_template.split("{file_id}")
    return struct(
        viewer_url.alias("viewer_url"),
        file_id.alias("file_id"),
        concat(lit(prefix), file_id, lit(suffix)).alias("download_url"),
    )
