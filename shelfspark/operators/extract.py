"""Extract rows from documents. These operators are narrow transformations and never shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shelfspark.functions.elements import Tag
from shelfspark.functions.evaluation import evaluate_once
from shelfspark.functions.json_text import json_records
from shelfspark.functions.markup import Each, Field, Path, from_html


def extract_records(
    pages: DataFrame,
    html: str,
    container: Path,
    item: Tag,
    fields: Mapping[str, Field],
    required: Sequence[str] = (),
    page_fields: Mapping[str, Field] | None = None,
) -> DataFrame:
    """Extract one row per ``item`` in each page's first ``container``.

    A new source only needs to declare these arguments.

    Args:
        html: the column containing the markup. It is dropped; all other columns are kept.
        container: the path to the element containing the items; ``()`` is the whole page.
        fields: the fields to extract from each item.
        required: the fields that must be non-null for an item to be valid.
        page_fields: the fields to extract once per page and copy to each of its rows.

    Returns:
        The passthrough columns, a 1-based ``item_no``, the fields, the page fields and ``error``.
        Malformed pages never fail the job: ``error`` is ``bad_item`` for an invalid item, and a null
        page or one without the container yields one row with ``item_no`` 0 and ``no_container``.
    """
    page_fields = page_fields or {}
    if undeclared := [name for name in required if name not in fields]:
        raise ValueError(f"required fields are not declared: {', '.join(undeclared)}")
    passthrough_cols = [f"`{name}`" for name in pages.columns if name != html]
    parsed = from_html(
        col(html), {"_items": Each(container, item, fields), **page_fields}
    )
    items = pages.withColumn("_page", evaluate_once(parsed)).selectExpr(
        *passthrough_cols,
        *(f"_page.`{name}`" for name in page_fields),
        "posexplode(coalesce(_page._items, array(null))) AS (_index, _item)",
    )
    return items.selectExpr(
        *passthrough_cols,
        "if(_item IS NULL, 0, _index + 1) AS item_no",
        "_item.*",
        *(f"`{name}`" for name in page_fields),
        "CASE WHEN _item IS NULL THEN 'no_container'"
        f" WHEN {any_field_null_sql('_item', required)} THEN 'bad_item' END AS error",
    )


def explode_json_records(
    responses: DataFrame, body_col: str, array_key: str, fields: Mapping[str, str]
) -> DataFrame:
    """Explode the JSON array at ``array_key`` into rows; ``fields`` maps column names to JSON keys.

    A body that is invalid or lacks ``array_key`` produces no rows.
    """
    records = responses.withColumn(
        body_col, json_records(col(body_col), array_key, fields)
    )
    return explode_items(records, body_col)


def explode_items(
    df: DataFrame, items_col: str, required: Sequence[str] = ()
) -> DataFrame:
    """Explode the array ``items_col`` into one row per valid item, with ``item_no`` and its fields.

    An item missing a ``required`` field is dropped but still counts toward ``item_no``.
    """
    passthrough_cols = [f"`{name}`" for name in df.columns if name != items_col]
    # posexplode_outer stops Spark from inferring a filter that would evaluate the array twice.
    exploded = df.selectExpr(
        *passthrough_cols, f"posexplode_outer(`{items_col}`) AS (_index, _item)"
    )
    valid = exploded.filter(
        f"_index IS NOT NULL AND NOT ({any_field_null_sql('_item', required)})"
    )
    return valid.selectExpr(*passthrough_cols, "_index + 1 AS item_no", "_item.*")


def any_field_null_sql(item: str, required: Sequence[str]) -> str:
    """Build a SQL predicate testing if any ``required`` field of the struct ``item`` is null."""
    return " OR ".join(f"{item}.`{name}` IS NULL" for name in required) or "false"


def contains_marker(body: Column, marker: str) -> Column:
    """Check the raw body for ``marker``, which is much cheaper than parsing. Never returns null."""
    return coalesce(body.contains(marker), lit(False))


def drop_empty_pages(pages: DataFrame, body_col: str, marker: str) -> DataFrame:
    """Drop pages containing the site's no-results message, as their cards are only suggestions."""
    return pages.filter(~contains_marker(col(body_col), marker))
