"""Renaming, conforming, filtering and combining product rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnan, lit, when
from pyspark.sql.types import DoubleType, FloatType, StructType

from shelfspark.schemas import CATALOG, LOAD_ROW_SCHEMA

# Constants used to build product table rows.
_CRAWLER_SUFFIX = ".py"
_SOURCE = "爬蟲"
_RETAILER_PREFIX = "Online_"


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping``, in mapping order."""
    return df.select(*mapping).toDF(*mapping.values())


def conform_schema(
    df: DataFrame,
    schema: StructType,
    constants: Mapping[str, object] | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, followed by the columns of ``schema`` cast to their types.

    Values come from ``constants`` (literals or expressions), falling back to ``df``, then to null.
    """
    if constants:
        df = df.withColumns({name: lit(value) for name, value in constants.items()})
    quoted = {name: f"`{name}`" for name in df.columns}
    cast_exprs = (
        f"CAST({quoted.get(field.name, 'null')} AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    )
    return df.selectExpr(*(quoted[name] for name in keep), *cast_exprs)


def to_load_rows(
    listings: DataFrame,
    site: Column,
    new: Column | int | None = 0,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Conform listings to the 13 columns that a load appends to the product table."""
    constants = {
        "crawler_name": concat(site, lit(_CRAWLER_SUFFIX)),
        "source": _SOURCE,
        "retailer": concat(lit(_RETAILER_PREFIX), site),
        "new": new,
        "status": "",
    }
    return conform_schema(normalize_missing(listings), LOAD_ROW_SCHEMA, constants, keep)


def normalize_missing(
    df: DataFrame, sentinels: Mapping[str, str] | None = None
) -> DataFrame:
    """Replace NaN with null, and a column's sentinel string (e.g. the brand ``null``) with ''."""
    replacements = {
        field.name: when(~isnan(field.name), col(field.name))
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    }
    for name, sentinel in (sentinels or {}).items():
        replacements[name] = when(col(name) == sentinel, "").otherwise(col(name))
    return df.withColumns(replacements) if replacements else df


def keep_classified(df: DataFrame, require_brand: bool = False) -> DataFrame:
    """Drop rows whose category, or optionally brand, is '', meaning the lookup found no match.

    Null means that no lookup was performed, so those rows are kept.
    """
    classified = df.filter("category IS DISTINCT FROM ''")
    return (
        classified.filter("brand IS DISTINCT FROM ''") if require_brand else classified
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_catalogs(*catalogs: DataFrame) -> DataFrame:
    """Union catalogs, keeping duplicates. ``source_no`` is the 1-based index of a row's catalog."""
    for catalog in catalogs:
        if missing := [name for name in CATALOG.names if name not in catalog.columns]:
            raise ValueError(f"not a catalog: it lacks {', '.join(missing)}")
    return union_all(
        catalog.selectExpr(f"{source_no} AS source_no", "*")
        for source_no, catalog in enumerate(catalogs, 1)
    )
