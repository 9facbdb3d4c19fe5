"""Read and validate input tables, each a ``<name>.parquet`` file or folder in one directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators.shape import union_all
from shelfspark.schemas import TABLE_SCHEMAS
from shelfspark.storage import exists


class SchemaError(ValueError):
    """Raised when an input table is missing or does not match its schema."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema from ``schemas.TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def validate_tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> None:
    """Raise ``SchemaError`` listing missing tables or columns, type mismatches and null violations.

    Applying a declared schema alone would read a missing column as null. Extra columns are allowed.
    """
    errors = [
        error for name in names for error in _find_schema_errors(spark, data_dir, name)
    ]
    if not errors:
        null_violations = union_all(
            _find_null_violations(spark, data_dir, name) for name in names
        )
        errors = sorted(row.problem for row in null_violations.distinct().collect())
    if errors:
        raise SchemaError("; ".join(errors))


def _find_schema_errors(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    path = table_path(data_dir, name)
    if not exists(spark, path):
        return [f"{name} is absent"]
    actual_types = dict(spark.read.parquet(path).dtypes)
    return [
        f"{name}.{field.name} is {actual_types.get(field.name, 'absent')}, expected {expected_type}"
        for field in TABLE_SCHEMAS[name]
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]


def _find_null_violations(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return an error message for each null in a non-nullable column.

    Parquet stores null counts, so on a valid table the filter reads little more than the footers.
    """
    required_columns = [
        field.name for field in TABLE_SCHEMAS[name] if not field.nullable
    ]
    message_exprs = ", ".join(
        f"if({c} IS NULL, '{name}.{c} has nulls', null)" for c in required_columns
    )
    return (
        read_table(spark, data_dir, name)
        .filter(" OR ".join(f"{column} IS NULL" for column in required_columns))
        .selectExpr(f"explode(array_compact(array({message_exprs}))) AS problem")
    )
