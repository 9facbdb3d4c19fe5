"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct, transform


def with_bound_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even inside lambdas and conditionals."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for ``withColumn`` so that Spark cannot inline it into downstream filters."""
    return explode(array(value))


def evaluate_columns_once(df: DataFrame, *names: str) -> DataFrame:
    """Apply ``evaluate_once`` to existing columns of ``df``, preserving column order."""
    packed_df = df.withColumn("_once", evaluate_once(struct(*names)))
    return packed_df.withColumns({name: col("_once")[name] for name in names}).drop(
        "_once"
    )
