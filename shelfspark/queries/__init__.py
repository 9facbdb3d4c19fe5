"""Predefined queries. Each takes a SparkSession and the input table folder and returns a DataFrame.

Queries that write output also accept ``output_dir``. If it is omitted, they write to a temporary
folder that is removed when the application exits.

Each ``*_SQL`` constant is the DuckDB equivalent of the query below it, used as a test reference.
"""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from shelfspark.queries import cards, crawling, extraction, jobs, offers, rules, stored


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (jobs, crawling, extraction, rules, cards, stored, offers)
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
