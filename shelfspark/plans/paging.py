"""Pagination of result pages in grid and marketplace crawls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    lit,
    when,
)

from shelfspark.functions.urls import query_in_handler, strip_last_query
from shelfspark.operators.chains import follow_links
from shelfspark.operators.hot_groups import MAX_TASK_ROWS
from shelfspark.plans.layouts import DISABLED_CLASS, GRID_PAGE, MARKET_PAGE

PAGED_KINDS = [GRID_PAGE, MARKET_PAGE]


def follow_pages(
    seeds: DataFrame, pages: DataFrame, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Follow each category's next-page links for the ``PAGED_KINDS`` present in ``pages``.

    Returns:
        The seed columns plus ``page_no``, ``url``, ``outcome`` and ``next_url``. Pagination
        continues while a page has the outcome ``read`` and a next link. It stops when there is no
        next link or the outcome is ``revisit``, ``missing``, ``no_results`` or ``broken``.
    """
    kind_names = _paged_kinds_in(pages)
    url = col("url")
    is_paged = col("kind").isin(kind_names)
    is_grid = col("kind") == GRID_PAGE.name

    # A grid's pager only provides a query string, which is appended to the chain's starting URL
    # (its base). A grid page can be the first in a chain or a later one, so it has up to two bases.
    base_urls = when(is_grid, array_distinct(array(url, strip_last_query(url))))
    links = (
        pages.filter(is_paged)
        .filter("form = ''")
        .withColumn("base", explode_outer(base_urls))
        .withColumn("next_url", _next_url(kind_names, col("base")))
    )
    paged_seeds = seeds.filter(is_paged).withColumn("base", when(is_grid, url))
    return follow_links(
        paged_seeds, links, ["crawl_id", "kind", "base"], max_task_rows
    ).drop("base")


def extract_next_link(pages: DataFrame) -> DataFrame:
    """Add ``next_url`` to every result page, whether or not it is reachable from a seed."""
    kind_names = _paged_kinds_in(pages)
    next_url = _next_url(kind_names, strip_last_query(col("url")))
    return pages.filter(col("kind").isin(kind_names)).withColumn("next_url", next_url)


def _paged_kinds_in(pages: DataFrame) -> list[str]:
    return [kind.name for kind in PAGED_KINDS if kind.name in pages.columns]


def _next_url(kind_names: Sequence[str], base_url: Column) -> Column:
    query = query_in_handler(col(f"{GRID_PAGE.name}.next_onclick"))
    is_enabled = expr(
        f"{GRID_PAGE.name}.next_classes IS DISTINCT FROM array('{DISABLED_CLASS}')"
    )
    next_url_by_kind = {
        GRID_PAGE.name: when(is_enabled, concat(base_url, lit("?"), query)),
        MARKET_PAGE.name: expr(f"nullif({MARKET_PAGE.name}.next_href, '')"),
    }
    return coalesce(*(next_url_by_kind[name] for name in kind_names))
