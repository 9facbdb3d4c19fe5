"""Crawl frontier and problem report: requests to refetch and items that failed validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfspark.operators.hot_groups import broadcast_if_small
from shelfspark.operators.shape import union_all
from shelfspark.plans import layouts
from shelfspark.plans.brands import DIRECTORY_KINDS
from shelfspark.plans.catalogs import build_spec_requests
from shelfspark.plans.flyers import get_flyer_links
from shelfspark.plans.pages import (
    REQUEST_KEY_COLUMN,
    build_requests,
    attach_responses,
    select_crawls,
)
from shelfspark.schemas import REQUEST_KEY
from shelfspark.sources.landing import count_attempts
from shelfspark.storage import checkpoint

# Only the items of these page kinds generate further requests, so the rest skip item parsing.
_LINK_SOURCE_KINDS = [*DIRECTORY_KINDS, layouts.TAB_BRAND]
FRONTIER_KINDS = [
    kind if kind in _LINK_SOURCE_KINDS else kind.outline()
    for layout in layouts.LAYOUTS
    for kind in layout.kinds
]


def build_required_requests(
    crawls: DataFrame,
    seeds: DataFrame,
    chains: DataFrame,
    brands: DataFrame,
    pages: DataFrame,
) -> DataFrame:
    """Return the distinct requests each crawl's job requires, based on the pages parsed so far."""
    flyer_links = get_flyer_links(crawls, pages)
    request_dfs = [
        *(
            build_requests(select_crawls(crawls, layout), kind)
            for layout in layouts.LAYOUTS
            for kind in layout.entry
        ),
        seeds,
        chains,
        brands,
        build_spec_requests(brands, pages),
        *(build_requests(flyer_links, kind) for kind in layouts.FLYER.linked),
    ]
    request_keys = union_all(df.selectExpr(*REQUEST_KEY) for df in request_dfs)
    return request_keys.filter("url IS NOT NULL AND form IS NOT NULL").distinct()


def build_crawl_frontier(
    requests: DataFrame, pages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the required requests to refetch, with ``reason``, ``attempts`` and ``last_status``.

    In order of precedence, the reason is ``missing``, ``broken`` or ``failed`` (an HTTP status
    other than 200).
    """
    to_retry = checkpoint(
        _with_failure_reason(requests, pages)
        .filter("reason IS NOT NULL")
        .drop("bad_items")
    )
    attempts = responses.join(
        broadcast_if_small(to_retry.select(REQUEST_KEY)), REQUEST_KEY, "left_semi"
    )
    return to_retry.join(count_attempts(attempts), REQUEST_KEY, "left").selectExpr(
        *REQUEST_KEY,
        "reason",
        "coalesce(attempts, 0) AS attempts",
        "http_status AS last_status",
    )


def find_crawl_problems(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return page-level failures, plus a ``bad_item`` row with ``item_no`` per invalid item."""
    # The prepended null produces the page-level row.
    exploded = _with_failure_reason(requests, pages).selectExpr(
        "*", "explode(array_prepend(coalesce(bad_items, array()), null)) AS item_no"
    )
    problems = exploded.selectExpr(
        *REQUEST_KEY,
        "response_id",
        "if(item_no IS NULL, reason, 'bad_item') AS reason",
        "item_no",
    )
    return problems.filter("reason IS NOT NULL")


def _with_failure_reason(requests: DataFrame, pages: DataFrame) -> DataFrame:
    page_states = pages.selectExpr(
        REQUEST_KEY_COLUMN, "response_id", "http_status", "state", "bad_items"
    )
    reason = """
        CASE WHEN state IS NULL THEN 'missing' WHEN state = 'broken' THEN state
             WHEN http_status IS DISTINCT FROM 200 THEN 'failed' END AS reason
    """
    return attach_responses(requests, page_states).selectExpr("*", reason)
