"""Transformations for a marketplace shop's category tree and product detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get

from shelfspark.functions.urls import fill_template
from shelfspark.operators.hot_groups import join_by_unique_key
from shelfspark.operators.keyed import dedup_last_wins, lookup_code
from shelfspark.plans import layouts
from shelfspark.plans.pages import (
    build_requests,
    select_crawls,
    join_page_fields,
    select_pages,
    parse_responses,
)
from shelfspark.schemas import REQUEST_KEY, RESPONSE_ORDER
from shelfspark.sources.landing import get_latest_responses


def get_category_nodes(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each marketplace crawl's category nodes in ``tree_nodes`` format, with ``state``."""
    requests = build_requests(
        select_crawls(crawls, layouts.MARKETPLACE), layouts.CATEGORY_TREE
    )
    return join_page_fields(requests, pages, layouts.CATEGORY_TREE, "state").selectExpr(
        "crawl_id", "coalesce(state, 'missing') AS state", "inline_outer(items)"
    )


def flatten_category_tree(nodes: DataFrame) -> DataFrame:
    """Return each crawl's distinct paths with ``code`` and ``depth``, numbered by first occurrence.

    A duplicate path takes its code and depth from its last node. Each crawl has one tree, so a
    window partition never holds more than one page of data.
    """
    named_nodes = nodes.filter("path IS NOT NULL").selectExpr(
        "crawl_id", "path", "code", "size(place) AS depth", "place"
    )
    paths = dedup_last_wins(
        named_nodes.repartition("crawl_id"), ["crawl_id", "path"], "place"
    )
    return paths.selectExpr(
        "* EXCEPT (place)",
        "row_number() OVER (PARTITION BY crawl_id ORDER BY place) AS path_no",
    )


def find_category_tree_problems(nodes: DataFrame) -> DataFrame:
    """Return ``missing`` or ``broken`` trees, and each ``nameless_node`` with its position."""
    return nodes.filter(
        "state != 'read' OR (place IS NOT NULL AND path IS NULL)"
    ).selectExpr(
        "crawl_id",
        "if(state = 'read', 'nameless_node', state) AS reason",
        "place",
        "code",
    )


def lookup_category_codes(
    crawls: DataFrame, categories: DataFrame, paths: DataFrame
) -> DataFrame:
    """Validate each marketplace crawl's configured category codes against the shop's tree.

    Returns:
        Each category with the ``tree_code`` of the path that matches its label, the ``start_url``
        for that code, and the ``outcome``: ``same``, ``changed`` or ``not_found``.
    """
    codes = paths.filter("code != ''").selectExpr(
        "crawl_id", "path AS label", "code AS tree_code"
    )
    crawl_categories = join_by_unique_key(
        categories, select_crawls(crawls, layouts.MARKETPLACE), ["crawl_id"]
    )
    start_url = fill_template(layouts.MARKET_PAGE.url, code="tree_code")
    outcome = """
        CASE WHEN tree_code IS NULL THEN 'not_found' WHEN tree_code = code THEN 'same'
             ELSE 'changed' END AS outcome
    """
    return (
        lookup_code(crawl_categories, codes, ["crawl_id", "label"], on_missing="keep")
        .withColumn("start_url", start_url)
        .selectExpr(
            "crawl_id", "category_no", "label", "tree_code", "start_url", outcome
        )
    )


def extract_labelled_cell(
    responses: DataFrame, label: str = layouts.NET_CONTENT_LABEL
) -> DataFrame:
    """Extract the value for ``label`` from each product page's detail table.

    Uses the first row whose first cell contains the label. The ``outcome`` is either ``found`` or
    the reason ``spec`` is null: ``broken``, ``no_table`` or ``no_value``.
    """
    parsed = parse_responses(responses, [layouts.PRODUCT_PAGE])
    tables = select_pages(
        parsed, layouts.PRODUCT_PAGE, *REQUEST_KEY, *RESPONSE_ORDER, "state"
    )
    matching_rows = F.filter("items", lambda row: row["label"].contains(label))
    outcome = """
        CASE WHEN state = 'broken' THEN state WHEN items IS NULL THEN 'no_table'
             WHEN spec IS NULL THEN 'no_value' ELSE 'found' END AS outcome
    """
    cells = tables.withColumn("spec", get(matching_rows, 0)["value"]).selectExpr(
        *REQUEST_KEY, *RESPONSE_ORDER, "spec", outcome
    )
    return get_latest_responses(cells).select(
        "response_id", "crawl_id", "url", "spec", "outcome"
    )
