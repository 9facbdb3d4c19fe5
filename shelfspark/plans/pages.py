"""Parse raw responses into pages and join a job's requests to those pages.

Response bodies make up nearly all of the data. They are parsed map-side, in one pass for all kinds,
and only the extracted fields are shuffled to select the latest response per request. Parsing the
few superseded responses as well is much cheaper than shuffling the bodies. Stored pages are
bucketed by that shuffle's key, so a join with requests only shuffles the requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when, xxhash64

from shelfspark.functions.urls import fill_template
from shelfspark.operators.bloom import mark_members
from shelfspark.operators.extract import (
    explode_items,
    any_field_null_sql,
    contains_marker,
)
from shelfspark.operators.hot_groups import group_key, join_by_unique_key
from shelfspark.operators.keyed import keep_latest
from shelfspark.plans.layouts import LAYOUTS, Layout
from shelfspark.plans.page_kinds import PageKind
from shelfspark.schemas import REQUEST_KEY, RESPONSE_ORDER
from shelfspark.session import SMALL_BATCH_CONF, use_default_settings
from shelfspark.sources.buckets import Bucketing, bucket_count
from shelfspark.storage import scratch_folder

# Single-column join key for a request. Spark only uses bucketing when the join key matches the
# bucket key exactly, and would optimize a constant, such as an empty form, out of a composite key.
REQUEST_KEY_COLUMN = "request_key"

_PAGE_COLUMNS = [*REQUEST_KEY, *RESPONSE_ORDER, "site", "http_status"]


def parse_responses(responses: DataFrame, kinds: Sequence[PageKind]) -> DataFrame:
    """Parse every response of the given ``kinds`` without a shuffle.

    Returns:
        The response's identifying columns; ``state``, which is ``read``, ``no_results`` or
        ``broken``; ``bad_items``, the positions of its invalid items; and one struct column per
        kind, named after it and populated for successfully parsed responses of that kind.
    """
    kind_name = col("kind")
    body = col("body")
    content = col("content")
    is_empty = lit(False)
    for kind in kinds:
        if kind.no_results:
            is_empty |= (kind_name == kind.name) & contains_marker(
                body, kind.no_results
            )

    parsed_cols = []
    for kind in kinds:
        should_parse = expr(f"kind = '{kind.name}' AND NOT _is_empty")
        parsed_cols.append(
            kind.read(when(should_parse, body), when(should_parse, content)).alias(
                kind.name
            )
        )

    kind_names = [kind.name for kind in kinds]
    is_parsed = " OR ".join(f"{name} IS NOT NULL" for name in kind_names)
    invalid_positions = [
        f"array_compact(transform({kind.name}.items,"
        f" (item, index) -> if({any_field_null_sql('item', kind.required)}, index + 1, null)))"
        for kind in kinds
        if kind.required
    ]
    return (
        responses.filter(kind_name.isin(kind_names))
        .withColumn("_is_empty", is_empty)
        .select("*", *parsed_cols)
        .selectExpr(
            *_PAGE_COLUMNS,
            f"CASE WHEN _is_empty THEN 'no_results' WHEN {is_parsed} THEN 'read'"
            " ELSE 'broken' END AS state",
            f"coalesce({', '.join([*invalid_positions, 'CAST(array() AS ARRAY<INT>)'])}) AS bad_items",
            *kind_names,
        )
    )


def prefilter_responses(crawls: DataFrame, responses: DataFrame) -> DataFrame:
    """Bloom-filter responses to the given crawls without a shuffle; false positives are harmless."""
    hashed_crawls, hashed_responses = (
        df.withColumn("_hash", xxhash64("crawl_id")) for df in (crawls, responses)
    )
    marked = mark_members(hashed_responses, hashed_crawls, "_hash", "_is_own")
    return marked.filter("_is_own").select(*responses.columns)


def read_pages(responses: DataFrame, kinds: Sequence[PageKind]) -> DataFrame:
    """Parse responses, add ``REQUEST_KEY_COLUMN`` and keep the latest response per request."""
    keyed = parse_responses(responses, kinds).withColumn(
        REQUEST_KEY_COLUMN, group_key(REQUEST_KEY)
    )
    return keep_latest(keyed, [REQUEST_KEY_COLUMN], RESPONSE_ORDER)


def page_buckets(count: int) -> Bucketing:
    """Return the bucketing spec used to store the output of ``read_pages``."""
    return Bucketing(REQUEST_KEY_COLUMN, count, "kind")


def store_pages(responses: DataFrame, kinds: Sequence[PageKind]) -> DataFrame:
    """Materialize ``read_pages`` as a bucketed table so a job can reuse it without reparsing."""
    spark = responses.sparkSession
    pages = read_pages(responses, kinds)
    bucketing = page_buckets(bucket_count(responses))
    table_path = f"{scratch_folder(spark, 'pages')}/table"
    with use_default_settings(spark, SMALL_BATCH_CONF):
        bucketing.write(pages, table_path)
    return bucketing.read(spark, table_path, pages.schema)


def select_pages(pages: DataFrame, kind: PageKind, *columns: str) -> DataFrame:
    """Filter to pages of ``kind`` and select the given ``columns`` plus that kind's fields."""
    return pages.filter(f"kind = '{kind.name}'").selectExpr(*columns, f"{kind.name}.*")


def explode_page_items(pages: DataFrame, kind: PageKind, *columns: str) -> DataFrame:
    """Return one row per valid item on all pages of ``kind``, including unlinked pages."""
    with_items = select_pages(pages, kind, *columns).select(*columns, "items")
    return explode_items(with_items, "items", kind.required)


def select_crawls(crawls: DataFrame, layout: Layout) -> DataFrame:
    """Filter to crawls of ``layout`` and select the columns needed downstream."""
    return crawls.filter(f"layout = '{layout.name}'").selectExpr(
        "crawl_id", "site", "company", "base_url"
    )


def build_requests(parents: DataFrame, kind: PageKind) -> DataFrame:
    """Build a page request from each row by adding ``kind``, ``url`` and ``form`` columns."""
    request_cols = {"kind": lit(kind.name), "url": fill_template(kind.url)}
    return parents.withColumns({**request_cols, "form": fill_template(kind.form)})


def build_seed_requests(crawls: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the seed request for each category, skipping categories without a code."""
    seed_kinds = {
        layout.name: layout.per_category for layout in LAYOUTS if layout.per_category
    }
    request = coalesce(
        *(
            when(
                expr(f"layout = '{layout}'"),
                struct(
                    lit(kind.name), fill_template(kind.url), fill_template(kind.form)
                ),
            )
            for layout, kind in seed_kinds.items()
        )
    ).cast("STRUCT<kind: STRING, url: STRING, form: STRING>")
    category_crawls = crawls.filter(col("layout").isin(*seed_kinds))
    return (
        join_by_unique_key(
            categories.filter("code != ''"), category_crawls, ["crawl_id"]
        )
        .withColumn("request", request)
        .selectExpr("crawl_id", "category_no", "label", "site", "company", "request.*")
    )


def attach_responses(
    requests: DataFrame, pages: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each request to its crawl's page. By default, a missing page gives null page columns."""
    # Hint a sort-merge join: Spark greatly underestimates item array sizes and may broadcast them.
    if REQUEST_KEY_COLUMN not in pages.columns:
        return requests.join(pages.hint("merge"), REQUEST_KEY, how)
    keyed = requests.withColumn(REQUEST_KEY_COLUMN, group_key(REQUEST_KEY))
    return keyed.join(
        pages.drop(*REQUEST_KEY).hint("merge"), REQUEST_KEY_COLUMN, how
    ).drop(REQUEST_KEY_COLUMN)


def join_page_fields(
    requests: DataFrame, pages: DataFrame, kind: PageKind, *columns: str
) -> DataFrame:
    """Left-join each request to its page's parsed fields and the given page ``columns``."""
    return attach_responses(
        requests, select_pages(pages, kind, REQUEST_KEY_COLUMN, *columns)
    )


def join_page_items(requests: DataFrame, pages: DataFrame, kind: PageKind) -> DataFrame:
    """Return one row per request of ``kind`` and valid item on its page, with request columns."""
    kind_filter = f"kind = '{kind.name}'"
    with_items = pages.filter(kind_filter).selectExpr(
        REQUEST_KEY_COLUMN, f"{kind.name}.items"
    )
    joined = attach_responses(requests.filter(kind_filter), with_items, "inner")
    return explode_items(joined, "items", kind.required)
