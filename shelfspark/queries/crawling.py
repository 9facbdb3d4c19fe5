"""Crawl status queries: seed requests, pagination, category trees and failure monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans import frontier, layouts, marketplace, monitoring, pages, paging
from shelfspark.plans.brands import build_brand_directory
from shelfspark.schemas import REQUEST_KEY, RESPONSE_ORDER
from shelfspark.sources.landing import get_latest_responses
from shelfspark.sources.tables import read_table
from shelfspark.storage import checkpoint, scratch_folder

SEED_REQUESTS_SQL = """
    SELECT crawl_id, category_no, label, site, company, kind,
           base_url || before_code || code || after_code AS url, '' AS form
    FROM crawl_categories JOIN crawls USING (crawl_id)
    JOIN (VALUES ('collections', 'collection', '/collections/',
                  '/search_products.json?page=1&per=1000'),
                 ('grid', 'grid_page', '/zh/', ''),
                 ('promos', 'promo_page', '/', ''),
                 ('marketplace', 'market_page', '/category/', '')
         ) AS templates(layout, kind, before_code, after_code) USING (layout)
    WHERE code <> ''
"""


def seed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seed request for each category of each crawl."""
    return pages.build_seed_requests(
        read_table(spark, data_dir, "crawls"),
        read_table(spark, data_dir, "crawl_categories"),
    )


_NEWEST_RESPONSES_SQL = """
    SELECT * FROM responses
    QUALIFY row_number() OVER (PARTITION BY crawl_id, kind, url, form
                               ORDER BY fetched_at DESC, response_id DESC) = 1
"""

SEED_RESPONSES_SQL = f"""
    SELECT crawl_id, category_no, kind, url, response_id, http_status,
           CAST(strlen(body) AS INTEGER) AS body_bytes
    FROM ({SEED_REQUESTS_SQL}) LEFT JOIN ({_NEWEST_RESPONSES_SQL}) USING (crawl_id, kind, url, form)
"""


def attach_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each seed request to its latest response's status and body size (null if missing)."""
    response_summaries = read_table(spark, data_dir, "responses").selectExpr(
        *REQUEST_KEY, *RESPONSE_ORDER, "http_status", "octet_length(body) AS body_bytes"
    )
    joined = pages.attach_responses(
        seed_requests(spark, data_dir), get_latest_responses(response_summaries)
    )
    return joined.select(
        "crawl_id",
        "category_no",
        "kind",
        "url",
        "response_id",
        "http_status",
        "body_bytes",
    )


def follow_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every URL in each category's pagination chain and the reason the chain ends."""
    outlines = [kind.outline() for kind in paging.PAGED_KINDS]
    links = pages.read_pages(read_table(spark, data_dir, "responses"), outlines)
    chains = paging.follow_pages(seed_requests(spark, data_dir), links)
    return chains.select(
        "crawl_id", "category_no", "page_no", "url", "outcome", "next_url"
    )


def crawl_frontier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the requests to refetch, and write them to ``requests`` as JSON Lines for the fetcher."""
    crawls, responses = (
        read_table(spark, data_dir, name) for name in ("crawls", "responses")
    )
    seeds = seed_requests(spark, data_dir)
    parsed_pages = pages.store_pages(responses, frontier.FRONTIER_KINDS)
    chains = paging.follow_pages(seeds, parsed_pages)
    brands = checkpoint(build_brand_directory(crawls, parsed_pages))
    required_requests = frontier.build_required_requests(
        crawls, seeds, chains, brands, parsed_pages
    )
    requests = frontier.build_crawl_frontier(required_requests, parsed_pages, responses)
    folder = f"{output_dir or scratch_folder(spark, 'frontier')}/requests"
    requests.write.json(folder)
    return spark.read.schema(requests.schema).json(folder)


def flatten_category_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each shop's category paths and codes; write invalid trees and nodes to ``quarantine``."""
    nodes = checkpoint(_read_category_nodes(spark, data_dir))
    folder = output_dir or scratch_folder(spark, "category-trees")
    marketplace.find_category_tree_problems(nodes).write.parquet(f"{folder}/quarantine")
    return marketplace.flatten_category_tree(nodes)


def lookup_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested marketplace category's code in the shop's tree to detect stale codes."""
    return marketplace.lookup_category_codes(
        read_table(spark, data_dir, "crawls"),
        read_table(spark, data_dir, "crawl_categories"),
        marketplace.flatten_category_tree(_read_category_nodes(spark, data_dir)),
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and cards per retailer crawl and flag likely markup changes."""
    return monitoring.detect_layout_drift(
        read_table(spark, data_dir, "crawls"), read_table(spark, data_dir, "responses")
    )


PAGE_CHANGES_SQL = f"""
    WITH compared AS (
        SELECT *, lag(response_id) OVER history AS previous_id,
               CASE WHEN lag(response_id) OVER history IS NULL THEN 'new'
                    WHEN body IS NOT DISTINCT FROM lag(body) OVER history
                     AND content IS NOT DISTINCT FROM lag(content) OVER history THEN 'same'
                    ELSE 'changed' END AS change
        FROM ({_NEWEST_RESPONSES_SQL}) WHERE http_status = 200
        WINDOW history AS (PARTITION BY site, kind, url, form ORDER BY fetched_at, response_id)
    )
    SELECT response_id, site, kind, previous_id, change,
           CAST(count_if(change <> 'same') OVER (
               PARTITION BY site, kind, url, form ORDER BY fetched_at, response_id
           ) AS INTEGER) AS version_no
    FROM compared
"""


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page or flyer as new, unchanged or changed since its previous fetch."""
    return monitoring.detect_page_changes(read_table(spark, data_dir, "responses"))


def _read_category_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    trees = pages.read_pages(
        read_table(spark, data_dir, "responses"), [layouts.CATEGORY_TREE]
    )
    return marketplace.get_category_nodes(read_table(spark, data_dir, "crawls"), trees)
