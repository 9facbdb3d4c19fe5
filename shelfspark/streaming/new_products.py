"""Incrementally load new marketplace products as their pages land."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfspark.operators.hot_groups import join_by_unique_key
from shelfspark.operators.shape import to_load_rows
from shelfspark.plans.layouts import MARKET_PAGE
from shelfspark.plans.listings import label_marketplace_cards
from shelfspark.plans.pages import explode_page_items, parse_responses
from shelfspark.schemas import RESPONSE_ORDER
from shelfspark.sources.product_table import ProductTable
from shelfspark.sources.tables import read_table
from shelfspark.streaming.arrivals import start
from shelfspark.streaming.known_urls import KnownUrls

_SIGHTING_ORDER = [*RESPONSE_ORDER, "item_no"]


def ingest_incremental(
    responses: DataFrame,
    data_dir: str,
    table: ProductTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each product URL missing from ``table``, using its earliest fetch in the micro-batch.

    All result pages are processed, linked or not, because the rest of a pagination chain may not
    have landed yet. ``crawls`` and ``keyword_rules`` are reloaded from ``data_dir`` for each batch.
    URL state never expires and includes URLs written by other loads. Replays are idempotent.
    """
    parsed = parse_responses(responses, [MARKET_PAGE])
    cards = explode_page_items(parsed, MARKET_PAGE, "crawl_id", "site", *RESPONSE_ORDER)
    known_urls = KnownUrls(table, f"{checkpoint_dir}/known_urls")
    write_batch = partial(
        known_urls.store_new, append=partial(_append_products, data_dir, table)
    )
    writer = known_urls.first_sightings(cards, _SIGHTING_ORDER).writeStream.outputMode(
        "update"
    )
    return start(
        responses.sparkSession, writer.foreachBatch(write_batch), checkpoint_dir, every
    )


def _append_products(data_dir: str, table: ProductTable, cards: DataFrame) -> None:
    crawls = read_table(cards.sparkSession, data_dir, "crawls")
    rules = read_table(cards.sparkSession, data_dir, "keyword_rules")
    # A crawl that is not registered yet has no company, so there is no shop tag to strip.
    with_company = join_by_unique_key(
        cards, crawls["crawl_id", "company"], ["crawl_id"], "left"
    )
    listings = label_marketplace_cards(with_company.fillna("", ["company"]), rules)
    rows = to_load_rows(listings, col("site"), new=None, keep=_SIGHTING_ORDER)
    table.append(rows, _SIGHTING_ORDER)
