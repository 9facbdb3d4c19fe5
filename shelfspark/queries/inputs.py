"""Input readers shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfspark.operators.keywords import ruleset
from shelfspark.operators.learning import learn_brand_rules
from shelfspark.plans.layouts import GRID, Layout
from shelfspark.plans.listings import filter_tracked_grid_cards
from shelfspark.plans.pages import build_seed_requests, store_pages
from shelfspark.plans.site_settings import get_grid_cards
from shelfspark.schemas import BRAND_RULES
from shelfspark.sources.tables import read_table

CARD_ORDER = ["seen_at", "card_id"]


def read_cards(
    spark: SparkSession, data_dir: str, *columns: str, layout: Layout | None = None
) -> DataFrame:
    """Read distinct ``card_id`` and ``columns`` rows, optionally filtered by ``layout``."""
    cards = read_table(spark, data_dir, "product_cards")
    if layout:
        cards = cards.filter(col("layout") == layout.name)
    return cards.select("card_id", *columns).distinct()


def read_grid_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cards from the pages reached by grid crawls."""
    crawls = read_table(spark, data_dir, "crawls")
    seeds = build_seed_requests(crawls, read_table(spark, data_dir, "crawl_categories"))
    pages = store_pages(read_table(spark, data_dir, "responses"), GRID.kinds)
    return get_grid_cards(crawls, seeds, pages)


def read_ruleset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an active rule set by name."""
    return ruleset(read_table(spark, data_dir, "keyword_rules"), name)


def learn_rules_from_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn brand rules per site from its categorised grid cards."""
    rules = read_table(spark, data_dir, "keyword_rules")
    cards = read_cards(
        spark, data_dir, "site", "seen_at", "title", "site_brand", layout=GRID
    )
    tracked_cards = filter_tracked_grid_cards(cards, rules)
    brand_rules = ruleset(rules, BRAND_RULES)
    return learn_brand_rules(
        tracked_cards, "title", "site_brand", brand_rules, ["site"], CARD_ORDER
    )
