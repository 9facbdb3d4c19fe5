"""Retailer listings: product cards with category, brand, manufacturer, pack size and price.

Processing has two stages. ``join_page_cards`` extracts the cards from a crawl's pages in the format
of the ``product_cards`` table. The ``label_*`` functions transform cards from either source into
the eight columns of ``schemas.LISTING``. The ``listings_from_*`` jobs run both stages and prepend
the ``LISTING_ORDER`` columns, which uniquely identify a row and give the site's display order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfspark.functions.evaluation import evaluate_columns_once
from shelfspark.functions.text import (
    extract_quantity,
    first_int,
    remove_marker,
    split_name_spec,
)
from shelfspark.functions.urls import fill_template
from shelfspark.operators.keyed import dedup_first_seen
from shelfspark.operators.keywords import classify_by_keyword, resolve_brand, ruleset
from shelfspark.operators.learning import (
    resolve_and_learn_brands,
    extract_learned_rules,
)
from shelfspark.operators.shape import (
    conform_schema,
    keep_classified,
    normalize_missing,
    to_load_rows,
)
from shelfspark.plans import layouts
from shelfspark.plans.page_kinds import PageKind
from shelfspark.plans.pages import join_page_items
from shelfspark.schemas import BRAND_RULES, CATEGORY_RULES, LISTING

READING_ORDER = ["category_no", "page_no", "item_no"]
LISTING_ORDER = ["crawl_id", *READING_ORDER]


def listings_from_grid(
    chains: DataFrame, pages: DataFrame, rules: DataFrame
) -> DataFrame:
    """Build listings from grid cards that have a category and brand. Brands are learned per crawl.

    ``teaches_rule`` flags the rows from which ``get_learned_rules_by_crawl`` derives rules.
    """
    cards = join_page_cards(chains.filter("outcome = 'read'"), pages, layouts.GRID_PAGE)
    labelled = label_grid_cards(cards, rules, ["crawl_id"], READING_ORDER)
    return labelled.select(*LISTING_ORDER, "site", *LISTING.names, "teaches_rule")


def get_learned_rules_by_crawl(grid_listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the brand rules that each crawl in ``listings_from_grid`` would add to ``rules``."""
    return extract_learned_rules(
        grid_listings, ruleset(rules, BRAND_RULES), ["crawl_id"], READING_ORDER
    )


def listings_from_promos(
    seeds: DataFrame, pages: DataFrame, rules: DataFrame
) -> DataFrame:
    """Build listings from each category's promotion page, including untracked cards."""
    cards = join_page_cards(
        seeds.selectExpr("*", "1 AS page_no"), pages, layouts.PROMO_PAGE
    )
    return label_promo_cards(cards, rules).select(
        *LISTING_ORDER, "site", *LISTING.names
    )


def listings_from_marketplace(
    chains: DataFrame, pages: DataFrame, rules: DataFrame
) -> DataFrame:
    """Build marketplace listings, deduplicated to each product's first occurrence per crawl."""
    cards = join_page_cards(
        chains.filter("outcome = 'read'"), pages, layouts.MARKET_PAGE
    )
    products = dedup_first_seen(cards, ["crawl_id", "request_url"], READING_ORDER)
    return label_marketplace_cards(products, rules).select(
        *LISTING_ORDER, "site", *LISTING.names
    )


def build_product_rows(listings: DataFrame) -> DataFrame:
    """Convert listings in tracked categories to product table rows, keeping ``LISTING_ORDER``."""
    return to_load_rows(keep_classified(listings), col("site"), keep=LISTING_ORDER)


def join_page_cards(requests: DataFrame, pages: DataFrame, kind: PageKind) -> DataFrame:
    """Return the valid cards on the requested pages. ``request_url`` defaults to the page URL."""
    cards = join_page_items(requests, pages, kind)
    if "request_url" not in cards.columns:
        cards = cards.withColumnRenamed("url", "request_url")
    card_cols = [
        c
        for c in ("title", "site_brand", "spec", "price", "promo")
        if c in cards.columns
    ]
    return cards.selectExpr(
        *LISTING_ORDER, "site", "company", *card_cols, "request_url"
    )


def filter_tracked_grid_cards(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the grid cards that have a category, with the missing-brand placeholder removed."""
    return keep_classified(_classify_grid_cards(cards, rules, share_worker=False))


def label_grid_cards(
    cards: DataFrame,
    rules: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Keep the cards that resolve to both a category and a brand; spec and price are unchanged.

    Brands with no matching rule are learned per ``partition_by`` group, in ``order_by`` order.
    """
    classified = _classify_grid_cards(cards, rules, share_worker=True)
    brand_rules = ruleset(rules, BRAND_RULES)
    branded = resolve_and_learn_brands(
        classified,
        "title",
        "site_brand",
        brand_rules,
        partition_by,
        order_by,
        keep=keep_classified,
    )
    return _to_listing_rows(
        keep_classified(branded, require_brand=True), product_name=col("title")
    )


def label_promo_cards(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify by the full title, then split it into name and spec and parse the numeric price.

    Brand and manufacturer are null for uncategorised cards.
    """
    title_parts = split_name_spec(col("title"))
    return _to_listing_rows(
        _with_category_and_brand(cards, "title", rules),
        brand=expr("if(category = '', null, brand)"),
        manufacturer=expr("if(category = '', null, manufacturer)"),
        product_name=title_parts["name"],
        spec=title_parts["spec"],
        price=first_int(col("price")),
    )


def label_marketplace_cards(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Strip the shop tag from the title, then derive category, brand and spec from the result."""
    product_name = remove_marker(
        col("title"), fill_template(layouts.SHOP_TAG), trim=True
    )
    with_names = cards.withColumn("product_name", product_name)
    return _to_listing_rows(
        _with_category_and_brand(with_names, "product_name", rules),
        spec=extract_quantity(col("product_name")),
        promo=expr("coalesce(promo, '')"),
    )


def _classify_grid_cards(
    cards: DataFrame, rules: DataFrame, share_worker: bool
) -> DataFrame:
    normalized = normalize_missing(cards, {"site_brand": layouts.NO_BRAND_TEXT})
    category_rules = ruleset(rules, CATEGORY_RULES)
    return classify_by_keyword(
        normalized, "title", category_rules, share_worker=share_worker
    )


def _with_category_and_brand(
    cards: DataFrame, name_col: str, rules: DataFrame
) -> DataFrame:
    classified = classify_by_keyword(
        cards, name_col, ruleset(rules, CATEGORY_RULES), share_worker=True
    )
    branded = resolve_brand(
        classified, name_col, ruleset(rules, BRAND_RULES), share_worker=True
    )
    return evaluate_columns_once(branded, "category", "brand", "manufacturer")


def _to_listing_rows(cards: DataFrame, **columns: object) -> DataFrame:
    passthrough_cols = [name for name in cards.columns if name not in LISTING.names]
    return conform_schema(cards, LISTING, columns, keep=passthrough_cols)
