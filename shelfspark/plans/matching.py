"""Product matching across retailers and against manufacturer catalogs.

Product names vary between sites in spacing, units and whether they include brand and pack size.
Products are therefore keyed by brand, core name and net content. Matching uses aggregations and
equi-joins on that key, with no pairwise comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, nullif, replace

from shelfspark.functions.measures import net_content, without_net_content
from shelfspark.operators.hot_groups import broadcast_if_small, join_by_unique_key
from shelfspark.operators.keyed import keep_latest
from shelfspark.operators.keywords import first_match
from shelfspark.plans.prices import (
    OFFER_KEY,
    TIME_ORDER,
    get_offer_rows,
    compute_unit_prices,
)
from shelfspark.storage import checkpoint

_NAME_KEY = ["brand", "core_name"]
_PRODUCT_KEY = [*_NAME_KEY, "content"]


def with_product_key(df: DataFrame, name_col: str, brand_rules: DataFrame) -> DataFrame:
    """Derive ``brand``, ``core_name`` and ``content`` from ``name_col``, ``spec`` and ``brand``.

    A brand matched in the name takes precedence over the existing value, which may come from older
    rules. An empty brand or core name becomes null.
    """
    name_without_brand = replace(
        col(name_col), expr("coalesce(_rule.keyword, brand, '')")
    )
    key_cols = {
        "brand": expr("nullif(coalesce(_rule.value, brand), '')"),
        "core_name": nullif(without_net_content(name_without_brand), lit("")),
        "content": net_content(concat_ws("/", name_col, "spec")),
    }
    return (
        first_match(df, [name_col], brand_rules, "_rule")
        .withColumns(key_cols)
        .drop("_rule")
    )


def compare_retailers(
    products: DataFrame, brand_rules: DataFrame, max_age_days: int = 14
) -> DataFrame:
    """Return the current price range of each product sold in the same size by multiple retailers.

    Uses each retailer's latest plausible price for the product, under any name or spec. A price is
    current if it was observed at most ``max_age_days`` before that retailer's latest load;
    otherwise the product is treated as delisted there. ``cheapest_seen`` is when the lowest price
    was observed.
    """
    offers = with_product_key(
        compute_unit_prices(products), "product_name", brand_rules
    )
    prices = offers.select(*_PRODUCT_KEY, "retailer", *TIME_ORDER, "amount")
    latest_prices = checkpoint(
        keep_latest(prices, [*_PRODUCT_KEY, "retailer"], TIME_ORDER)
    )
    last_loads = products.groupBy("retailer").agg(expr("max(create_date) AS last_load"))
    cheapest = "min(struct(amount, retailer, create_date))"
    return (
        join_by_unique_key(latest_prices, last_loads, ["retailer"])
        .filter(f"create_date >= last_load - INTERVAL {max_age_days:d} DAYS")
        .groupBy(*_PRODUCT_KEY)
        .agg(
            expr("count(*) AS retailers"),
            expr("min(amount) AS lowest_amount"),
            expr("max(amount) AS highest_amount"),
            expr(f"{cheapest}.retailer AS cheapest_retailer"),
            expr(f"{cheapest}.create_date AS cheapest_seen"),
        )
        .dropna(subset=_PRODUCT_KEY)
        .filter("retailers > 1")
        .selectExpr(*_NAME_KEY, "content.*", f"* EXCEPT ({', '.join(_PRODUCT_KEY)})")
    )


def match_offers_to_catalog(
    products: DataFrame, catalog_entries: DataFrame, brand_rules: DataFrame
) -> DataFrame:
    """Join each offer to the most recently exported catalog entry for the same product.

    ``match`` is ``name_and_size``, ``name`` (the product is only listed in other or unknown sizes)
    or ``none``.
    """
    latest_entries = catalog_entries.groupBy("company", "brand", "product", "spec").agg(
        expr("max(exported_at) AS exported_at")
    )
    candidates = checkpoint(
        with_product_key(latest_entries, "product", brand_rules).selectExpr(
            *_PRODUCT_KEY, "struct(exported_at, company, product, spec) AS entry"
        )
    ).dropna(subset=_NAME_KEY)
    by_size = candidates.groupBy(*_PRODUCT_KEY).agg(expr("max(entry) AS same_size"))
    by_name = candidates.groupBy(*_NAME_KEY).agg(expr("max(entry) AS same_name"))

    rows = get_offer_rows(products).select(*OFFER_KEY, *TIME_ORDER, "brand")
    offers = with_product_key(
        keep_latest(rows, OFFER_KEY, TIME_ORDER), "product_name", brand_rules
    )
    return (
        offers.join(broadcast_if_small(by_size), _PRODUCT_KEY, "left")
        .join(broadcast_if_small(by_name), _NAME_KEY, "left")
        .withColumn("entry", coalesce("same_size", "same_name"))
        .selectExpr(
            *OFFER_KEY,
            "brand",
            "CASE WHEN same_size IS NOT NULL THEN 'name_and_size'"
            " WHEN same_name IS NOT NULL THEN 'name' ELSE 'none' END AS match",
            "entry.company",
            "entry.product AS catalog_product",
            "entry.spec AS catalog_spec",
        )
    )
