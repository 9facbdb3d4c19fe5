"""Price history and cross-retailer comparison queries over the product table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from shelfspark.operators import keyed
from shelfspark.plans import matching, prices
from shelfspark.queries.inputs import read_ruleset
from shelfspark.schemas import BRAND_RULES
from shelfspark.sources.tables import read_table

_OFFER_ROWS_SQL = """
    SELECT * REPLACE (coalesce(spec, '') AS spec) FROM stored_products WHERE product_name <> ''
"""

LATEST_OFFERS_SQL = f"""
    SELECT retailer, product_name, spec,
           last(category ORDER BY create_date, id) AS category,
           last(brand ORDER BY create_date, id) AS brand,
           last(price ORDER BY create_date, id) AS price,
           min(create_date) AS first_stored, first(id ORDER BY create_date, id) AS first_id
    FROM ({_OFFER_ROWS_SQL})
    GROUP BY retailer, product_name, spec
"""


def last_wins_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's latest labels and price, and the time it was first stored."""
    offer_rows = prices.get_offer_rows(_read_stored_products(spark, data_dir)).select(
        *prices.OFFER_KEY,
        "category",
        "brand",
        "price",
        struct(*prices.TIME_ORDER).alias("place"),
    )
    return keyed.dedup_last_wins(offer_rows, prices.OFFER_KEY, "place").selectExpr(
        "* EXCEPT (place)", "place.create_date AS first_stored", "place.id AS first_id"
    )


_PRICED_ROWS_SQL = f"""
    SELECT *, TRY_CAST(regexp_extract(
        translate(price, '０１２３４５６７８９,', '0123456789'), '[0-9]+') AS BIGINT) AS amount
    FROM ({_OFFER_ROWS_SQL}) WHERE amount BETWEEN 1 AND 999999999
"""

PRICE_PERIODS_SQL = f"""
    WITH compared AS (
        SELECT *, lag(amount) OVER (PARTITION BY retailer, product_name, spec
                                    ORDER BY create_date, id) AS earlier
        FROM ({_PRICED_ROWS_SQL})
    ), numbered AS (
        SELECT *, count(*) FILTER (amount IS DISTINCT FROM earlier) OVER (
                      PARTITION BY retailer, product_name, spec ORDER BY create_date, id
                  ) AS period_no
        FROM compared
    )
    SELECT retailer, product_name, spec, period_no, amount,
           first(earlier ORDER BY create_date, id) AS previous_amount,
           min(create_date) AS first_seen, max(create_date) AS last_seen, count(*) AS sightings
    FROM numbered GROUP BY ALL
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's price history, with one row per constant-price period."""
    return prices.build_price_history(_read_stored_products(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
    WITH priced AS ({_PRICED_ROWS_SQL}), loads AS (
        FROM priced AS own WHERE NOT EXISTS (
            FROM priced AS earlier
            WHERE (earlier.retailer, earlier.product_name, earlier.spec, earlier.amount)
                      = (own.retailer, own.product_name, own.spec, own.amount)
              AND (earlier.create_date, earlier.id) < (own.create_date, own.id)
              AND earlier.create_date >= own.create_date - INTERVAL 12 HOURS)
    ), middles AS (
        SELECT retailer, product_name, spec,
               quantile_disc(amount, 0.5) AS low, -quantile_disc(-amount, 0.5) AS high
        FROM loads GROUP BY ALL
    )
    SELECT id, retailer, product_name, spec, create_date, price, amount,
           if(low * high <= (SELECT ceil(geomean(amount) + 1e-6) ** 2 FROM priced), high, low)
               AS median_amount
    FROM priced JOIN middles USING (retailer, product_name, spec)
    WHERE amount >= 10 * median_amount OR 10 * amount <= median_amount
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely parse errors: stored prices at least 10x above or below their offer's median."""
    return prices.find_price_outliers(_read_stored_products(spark, data_dir))


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's current price per 100 g or 100 ml."""
    return prices.compute_unit_prices(_read_stored_products(spark, data_dir))


def compare_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest and highest current price of each product sold by multiple retailers."""
    brand_rules = read_ruleset(spark, data_dir, BRAND_RULES)
    return matching.compare_retailers(
        _read_stored_products(spark, data_dir), brand_rules
    )


def match_offers_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retailer offer with its matching manufacturer catalog product, if any."""
    return matching.match_offers_to_catalog(
        _read_stored_products(spark, data_dir),
        read_table(spark, data_dir, "catalog_entries"),
        read_ruleset(spark, data_dir, BRAND_RULES),
    )


def _read_stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_products")
