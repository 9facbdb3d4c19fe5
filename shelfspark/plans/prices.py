"""Price history, outlier detection and unit prices from the product table.

An *offer* is one retailer's listing of a product, identified by ``OFFER_KEY`` with a null spec
treated as ''. Its rows are ordered by ``create_date``, then ``id``. Rows without a product name
are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, struct

from shelfspark.functions.measures import net_content, price_amount
from shelfspark.operators.hot_groups import broadcast_if_small
from shelfspark.operators.keyed import keep_latest
from shelfspark.operators.ordered import ordered_groups

OFFER_KEY = ["retailer", "product_name", "spec"]
TIME_ORDER = ["create_date", "id"]
_OFFER_AMOUNT_KEY = [*OFFER_KEY, "amount"]

# A price at least this factor above or below its offer's median is an error, not a price change.
OUTLIER_FACTOR = 10

# An amount repeated within this interval is a duplicate load and does not count toward the median.
_REPEAT_INTERVAL = "INTERVAL 12 HOURS"


def get_offer_rows(products: DataFrame) -> DataFrame:
    """Return the rows that have a product name, with null specs replaced by ''."""
    return products.filter("product_name != ''").fillna("", ["spec"])


def get_priced_rows(products: DataFrame) -> DataFrame:
    """Return the offer rows whose price text parses to an ``amount``."""
    parsed = get_offer_rows(products).withColumn("amount", price_amount(col("price")))
    return parsed.filter("amount IS NOT NULL")


def build_price_history(products: DataFrame) -> DataFrame:
    """Return each offer's constant-price periods, each with the previous period's amount."""
    with_periods = (
        ordered_groups(
            get_priced_rows(products).select(*OFFER_KEY, *TIME_ORDER, "amount"),
            OFFER_KEY,
            TIME_ORDER,
        )
        .with_previous("before", col("amount"))
        .with_running_total("period_no", expr("int(amount IS DISTINCT FROM before)"))
        .rows()
    )
    return with_periods.groupBy(*OFFER_KEY, "period_no", "amount").agg(
        expr("max(nullif(before, amount)) AS previous_amount"),
        expr("min(create_date) AS first_seen"),
        expr("max(create_date) AS last_seen"),
        expr("count(*) AS sightings"),
    )


def find_price_outliers(products: DataFrame) -> DataFrame:
    """Return the rows whose amount is an outlier for their offer, such as ``1,299`` parsed as 1."""
    outlier_amounts = (
        _compute_amount_stats(products)
        .filter("is_outlier")
        .select(*_OFFER_AMOUNT_KEY, "median_amount")
    )
    outliers = get_priced_rows(products).join(
        broadcast_if_small(outlier_amounts), _OFFER_AMOUNT_KEY
    )
    return outliers.select(
        "id", *OFFER_KEY, "create_date", "price", "amount", "median_amount"
    )


def compute_unit_prices(products: DataFrame) -> DataFrame:
    """Return each offer's latest non-outlier amount and its unit price per 100 g or 100 ml.

    The pack size in the name takes precedence over the spec, which often lacks the piece count.
    """
    inliers = (
        _compute_amount_stats(products)
        .filter("NOT is_outlier")
        .select(*OFFER_KEY, "latest.*", "amount")
    )
    content = net_content(concat_ws("/", "product_name", "spec"))
    latest_prices = keep_latest(inliers, OFFER_KEY, TIME_ORDER).withColumn(
        "content", content
    )
    return latest_prices.selectExpr(
        "* EXCEPT (content)",
        "content.*",
        "100 * amount / (content.size * content.pieces) AS amount_per_100",
    )


def _compute_amount_stats(products: DataFrame) -> DataFrame:
    """Return each offer's distinct amounts with their ``latest`` row and the load-weighted median.

    An even number of loads has two middle amounts. The tie goes to the one closer, by ratio, to
    the geometric mean of all prices, because a misparsed price can be either too low or too high.
    """
    priced = get_priced_rows(products).select(*_OFFER_AMOUNT_KEY, *TIME_ORDER, "brand")
    geometric_mean = (
        priced.agg(expr("ceil(exp(avg(ln(amount))) + 1e-6)")).first()[0] or 1
    )
    is_duplicate = f"create_date <= before + {_REPEAT_INTERVAL}"
    amounts = (
        ordered_groups(priced, _OFFER_AMOUNT_KEY, TIME_ORDER)
        .with_previous("before", col("create_date"))
        .rows()
        .groupBy(*_OFFER_AMOUNT_KEY)
        .agg(
            expr(f"count_if(({is_duplicate}) IS NOT TRUE) AS loads"),
            F.max(struct(*TIME_ORDER, "brand")).alias("latest"),
        )
    )
    deviation_factor = expr(
        "greatest(amount, median_amount) DIV least(amount, median_amount)"
    )
    return (
        ordered_groups(amounts, OFFER_KEY, ["amount"])
        .with_running_total("so_far", col("loads"))
        .with_overall("all_loads", "sum", col("loads"))
        .with_overall("lower", "min", expr("if(2 * so_far >= all_loads, amount, null)"))
        .with_overall("upper", "min", expr("if(2 * so_far > all_loads, amount, null)"))
        .rows()
        .withColumn(
            "median_amount",
            expr(f"if(lower * upper <= {geometric_mean**2}, upper, lower)"),
        )
        .withColumn("is_outlier", deviation_factor >= OUTLIER_FACTOR)
    )
