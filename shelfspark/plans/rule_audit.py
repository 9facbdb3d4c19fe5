"""Audit keyword rules against the products to measure rule coverage and find stale labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from shelfspark.operators.keywords import (
    classify_by_keyword,
    first_match,
    join_on_substring,
    ruleset,
)
from shelfspark.schemas import BRAND_RULES, CATEGORY_RULES

_RULE_KEY = ["ruleset", "priority"]


def compute_rule_coverage(df: DataFrame, text_col: str, rules: DataFrame) -> DataFrame:
    """Count the rows whose ``text_col`` each rule matches (``matched``) and matches first (``won``).

    ``hidden_by`` is the first earlier keyword that is a substring of the rule's keyword, as 油 is
    of 醬油. A shadowed rule can never match first and should be moved ahead of the earlier rule.
    """
    keywords = rules.select(*_RULE_KEY, "keyword")
    text_counts = df.groupBy(col(text_col).alias("text")).count()
    # Each text has one row per matching rule, so the window partitions are small.
    is_first_match = "priority = min(priority) OVER (PARTITION BY text, ruleset)"
    match_counts = (
        join_on_substring(text_counts, array("text"), keywords)
        .distinct()
        .withColumn("wins", expr(is_first_match))
        .groupBy(*_RULE_KEY)
        .agg(expr("sum(count) AS matched"), expr("sum(if(wins, count, 0)) AS won"))
    )
    candidate_rules = rules.selectExpr(
        "ruleset", "priority AS own_priority", "keyword AS own_keyword"
    )
    shadowed_rules = (
        join_on_substring(candidate_rules, array("own_keyword"), keywords, ["ruleset"])
        .filter("priority < own_priority")
        .groupBy("ruleset", col("own_priority").alias("priority"))
        .agg(expr("min_by(keyword, priority) AS hidden_by"))
    )
    return (
        rules.select(*_RULE_KEY, "keyword", "value")
        .join(match_counts, _RULE_KEY, "left")
        .join(shadowed_rules, _RULE_KEY, "left")
        .fillna(0, ["matched", "won"])
    )


def relabel_stored_products(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the stored rows that ``rules`` would label differently, with old and new labels.

    A row keeps its brand if no rule matches its name, because the site may have supplied it.
    """
    label_cols = ["category", "brand", "manufacturer"]
    old_labels = products.filter("product_name != ''").selectExpr(
        "id", "product_name", *(f"{label} AS old_{label}" for label in label_cols)
    )
    classified = classify_by_keyword(
        old_labels, "product_name", ruleset(rules, CATEGORY_RULES), "new_category"
    )
    relabelled = first_match(
        classified, ["product_name"], ruleset(rules, BRAND_RULES), "rule"
    )
    return relabelled.selectExpr(
        "* EXCEPT (rule)",
        "if(rule IS NULL, old_brand, rule.value) AS new_brand",
        "if(rule IS NULL, old_manufacturer, rule.manufacturer) AS new_manufacturer",
    ).filter(
        " OR ".join(f"old_{label} IS DISTINCT FROM new_{label}" for label in label_cols)
    )
