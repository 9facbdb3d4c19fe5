"""Extend the keyword dictionaries with rules derived from manufacturer catalogs.

Catalogs provide a product's manufacturer and a comparable category, which retailer listings lack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
)

from shelfspark.operators.hot_groups import broadcast_if_small, join_by_unique_key
from shelfspark.operators.keywords import first_match, ruleset
from shelfspark.operators.ordered import number_rows
from shelfspark.operators.shape import union_all
from shelfspark.plans.brand_loop import RETAILER_KINDS
from shelfspark.plans.dictionaries import append_adopted_rules
from shelfspark.plans.pages import explode_page_items
from shelfspark.schemas import BRAND_RULES, CATEGORY_RULES
from shelfspark.sources.rule_files import load_saved_rules, save_rules
from shelfspark.storage import checkpoint

KEYWORD_LENGTHS = (2, 3, 4)

_DIGITS_OR_SPACE = r"(?U)[0-9０-９\s]+"


def classify_catalog_brands(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify each ``brand`` in any company's latest export and count its ``companies``.

    The ``outcome`` is ``known`` if a rule matches the brand, with that rule's ``manufacturer``.
    Otherwise it is ``ambiguous`` if several companies list the brand, or ``added`` if only one
    does, with that company as the manufacturer.
    """
    max_exported_at = F.max("exported_at").alias("exported_at")
    last_listed = checkpoint(entries.groupBy("company", "brand").agg(max_exported_at))
    latest_exports = last_listed.groupBy("company").agg(max_exported_at)
    brands = (
        join_by_unique_key(
            last_listed.filter("brand != ''"),
            latest_exports,
            latest_exports.columns,
            "left_semi",
        )
        .groupBy("brand")
        .agg(count("*").alias("companies"), F.min("company").alias("company"))
    )
    return first_match(
        brands, ["brand"], ruleset(rules, BRAND_RULES), "rule"
    ).selectExpr(
        "brand",
        "companies",
        "CASE WHEN rule IS NOT NULL THEN 'known' WHEN companies > 1 THEN 'ambiguous'"
        " ELSE 'added' END AS outcome",
        "if(outcome = 'added', company, rule.manufacturer) AS manufacturer",
    )


def extend_brand_rules(
    entries: DataFrame, rules: DataFrame, pages: DataFrame, rules_dir: str
) -> DataFrame:
    """Save ``rules`` and a rule for each added brand as the next version in ``rules_dir``.

    New rules are appended after existing ones, longest keyword first, so none shadows another.

    Returns:
        The result of ``classify_catalog_brands``. Added brands also have a ``rule_no`` and the
        number of ``cards`` on retailer ``pages``, with or without a link, that get a manufacturer
        from the new rule.
    """
    brands = checkpoint(classify_catalog_brands(entries, rules))
    new_brands = brands.filter("outcome = 'added'").withColumn(
        "shortness", -F.length("brand")
    )
    added = checkpoint(
        number_rows(new_brands, [], ["shortness", "brand"], "rule_no").drop("shortness")
    )
    proposed = added.selectExpr("*", "brand AS keyword", "brand AS value")
    version = save_rules(
        append_adopted_rules(
            rules, _assign_next_priorities(rules, BRAND_RULES, proposed)
        ),
        rules_dir,
    )

    extended_rules = ruleset(
        load_saved_rules(rules.sparkSession, rules_dir, version), BRAND_RULES
    )
    titles = union_all(
        explode_page_items(pages, kind).select("title") for kind in RETAILER_KINDS
    )
    match_counts = (
        first_match(titles, ["title"], extended_rules, "rule")
        .groupBy(col("rule.keyword").alias("brand"))
        .agg(count("*").alias("cards"))
    )
    with_counts = added.join(match_counts, "brand", "left").fillna(0, ["cards"])
    return union_all([with_counts, brands.filter("outcome != 'added'")])


def suggest_category_keywords(
    entries: DataFrame, rules: DataFrame, min_brands: int = 3, min_percent: int = 90
) -> DataFrame:
    """Suggest keywords to classify the catalog product names that no category rule matches.

    An *example* is a distinct combination of brand, name and a category used by the rules. It is
    *unmatched* (``is_open``) if no rule matches the name. A character n-gram qualifies if it occurs
    in unmatched examples of at least ``min_brands`` brands, which excludes brand-specific terms,
    and at least ``min_percent`` of all examples containing it share a category.

    N-grams are ranked by unmatched example count, then by length, both descending. Each unmatched
    example is assigned to the top-ranked n-gram it contains; n-grams assigned none are dropped.

    Returns:
        ``rule_no``, ``keyword`` and ``category``, with counts of the ``examples`` containing the
        keyword, those ``agreeing`` with the category, and those newly matched (``gained``).
    """
    examples = checkpoint(_build_examples(entries, ruleset(rules, CATEGORY_RULES)))
    ngrams = examples.withColumn("keyword", explode(_pieces(col("name"))))
    support = (
        ngrams.filter("is_open")
        .groupBy("keyword")
        .agg(count("*").alias("open"), count_distinct("brand").alias("brands"))
        .filter(col("brands") >= min_brands)
    )
    agreement = (
        ngrams.groupBy("keyword", "category")
        .agg(count("*").alias("agreeing"))
        .groupBy("keyword")
        .agg(
            expr("sum(agreeing) AS examples"),
            expr("max(struct(agreeing, category)) AS top"),
        )
        .select("keyword", "examples", "top.*")
        .filter(100 * col("agreeing") >= min_percent * col("examples"))
    )
    sort_key = struct(-col("open"), -F.length("keyword"), "keyword")
    candidates = support.join(agreement, "keyword").withColumn("merit", sort_key)
    ranked = checkpoint(number_rows(candidates, [], ["merit"], "priority"))

    candidate_rules = ranked.selectExpr(
        "*", "category AS value", "string(null) AS manufacturer"
    )
    match_counts = (
        first_match(examples.filter("is_open"), ["name"], candidate_rules, "rule")
        .groupBy(col("rule.keyword").alias("keyword"))
        .agg(count("*").alias("gained"))
    )
    numbered = number_rows(
        ranked.join(match_counts, "keyword"), [], ["priority"], "rule_no"
    )
    return numbered.select(
        "rule_no", "keyword", "category", "examples", "agreeing", "gained"
    )


def save_for_review(suggestions: DataFrame, rules: DataFrame, review_dir: str) -> int:
    """Save only the suggestions as a version in ``review_dir``, with priorities after ``rules``."""
    proposed = suggestions.selectExpr(
        "*", "category AS value", "string(null) AS manufacturer"
    )
    return save_rules(
        _assign_next_priorities(rules, CATEGORY_RULES, proposed), review_dir
    )


def _build_examples(entries: DataFrame, category_rules: DataFrame) -> DataFrame:
    tracked_categories = broadcast_if_small(
        category_rules.selectExpr("value AS category").distinct()
    )
    examples = (
        entries.filter("product != ''")
        .join(tracked_categories, "category", "left_semi")
        .selectExpr("coalesce(brand, '') AS brand", "product AS name", "category")
        .distinct()
    )
    matched = first_match(examples, ["name"], category_rules, "rule")
    return matched.selectExpr("* EXCEPT (rule)", "rule IS NULL AS is_open")


def _pieces(name: Column) -> Column:
    """Return distinct n-grams of ``KEYWORD_LENGTHS`` characters with no digits or whitespace."""

    def extract_ngrams(token: Column) -> Column:
        patterns = (lit(f"(?s)(?=(.{{{length}}})).") for length in KEYWORD_LENGTHS)
        return concat(*(regexp_extract_all(token, pattern) for pattern in patterns))

    return array_distinct(
        flatten(transform(split(name, _DIGITS_OR_SPACE), extract_ngrams))
    )


def _assign_next_priorities(
    rules: DataFrame, ruleset_name: str, proposed: DataFrame
) -> DataFrame:
    """Give ``proposed`` rules the next priorities in ``ruleset_name``, in ``rule_no`` order."""
    max_priority = ruleset(rules, ruleset_name).agg(F.max("priority")).first()[0] or 0
    return proposed.withColumns(
        {"ruleset": lit(ruleset_name), "priority": max_priority + col("rule_no")}
    )
