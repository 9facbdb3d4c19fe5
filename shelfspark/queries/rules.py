"""Queries that load, export, compare and save the keyword dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans import (
    brand_loop,
    catalog_rules,
    dictionaries,
    rule_audit,
    site_settings,
)
from shelfspark.plans.pages import store_pages
from shelfspark.queries.crawling import seed_requests
from shelfspark.queries.inputs import (
    read_cards,
    read_grid_cards,
    learn_rules_from_cards,
)
from shelfspark.sources import rule_files
from shelfspark.sources.tables import read_table
from shelfspark.storage import checkpoint, scratch_folder


def load_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ordered rules of every valid settings file. Writes ``rules`` and ``quarantine``."""
    folder = output_dir or scratch_folder(spark, "rules")
    return dictionaries.load_rules(_load_rule_files(spark, data_dir), folder)


def export_keywords(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the keywords of every valid settings file to CSV in file order and return them."""
    folder = output_dir or scratch_folder(spark, "keywords")
    return dictionaries.export_keywords(_load_rule_files(spark, data_dir), folder)


def rule_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules added, removed or relabelled in each saved version of a site's settings."""
    return dictionaries.detect_rule_file_changes(_load_rule_files(spark, data_dir))


ACTIVE_KEYWORDS_SQL = """
    SELECT row_number() OVER (ORDER BY list_position(
               ['product2category', 'product2subcategory', 'subcategory2category',
                'product2brand2manufacturer'], ruleset) NULLS FIRST, ruleset, priority) AS line_no,
           ruleset, keyword
    FROM keyword_rules
"""


def list_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keywords of all active rules in dictionary order."""
    return dictionaries.list_keywords(read_table(spark, data_dir, "keyword_rules"))


def save_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the active rules plus those learned from grid cards as a new version and return it.

    Rules are learned independently per site and adopted in site name order.
    """
    rules = read_table(spark, data_dir, "keyword_rules")
    learned_rules = learn_rules_from_cards(spark, data_dir).withColumnRenamed(
        "priority", "learned_no"
    )
    adopted_rules = dictionaries.select_adoptable_rules(
        rules, learned_rules, ["site", "learned_no"]
    )
    folder = output_dir or scratch_folder(spark, "rule-versions")
    version = rule_files.save_rules(
        dictionaries.append_adopted_rules(rules, adopted_rules), folder
    )
    return rule_files.load_saved_rules(spark, folder, version)


def adopt_learned_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the dictionary with the brand rules learned from grid crawls and count their usage.

    All crawls are reprocessed with the saved dictionary. Each count is the number of rows in a
    retailer job whose brand is assigned by that rule.
    """
    crawls, rules = (
        read_table(spark, data_dir, name) for name in ("crawls", "keyword_rules")
    )
    pages = store_pages(
        read_table(spark, data_dir, "responses"), brand_loop.RETAILER_KINDS
    )
    folder = output_dir or scratch_folder(spark, "rule-versions")
    return brand_loop.adopt_and_rerun(
        crawls, seed_requests(spark, data_dir), pages, rules, folder
    )


def update_settings_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each site's settings file with the brands learned from its grid crawls.

    Writes ``settings``, ``labels`` and ``invalid_files``, and returns the saved files' rules.
    A rerun with the same output folder starts from those files, including any edits to them.
    """
    folder = output_dir or scratch_folder(spark, "settings")
    settings_files = read_table(spark, data_dir, "rule_files")
    site_settings.run_from_settings(
        settings_files, read_grid_cards(spark, data_dir), folder
    )
    return site_settings.read_saved_rules(spark, folder)


def brand_rules_from_catalogs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add unknown catalog brands and their actual manufacturers to the dictionary and save it.

    Returns every brand in each company's latest export with its status (known, ambiguous or added)
    and, for added brands, the retailer cards that gain a manufacturer from the new rule.
    """
    return catalog_rules.extend_brand_rules(
        read_table(spark, data_dir, "catalog_entries"),
        read_table(spark, data_dir, "keyword_rules"),
        store_pages(
            read_table(spark, data_dir, "responses"), brand_loop.RETAILER_KINDS
        ),
        output_dir or scratch_folder(spark, "rule-versions"),
    )


SUGGESTED_KEYWORDS_SQL = r"""
    WITH in_force AS (
        FROM keyword_rules WHERE ruleset = 'product2category'
    ), examples AS (
        SELECT *, NOT EXISTS (FROM in_force WHERE contains(name, keyword)) AS is_open
        FROM (SELECT DISTINCT coalesce(brand, '') AS brand, product AS name, category
              FROM catalog_entries WHERE product <> '' AND category IN (SELECT value FROM in_force))
    ), pieces AS (
        SELECT DISTINCT examples.*, substr(name, start, size) AS keyword
        FROM examples, range(2, 5) AS sizes(size),
             unnest(range(1, length(name) - size + 2)) AS starts(start)
        WHERE NOT regexp_matches(keyword, '[0-9０-９\t-\r\x85\pZ]')
    ), counted AS (
        SELECT keyword, mode(category) AS category, count(*) AS examples,
               list_max(map_values(histogram(category)))::BIGINT AS agreeing,
               count(DISTINCT brand) FILTER (is_open) AS brands,
               row_number() OVER (
                   ORDER BY count(*) FILTER (is_open) DESC, length(keyword) DESC, keyword) AS place
        FROM pieces GROUP BY keyword
    ), choices AS (
        SELECT min(place) AS place FROM pieces JOIN counted USING (keyword)
        WHERE is_open AND brands >= 3 AND 10 * agreeing >= 9 * examples
        GROUP BY brand, name, pieces.category
    )
    SELECT row_number() OVER (ORDER BY place) AS rule_no,
           keyword, category, examples, agreeing, gained
    FROM counted JOIN (SELECT place, count(*) AS gained FROM choices GROUP BY place) USING (place)
"""


def suggest_category_keywords(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine new category keywords from the catalogs and save them as a rule table for review."""
    rules = read_table(spark, data_dir, "keyword_rules")
    entries = read_table(spark, data_dir, "catalog_entries")
    suggestions = checkpoint(catalog_rules.suggest_category_keywords(entries, rules))
    folder = output_dir or scratch_folder(spark, "suggestions")
    catalog_rules.save_for_review(suggestions, rules, f"{folder}/suggested_rules")
    return suggestions


RULE_COVERAGE_SQL = """
    WITH hits AS (
        SELECT ruleset, priority,
               priority = min(priority) OVER (PARTITION BY card_id, ruleset) AS wins
        FROM (SELECT DISTINCT card_id, title FROM product_cards)
        JOIN keyword_rules ON title <> '' AND contains(title, keyword)
    )
    SELECT ruleset, priority, keyword, value, count(wins) AS matched, count(*) FILTER (wins) AS won,
           (SELECT arg_min(earlier.keyword, earlier.priority) FROM keyword_rules AS earlier
            WHERE earlier.ruleset = own.ruleset AND earlier.priority < own.priority
              AND own.keyword <> '' AND contains(own.keyword, earlier.keyword)) AS hidden_by
    FROM keyword_rules AS own LEFT JOIN hits USING (ruleset, priority)
    GROUP BY own.ruleset, own.priority, own.keyword, own.value
"""


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's total and top-priority card matches, and flag shadowed rules."""
    rules = read_table(spark, data_dir, "keyword_rules")
    return rule_audit.compute_rule_coverage(
        read_cards(spark, data_dir, "title"), "title", rules
    )


STALE_LABELS_SQL = """
    WITH ruled AS (
        SELECT *,
               (SELECT arg_min(value, priority) FROM keyword_rules
                WHERE ruleset = 'product2category' AND contains(product_name, keyword)) AS label,
               (SELECT arg_min(rules, priority) FROM keyword_rules AS rules
                WHERE ruleset = 'product2brand2manufacturer'
                  AND contains(product_name, keyword)) AS maker
        FROM stored_products WHERE product_name <> ''
    )
    SELECT id, product_name,
           category AS old_category, brand AS old_brand, manufacturer AS old_manufacturer,
           coalesce(label, '') AS new_category,
           if(maker IS NULL, brand, maker.value) AS new_brand,
           if(maker IS NULL, manufacturer, maker.manufacturer) AS new_manufacturer
    FROM ruled
    WHERE old_category IS DISTINCT FROM new_category OR old_brand IS DISTINCT FROM new_brand
       OR old_manufacturer IS DISTINCT FROM new_manufacturer
"""


def relabel_stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored products whose labels would change under the active rules."""
    return rule_audit.relabel_stored_products(
        read_table(spark, data_dir, "stored_products"),
        read_table(spark, data_dir, "keyword_rules"),
    )


def _load_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        rule_files.parse_rule_files(read_table(spark, data_dir, "rule_files"))
    )
