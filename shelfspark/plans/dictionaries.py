"""Maintain the keyword dictionaries. ``files`` is always a result of ``parse_rule_files``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, expr, lit, struct

from shelfspark.operators.hot_groups import join_by_unique_key
from shelfspark.operators.keyed import dedup_first_seen
from shelfspark.operators.keywords import first_match, join_on_substring, ruleset
from shelfspark.operators.ordered import number_rows, ordered_groups
from shelfspark.operators.shape import union_all
from shelfspark.schemas import (
    BRAND_RULES,
    KEYWORD_HEADERS,
    KEYWORD_RULES_SCHEMA,
    RULESETS,
)
from shelfspark.sources.csv_export import write_csv
from shelfspark.storage import checkpoint


def extract_file_rules(files: DataFrame) -> DataFrame:
    """Return each file's rules as ``file_id`` and the rule table's columns.

    Brand entries without a brand/manufacturer pair are dropped, leaving gaps in ``priority``.
    """
    return files.selectExpr("file_id", "inline(entries)").filter("value IS NOT NULL")


def extract_file_keywords(files: DataFrame) -> DataFrame:
    """Return each file's keywords, numbered by ``line_no`` in file order across rule sets."""
    numbered = files.selectExpr(
        "file_id", "posexplode(entries.keyword) AS (index, keyword)"
    )
    return numbered.selectExpr("file_id", "index + 1 AS line_no", "keyword")


def invalid_files(files: DataFrame) -> DataFrame:
    """Return invalid files with a ``reason``. Content is omitted as it may contain credentials."""
    return files.filter("problem IS NOT NULL").selectExpr(
        "file_id", "site", "problem AS reason"
    )


def load_rules(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``rules`` and ``quarantine`` tables to ``output_dir`` and return ``rules``."""
    rules = extract_file_rules(files)
    rules.write.parquet(f"{output_dir}/rules")
    invalid_entries = (
        files.selectExpr("file_id", "site", "inline(entries)")
        .filter("value IS NULL")
        .selectExpr(
            "file_id", "site", "'no_brand_pair' AS reason", "ruleset", "keyword"
        )
    )
    union_all([invalid_files(files), invalid_entries]).write.parquet(
        f"{output_dir}/quarantine"
    )
    return files.sparkSession.read.schema(rules.schema).parquet(f"{output_dir}/rules")


def export_keywords(files: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``keywords`` and ``invalid_files`` CSV exports and return the keywords."""
    keywords = extract_file_keywords(files)
    sorted_keywords = keywords.orderBy("file_id", "line_no").select("keyword")
    write_csv(
        sorted_keywords, f"{output_dir}/keywords", KEYWORD_HEADERS, overwrite=True
    )
    write_csv(invalid_files(files), f"{output_dir}/invalid_files", overwrite=True)
    return keywords


def list_keywords(rules: DataFrame) -> DataFrame:
    """Return a rule table's keywords, with ``line_no`` ordered by rule set and then priority."""
    ranked = rules.withColumn("set_no", array_position(lit(RULESETS), col("ruleset")))
    numbered = number_rows(ranked, [], ["set_no", "ruleset", "priority"], "line_no")
    return numbered.select("line_no", "ruleset", "keyword")


def select_adoptable_rules(
    rules: DataFrame, learned: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Convert ``learned`` keywords to brand rules that can be appended to ``rules``.

    Crawls and sites learn keywords independently, so a keyword is dropped if it equals or contains
    one in ``rules`` or one that sorts earlier by ``order_by``. This uses joins and needs no
    sequential pass. The result also includes ``rule_no`` and the ``order_by`` columns.
    """
    brand_rules = ruleset(rules, BRAND_RULES)
    proposed = learned.select("keyword", struct(*order_by).alias("place"))
    deduplicated = dedup_first_seen(proposed, ["keyword"], ["place"])
    unmatched = first_match(deduplicated, ["keyword"], brand_rules, "rule").filter(
        "rule IS NULL"
    )
    candidates = checkpoint(unmatched.selectExpr("keyword AS brand", "place"))
    substring_matches = join_on_substring(
        candidates, array("brand"), candidates.toDF("keyword", "since")
    )
    adopted = candidates.join(
        substring_matches.filter("since < place"), "brand", "left_anti"
    )
    max_priority = brand_rules.agg(expr("coalesce(max(priority), 0)")).first()[0]
    return number_rows(adopted, [], ["place"], "rule_no").selectExpr(
        "rule_no",
        "place.*",
        f"'{BRAND_RULES}' AS ruleset",
        f"{max_priority} + rule_no AS priority",
        *(f"brand AS {name}" for name in ("keyword", "value", "manufacturer")),
    )


def select_adoptable_crawl_rules(
    rules: DataFrame, learned: DataFrame, crawls: DataFrame
) -> DataFrame:
    """Apply ``select_adoptable_rules`` to rules ``learned`` by crawls, in start time order."""
    with_start_time = join_by_unique_key(
        learned, crawls.select("crawl_id", "started_at"), ["crawl_id"]
    )
    order_by = ["started_at", "crawl_id", "learned_no"]
    return select_adoptable_rules(
        rules, with_start_time.withColumnRenamed("priority", "learned_no"), order_by
    )


def append_adopted_rules(rules: DataFrame, adopted: DataFrame) -> DataFrame:
    """Return the rule table with the ``adopted`` rules appended."""
    return rules.unionByName(adopted.select(*KEYWORD_RULES_SCHEMA.names))


def detect_rule_file_changes(files: DataFrame) -> DataFrame:
    """Return rules ``added``, ``removed`` or ``relabelled`` since the site's previous valid file.

    Reordering a rule does not count as a change, and a site's first file yields no changes.
    """
    rule_map_expr = """
        map_from_entries(transform(filter(entries, rule -> rule.value IS NOT NULL),
                                   rule -> struct(rule.ruleset || ':' || rule.keyword, rule)))
    """
    valid_files = files.filter("problem IS NULL")
    versions = valid_files.selectExpr("file_id", rule_map_expr).hint("merge")
    order_by = ["saved_at", "file_id"]
    version_pairs = (
        ordered_groups(valid_files.select("site", *order_by), ["site"], order_by)
        .with_previous("previous_id", col("file_id"))
        .rows()
    )
    # Diff the two versions within a single row, so unchanged rules are never exploded.
    diff_expr = """
        filter(
            map_values(map_zip_with(old_rules, new_rules, (key, old, new) -> struct(old, new))),
            pair -> NOT (pair.old.value <=> pair.new.value
                         AND pair.old.manufacturer <=> pair.new.manufacturer))
    """
    return (
        version_pairs.join(versions.toDF("file_id", "new_rules"), "file_id")
        .join(versions.toDF("previous_id", "old_rules"), "previous_id")
        .selectExpr("file_id", f"inline({diff_expr})")
        .selectExpr(
            "file_id",
            "coalesce(new.ruleset, old.ruleset) AS ruleset",
            "coalesce(new.keyword, old.keyword) AS keyword",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'"
            " ELSE 'relabelled' END AS change",
            "old.value AS old_value",
            "old.manufacturer AS old_manufacturer",
            "new.value AS new_value",
            "new.manufacturer AS new_manufacturer",
        )
    )
