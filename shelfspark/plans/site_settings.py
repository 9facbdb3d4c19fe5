"""Process grid crawls using a user-editable JSON settings file per site.

The output folder contains::

    settings/version=N   one file per site; edit the latest version, which the next run reads
    labels               for each run, the category, brand and manufacturer of every listed card
    invalid_files        CSV: the files that failed validation in the last run

Settings files are never overwritten: each run saves a new version. Connection settings are stored
only in those files, never in any other output or intermediate table.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    struct,
    transform,
    when,
)

from shelfspark.operators.hot_groups import join_by_unique_key
from shelfspark.operators.keyed import keep_latest
from shelfspark.operators.keywords import first_match_in_scope, ruleset
from shelfspark.operators.learning import resolve_and_learn_brands
from shelfspark.operators.shape import keep_classified, normalize_missing, union_all
from shelfspark.plans.dictionaries import invalid_files
from shelfspark.plans.layouts import GRID_PAGE, NO_BRAND_TEXT
from shelfspark.plans.listings import LISTING_ORDER, join_page_cards
from shelfspark.plans.paging import follow_pages
from shelfspark.schemas import BRAND_RULES, CATEGORY_RULES, KEYWORD_RULES_SCHEMA
from shelfspark.session import SMALL_BATCH_CONF, SMALL_FILE_CONF, use_default_settings
from shelfspark.sources import rule_files
from shelfspark.sources.commits import CommitLog
from shelfspark.sources.csv_export import write_csv
from shelfspark.storage import checkpoint

_SITE_ORDER = ["started_at", *LISTING_ORDER]
_LABELS = ["category", "brand", "manufacturer"]


def get_grid_cards(crawls: DataFrame, seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the cards from all grid crawls, with the columns ``run_from_settings`` requires."""
    cards = join_page_cards(
        follow_pages(seeds, pages).filter("outcome = 'read'"), pages, GRID_PAGE
    )
    cards = checkpoint(cards.select(*LISTING_ORDER, "site", "title", "site_brand"))
    return join_by_unique_key(
        cards, crawls.select("crawl_id", "started_at"), ["crawl_id"]
    )


def run_from_settings(files: DataFrame, cards: DataFrame, output_dir: str) -> None:
    """Label each site's ``cards`` with its own rules and save its file with the learned brands.

    Each site uses its saved file, including any edits, or falls back to its latest valid file in
    ``files``. Its crawls are processed in start-time order and inherit the rules learned by earlier
    ones. A site whose saved file is no longer valid is reported and skipped, and the file is copied
    byte for byte to the new version so it can be fixed there.
    """
    spark = files.sparkSession
    saved_files = rule_files.read_saved_settings(spark, f"{output_dir}/settings")
    all_files = union_all([files, saved_files]).withColumn(
        "is_saved", isnotnull("bytes")
    )
    parsed_files = _parse_and_checkpoint(all_files)
    write_csv(
        invalid_files(parsed_files), f"{output_dir}/invalid_files", overwrite=True
    )
    candidates = parsed_files.filter("is_saved OR problem IS NULL")
    current_files = checkpoint(
        keep_latest(candidates, ["site"], ["is_saved", "saved_at", "file_id"])
    )

    labels = _label(cards, _rules_by_site(current_files))
    run = _open_run_log(spark, output_dir).commit(
        lambda new_run: labels.write.parquet(new_run.path())
    )
    rule_sql = f"""struct(struct({', '.join(_SITE_ORDER)}) AS place, '{BRAND_RULES}' AS ruleset,
                      brand AS keyword, brand AS value, manufacturer)"""
    rule_sources = (
        spark.read.schema(labels.schema).parquet(run.path()).filter("teaches_rule")
    )
    sorted_rules = expr(f"sort_array(collect_list({rule_sql}))")
    added_rules = transform(sorted_rules, lambda rule: rule.dropFields("place"))
    learned_rules = rule_sources.groupBy("site").agg(added_rules.alias("added"))

    selected_files = current_files.selectExpr(
        "struct(site, file_id) AS file", "problem"
    )
    contents = all_files.withColumn("file", struct("site", "file_id")).join(
        selected_files, "file"
    )
    updated_content = rule_files.append_rules(_null_if_invalid("content"), col("added"))
    _save_settings(
        contents.join(learned_rules, "site", "left"), updated_content, output_dir
    )


def merge_edits(before: DataFrame, after: DataFrame, output_dir: str) -> None:
    """Apply the changes between ``before`` and ``after`` to each site's saved file.

    This three-way merge imports external edits without losing the rules learned in the meantime.
    Both DataFrames have one ``content`` per ``site``. A site's file is left unchanged unless all
    three versions exist and are valid.
    """
    saved_files = rule_files.read_saved_settings(
        before.sparkSession, f"{output_dir}/settings"
    )
    versions = before.selectExpr("site", "content AS before").join(
        after.selectExpr("site", "content AS after"), "site"
    )
    merged_content = rule_files.apply_rule_changes(
        col("content"), col("before"), col("after")
    )
    _save_settings(
        saved_files.join(versions, "site", "left"), merged_content, output_dir
    )


def read_saved_rules(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the saved rules for each ``site``.

    For rules learned in the last run, ``learned_in`` is the id of the source crawl.
    """
    saved_files = rule_files.read_saved_settings(spark, f"{output_dir}/settings")
    rule_sources = (
        _read_last_two_runs(spark, output_dir)[0]
        .filter("teaches_rule")
        .selectExpr(
            "site",
            f"'{BRAND_RULES}' AS ruleset",
            "brand AS keyword",
            "crawl_id AS learned_in",
        )
    )
    rules = _rules_by_site(_parse_and_checkpoint(saved_files))
    with_lineage = rules.join(rule_sources, ["site", "ruleset", "keyword"], "left")
    return with_lineage.select("site", *KEYWORD_RULES_SCHEMA.names, "learned_in")


def compare_last_runs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return every card listed in either of the last two runs, with the labels from both.

    The previous run's labels are prefixed ``old_``. All three are null if a run dropped the card.
    """
    latest, previous = (
        run.select(*LISTING_ORDER, *_LABELS)
        for run in _read_last_two_runs(spark, output_dir)
    )
    renamed = previous.withColumnsRenamed({name: f"old_{name}" for name in _LABELS})
    return renamed.join(latest, LISTING_ORDER, "full")


def _label(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Label cards by their site's rules; keep those with a category and a known or learned brand."""
    category_rules = ruleset(rules, CATEGORY_RULES)
    brand_rules = ruleset(rules, BRAND_RULES)
    matched = first_match_in_scope(
        cards, ["title"], category_rules, "category", ["site"]
    )
    classified = keep_classified(
        matched.withColumn("category", expr("nvl(category.value, '')"))
    )
    normalized = normalize_missing(classified, {"site_brand": NO_BRAND_TEXT})
    with_brands = resolve_and_learn_brands(
        normalized,
        "title",
        "site_brand",
        brand_rules,
        ["site"],
        _SITE_ORDER,
        rules_per_scope=True,
    )
    labelled = keep_classified(with_brands, require_brand=True)
    return labelled.select("site", *_SITE_ORDER, "title", *_LABELS, "teaches_rule")


def _parse_and_checkpoint(files: DataFrame) -> DataFrame:
    """Parse and checkpoint the rules, dropping ``bytes`` because it holds connection settings."""
    with use_default_settings(files.sparkSession, SMALL_BATCH_CONF | SMALL_FILE_CONF):
        return checkpoint(rule_files.parse_rule_files(files.drop("bytes")))


def _rules_by_site(parsed_files: DataFrame) -> DataFrame:
    return parsed_files.selectExpr("site", "inline(entries)").filter(
        "value IS NOT NULL"
    )


def _null_if_invalid(column: str) -> Column:
    return when(isnull("problem"), col(column))


def _save_settings(files: DataFrame, content: Column, output_dir: str) -> None:
    """Save each site's new ``content``, falling back to its original ``bytes`` when null."""
    contents = files.select("site", coalesce(content, "bytes").alias("content"))
    with use_default_settings(files.sparkSession, SMALL_BATCH_CONF | SMALL_FILE_CONF):
        rule_files.write_settings_files(contents, f"{output_dir}/settings")


def _open_run_log(spark: SparkSession, output_dir: str) -> CommitLog:
    return CommitLog(spark, f"{output_dir}/labels", "run")


def _read_last_two_runs(
    spark: SparkSession, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the labels from the latest run and the previous run (empty if there is none)."""
    folders = [
        run.path() for run in islice(_open_run_log(spark, output_dir).history(), 2)
    ]
    if not folders:
        raise FileNotFoundError(f"nothing has been run into {output_dir}")
    latest = spark.read.parquet(folders[0])
    return latest, spark.read.schema(latest.schema).parquet(*folders[1:])
