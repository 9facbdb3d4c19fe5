"""Bringing the brands that grid crawls learn back into the dictionaries that later runs use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from shelfspark.operators.shape import union_all
from shelfspark.plans import dictionaries, listings
from shelfspark.plans.layouts import GRID_PAGE, MARKET_PAGE, PROMO_PAGE
from shelfspark.plans.paging import follow_pages
from shelfspark.sources import rule_files
from shelfspark.storage import checkpoint

RETAILER_KINDS = [GRID_PAGE, PROMO_PAGE, MARKET_PAGE]


def adopt_and_rerun(
    crawls: DataFrame, seeds: DataFrame, pages: DataFrame, rules: DataFrame, folder: str
) -> DataFrame:
    """Save ``rules`` and what the grid crawls learn in ``folder``, and rerun all retailers with it.

    Returns:
        Each adopted rule's ``rule_no``, ``keyword`` and the ``crawl_id`` that taught it, with the
        ``grid_rows``, ``promo_rows`` and ``marketplace_rows`` that it brands in the second run.
    """
    chains = checkpoint(follow_pages(seeds, pages))
    first_run = listings.listings_from_grid(chains, pages, rules)
    learned = checkpoint(listings.rules_learned_by_crawls(first_run, rules))
    adopted = checkpoint(dictionaries.rules_to_adopt(rules, learned, crawls))
    version = rule_files.save_rules(dictionaries.with_adopted(rules, adopted), folder)

    # An older rule may give the same brand. The manufacturer decides nothing, so it can carry the
    # keyword of the rule that matched.
    saved = rule_files.load_saved_rules(rules.sparkSession, folder, version)
    traced = saved.withColumn("manufacturer", col("keyword"))
    jobs = {
        "grid_rows": listings.listings_from_grid(chains, pages, traced),
        "promo_rows": listings.rows_to_load(
            listings.listings_from_promos(seeds, pages, traced)
        ),
        "marketplace_rows": listings.listings_from_marketplace(chains, pages, traced),
    }
    branded = (
        jobs[job].selectExpr("manufacturer AS keyword", f"1 AS {job}") for job in jobs
    )
    uses = (
        union_all(branded)
        .groupBy("keyword")
        .agg(*(count(job).alias(job) for job in jobs))
    )
    counted = adopted.join(uses, "keyword", "left").fillna(0, list(jobs))
    return counted.select("rule_no", "keyword", "crawl_id", *jobs)
