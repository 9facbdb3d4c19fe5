"""Tests that Python worker memory stays bounded regardless of partition size."""

import json
import os
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, size

from shelfspark.operators.keywords import (
    MAX_INLINE_RULES,
    classify_two_level,
    first_match,
    ruleset,
)
from shelfspark.queries import jobs
from shelfspark.sources import rule_files
from shelfspark.sources.tables import read_table
from tests.sites import (
    TablesBuilder,
    grid_card,
    grid_page,
    market_card,
    market_page,
    promo_card,
)

MB = 2**20
FILLER = "<p>Some words between the cards.</p>" * 5000
SETTINGS = json.dumps({"product2category": {f"tea {i}": "drinks" for i in range(100)}})


@pytest.fixture
def peaks(monkeypatch, tmp_path):
    """Return a helper that reports peak input and allocated bytes across Arrow UDF calls."""
    log_path = tmp_path / "calls"
    original_arrow_udf = arrow_udf

    def instrument_udf(func, return_type=None):
        if return_type is None:
            return lambda decorated_func: instrument_udf(decorated_func, func)

        def wrapper(*columns: pa.Array) -> pa.Array:
            func(*(column[:1] for column in columns))
            tracemalloc.start()
            result = func(*columns)
            _, allocated_bytes = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            with log_path.open("a") as file:
                file.write(
                    f"{sum(column.nbytes for column in columns)} {allocated_bytes}\n"
                )
            return result

        return original_arrow_udf(wrapper, return_type)

    def get_peak_bytes():
        calls = [map(int, line.split()) for line in log_path.read_text().splitlines()]
        return tuple(map(max, zip(*calls)))

    monkeypatch.setattr(F, "arrow_udf", instrument_udf)
    return get_peak_bytes


def test_rule_file_parsing_uses_bounded_memory(spark, peaks):
    files_df = spark.range(0, 1500, 1, 1).withColumn("content", lit(SETTINGS))
    parsed_df = rule_files.parse_rule_files(files_df)
    assert parsed_df.agg(F.sum(size("entries"))).first()[0] == 150_000
    _, allocated_bytes = peaks()
    assert allocated_bytes < 8 * MB


def write_large_promo_pages(data_dir):
    tables = TablesBuilder()
    tables.rules("product2category", ("茶", "飲品"))
    for _ in range(80):
        crawl = tables.crawl("promos")
        crawl.category("deals")
        crawl.land("promo_page", "/deals", FILLER + promo_card("綠茶"))
    return tables.write(data_dir)


def test_promo_page_parsing_uses_bounded_memory(spark, tmp_path, peaks):
    assert (
        jobs.listings_from_promos(
            spark, write_large_promo_pages(tmp_path / "in")
        ).count()
        == 80
    )
    input_bytes, allocated_bytes = peaks()
    assert input_bytes < 5 * MB and allocated_bytes < 16 * MB


def test_export_parses_pages_with_bounded_memory(spark, tmp_path, peaks):
    tables = TablesBuilder()
    tables.rules("product2category", ("茶", "飲品"))
    crawl = tables.crawl("grid")
    for i in range(80):
        crawl.category(f"tea{i}")
        crawl.land(
            "grid_page", f"/zh/tea{i}", FILLER + grid_page(grid_card("綠茶", "Acme"))
        )
    assert jobs.export_per_source(spark, tables.write(tmp_path / "in")).count() == 80
    input_bytes, allocated_bytes = peaks()
    assert input_bytes < 5 * MB and allocated_bytes < 16 * MB


def test_load_parses_pages_with_bounded_memory(spark, tmp_path, peaks):
    assert (
        jobs.load_promo_listings(
            spark, write_large_promo_pages(tmp_path / "in")
        ).count()
        == 80
    )
    input_bytes, allocated_bytes = peaks()
    assert input_bytes < 5 * MB and allocated_bytes < 16 * MB
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_apply_rule_changes_uses_bounded_memory(spark, peaks):
    padded_json = lit(
        json.dumps({"product2category": {"tea": "drinks"}}) + " " * 20_000
    )
    merged_df = spark.range(0, 200, 1, 1).select(
        rule_files.apply_rule_changes(padded_json, padded_json, padded_json)
    )
    assert all(b'"tea": "drinks"' in content for (content,) in merged_df.collect())
    _, allocated_bytes = peaks()
    assert allocated_bytes < 2 * MB


@pytest.fixture
def workers_per_task(monkeypatch, tmp_path):
    """Return a helper that reports the most Python workers any task used for Arrow UDFs."""
    log_path = tmp_path / "workers"
    original_arrow_udf = arrow_udf

    def instrument_udf(func, return_type=None):
        if return_type is None:
            return lambda decorated_func: instrument_udf(decorated_func, func)

        def wrapper(*columns: pa.Array) -> pa.Array:
            with log_path.open("a") as file:
                file.write(f"{TaskContext.get().taskAttemptId()} {os.getpid()}\n")
            return func(*columns)

        return original_arrow_udf(wrapper, return_type)

    def get_max_workers():
        worker_counts = Counter(
            line.split()[0] for line in set(log_path.read_text().splitlines())
        )
        return max(worker_counts.values())

    monkeypatch.setattr(F, "arrow_udf", instrument_udf)
    return get_max_workers


def make_tables_with_large_rulesets():
    tables = TablesBuilder()
    filler_rules = [(f"unused {i}", "other") for i in range(MAX_INLINE_RULES)]
    tables.rules("product2category", ("茶", "飲品"), *filler_rules)
    tables.rules("product2brand2manufacturer", ("綠", "Green", "Acme"), *filler_rules)
    return tables


def write_promos_with_large_rulesets(data_dir):
    tables = make_tables_with_large_rulesets()
    crawl = tables.crawl("promos")
    crawl.category("deals")
    crawl.land(
        "promo_page", "/deals", "".join(map(promo_card, ["綠茶", "紅茶", "綠豆"]))
    )
    return tables.write(data_dir)


def test_promo_labelling_uses_one_worker_per_task(spark, tmp_path, workers_per_task):
    listings_df = jobs.listings_from_promos(
        spark, write_promos_with_large_rulesets(tmp_path / "in")
    )
    labels = listings_df.select(
        "item_no", "category", "brand", "manufacturer"
    ).collect()
    assert sorted(labels) == [
        (1, "飲品", "Green", "Acme"),
        (2, "飲品", "", ""),
        (3, "", None, None),
    ]
    assert workers_per_task() == 1


def test_export_labelling_uses_one_worker_per_task(spark, tmp_path, workers_per_task):
    tables = make_tables_with_large_rulesets()
    grid_crawl = tables.crawl("grid")
    market_crawl = tables.crawl("marketplace")
    grid_crawl.category("tea")
    # The first card has no category, so its brand must not propagate to the last card.
    cards = grid_card("紅豆", "紅"), grid_card("綠茶", "null"), grid_card("紅茶", "Red")
    grid_crawl.land("grid_page", "/zh/tea", grid_page(*cards))
    market_crawl.category("tea")
    market_crawl.land(
        "market_page", "/category/tea", market_page(market_card("u", "綠豆"))
    )
    exported_df = jobs.export_per_source(spark, tables.write(tmp_path / "in"))
    assert sorted(
        exported_df.select("layout", "line_no", "category", "brand").collect()
    ) == [
        ("grid", 1, "飲品", "Green"),
        ("grid", 2, "飲品", "Red"),
        ("marketplace", 1, None, "Green"),
    ]
    assert workers_per_task() == 1


def test_two_level_classification_uses_one_worker_per_task(
    spark, tmp_path, workers_per_task
):
    rules_df = read_table(
        spark, make_tables_with_large_rulesets().write(tmp_path / "in"), "keyword_rules"
    )
    brand_rules_df = ruleset(rules_df, "product2brand2manufacturer")
    category_rules_df = ruleset(rules_df, "product2category")
    names_df = spark.createDataFrame([("綠茶",), ("綠豆",), (None,)], "name STRING")
    classified_df = classify_two_level(
        names_df, "name", brand_rules_df, category_rules_df
    ).filter("category != ''")
    assert classified_df.collect() == [("綠茶", "Green", "飲品")]
    assert workers_per_task() == 1


def test_load_labelling_uses_one_worker_per_task(spark, tmp_path, workers_per_task):
    loaded_df = jobs.load_promo_listings(
        spark, write_promos_with_large_rulesets(tmp_path / "in")
    )
    assert sorted(loaded_df.select("id", "product_name").collect()) == [
        (1, "綠茶"),
        (2, "紅茶"),
    ]
    assert workers_per_task() == 1


def test_keyword_matching_on_long_texts_uses_bounded_memory(spark, peaks):
    rules_df = spark.sql(
        "VALUES (1, '豆綠', 'across', ''), (2, '紅', 'red', ''), (3, '茶', 'tea', '')"
    ).toDF("priority", "keyword", "value", "manufacturer")
    texts_df = spark.range(0, 1500, 1, 1).selectExpr(
        "id",
        "if(id % 3 = 0, null, '綠' || repeat('茶', 600 + id % 7) || '豆') AS name",
        "if(id % 5 = 0, repeat('紅', 900), '') AS hint",
    )
    matched_df = first_match(
        texts_df, ["name", "hint"], rules_df, "rule", max_inline_rules=0
    )
    assert dict(matched_df.select("id", "rule.value").collect()) == {
        row_id: "red" if row_id % 5 == 0 else "tea" if row_id % 3 else None
        for row_id in range(1500)
    }
    _, allocated_bytes = peaks()
    assert allocated_bytes < 8 * MB


def test_load_labels_long_titles_with_bounded_memory(spark, tmp_path, peaks):
    tables = make_tables_with_large_rulesets()
    title = "綠茶" + "大容量家庭號" * 170
    crawl = tables.crawl("promos")
    # Categories that share a page are labelled in one task.
    for _ in range(100):
        crawl.category("deals")
    crawl.land("promo_page", "/deals", promo_card(title) * 30)
    loaded_df = jobs.load_promo_listings(spark, tables.write(tmp_path / "in"))
    counts_df = loaded_df.groupBy("product_name", "category", "brand").count()
    assert counts_df.collect() == [(title, "飲品", "Green", 3000)]
    input_bytes, allocated_bytes = peaks()
    assert input_bytes < 5 * MB and allocated_bytes < 8 * MB
