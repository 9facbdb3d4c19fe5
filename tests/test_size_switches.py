"""Tests that size-dependent execution plans produce the same results."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from shelfspark.operators import hot_groups
from shelfspark.operators.bloom import MAX_WORDS, mark_members
from shelfspark.operators.keywords import first_match
from shelfspark.operators.ordered import ordered_groups
from shelfspark.sources.product_table import ParquetTable
from tests.compare import assert_rows_equal
from tests.test_sources import make_load_rows


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(0, "SortMergeJoin"), (999, "BroadcastHashJoin")]
)
def test_broadcasts_only_small_tables(spark, capsys, max_bytes, join):
    joined_df = spark.range(9).join(
        hot_groups.broadcast_if_small(spark.range(3), max_bytes), "id"
    )
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert_rows_equal(joined_df, zip(range(3)))


@pytest.mark.parametrize("listed", [1, 100])
def test_skewed_keys_are_split_without_aqe(spark, monkeypatch, listed):
    monkeypatch.setattr(hot_groups, "_MAX_HOT_GROUPS", listed)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(0, 800, 1, 8).selectExpr(
        "id", "if(id < 700, id % 2, id) AS key"
    )
    lookup_df = session.range(750).selectExpr("id AS key", "-id AS name")
    joined_df = hot_groups.join_by_unique_key(
        skewed_df, lookup_df, ["key"], max_rows=50
    )
    assert_rows_equal(
        joined_df["id", "name"], [(n, -(n % 2 if n < 700 else n)) for n in range(750)]
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 100
    )


@pytest.mark.parametrize(("words", "marked"), [(1, 5000), (MAX_WORDS, 1000)])
def test_saturated_bloom_filter_has_no_false_negatives(spark, words, marked):
    df = spark.range(5000).withColumn("hash", xxhash64("id"))
    candidates_df = mark_members(
        df, df.filter("id < 1000"), "hash", "maybe", words
    ).filter("maybe")
    assert_rows_equal(candidates_df.select("id"), zip(range(marked)))


def test_appends_and_incremental_reads_skip_older_batches(spark, tmp_path):
    table = ParquetTable(f"{tmp_path}/products")
    for count, name in enumerate("abc", 1):
        table.append(make_load_rows(spark, name), ["product_name"])
        assert table.last_id(spark) == count
        assert_rows_equal(
            table.read(spark, after_id=count - 1).select("product_name"), [name]
        )
        # Corrupt this batch so that any later read of it fails.
        for file in tmp_path.glob(f"products/batch={count}/*/*.parquet"):
            file.write_bytes(b"not Parquet")


def test_slice_count_is_bounded_by_group_size(spark):
    groups = ordered_groups(spark.range(1500), [], ["id"], max_rows=1000)
    assert 1 < groups._sliced.select("_slice").distinct().count() <= 8
    numbered_df = groups.with_running_total("number", lit(1)).rows()
    assert_rows_equal(numbered_df, [(n, n + 1) for n in range(1500)])


@pytest.mark.parametrize(("max_rules", "most_fetched"), [(4000, 2001), (5000, 5000)])
def test_rules_are_fully_collected_only_when_broadcast(
    spark, monkeypatch, max_rules, most_fetched
):
    rules_df = spark.range(5000).selectExpr(
        "id AS priority",
        "'<' || id || '>' AS keyword",
        "string(id) AS value",
        "'' AS manufacturer",
    )
    row_counts = []
    original_collect = type(rules_df).collect

    def spy_collect(df):
        rows = original_collect(df)
        row_counts.append(len(rows))
        return rows

    monkeypatch.setattr(type(rules_df), "collect", spy_collect)
    names_df = spark.range(1).selectExpr("'tea <4999>' AS name")
    matched_df = first_match(
        names_df, ["name"], rules_df, "rule", max_broadcast_rules=max_rules
    )
    assert_rows_equal(matched_df.select("rule.value"), [("4999",)])
    assert max(row_counts) == most_fetched
