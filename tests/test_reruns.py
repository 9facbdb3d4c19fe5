"""Tests for reruns: reprocessing refetched crawls, overwriting exports and reusing learned rules."""

import json

import pytest

from shelfspark import cli, storage
from shelfspark.plans import batches, exports
from shelfspark.plans.run_all import INPUT_TABLES, Run
from shelfspark.queries import rules
from shelfspark.sources import rule_files
from shelfspark.sources.tables import read_table
from tests.compare import assert_rows_equal, collect_rows
from tests.sites import TablesBuilder, at, grid_card, grid_page, promo_card
from tests.test_job_outputs import read_csv_rows
from tests.test_streaming import spoil

LISTING_HEADER = "CATEGORY,MANUFACTURER,BRAND,PRODUCT_NAME,SPEC,PRICE,PROMO,REQUEST_URL"


@pytest.fixture
def tables():
    builder = TablesBuilder()
    builder.rules("product2category", ("茶", "飲品"))
    return builder


def add_grid_crawl(tables, site, *cards, started=0):
    crawl = tables.crawl("grid", site, started)
    crawl.category("tea")
    crawl.land("grid_page", "/zh/tea", grid_page(*(grid_card(*card) for card in cards)))
    return crawl


def test_interrupted_redo_replaces_each_refetched_crawl_once(
    spark, tables, tmp_path, monkeypatch
):
    refetched = add_grid_crawl(tables, "A", ("舊茶", "Old"), ("舊茶", "Old"))
    unchanged = add_grid_crawl(tables, "B", ("紅茶", "Bolt"))
    promo_crawl = tables.crawl("promos")
    promo_crawl.category("deals")
    promo_crawl.land("promo_page", "/deals", promo_card("舊茶"))
    output_dir = tmp_path / "out"
    Run(spark, tables.write(tmp_path / "before"), str(output_dir)).process_new_crawls()

    refetched.land(
        "grid_page", "/zh/tea", grid_page(grid_card("新茶", "New")), minute=5
    )
    promo_crawl.land("promo_page", "/deals", promo_card("新茶") * 2, minute=5)
    run = Run(spark, tables.write(tmp_path / "after"), str(output_dir))

    def crash_between_renames(session, source, target, rename=storage._rename):
        if target.endswith(f"run_log/batch=1/crawls_from={refetched.id}"):
            raise RuntimeError("stopped")
        rename(session, source, target)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(storage, "_rename", crash_between_renames)
        run.redo_refetched_crawls()
    monkeypatch.delattr(batches, "read_pages")
    expected_redone = [
        (refetched.id, "csv", 1, True, 2, 1),
        (promo_crawl.id, "table", 1, True, 1, 2),
    ]
    assert_rows_equal(
        run.redo_refetched_crawls(),
        [*expected_redone, (unchanged.id, "csv", 0, False, 1, 1)],
    )
    assert run.redo_refetched_crawls().filter("redone").isEmpty()

    listings_df = spark.read.csv(f"{output_dir}/listings", header=True)
    assert_rows_equal(
        listings_df["site", "batch", "product_name"],
        [("A", 2, "新茶"), ("B", 1, "紅茶")],
    )
    products_df = spark.read.parquet(f"{output_dir}/products")
    assert_rows_equal(products_df["id", "product_name"], [(2, "新茶"), (3, "新茶")])
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/learned_rules").select("keyword"),
        zip(["New", "Bolt"]),
    )


def test_redo_rewrites_only_affected_range_and_preserves_other_rows(
    spark, tables, tmp_path
):
    cards = [(' "茶",\n\\', "Acme", "", None), ("茶", "Acme", None, "")]
    refetched, *_ = [
        add_grid_crawl(tables, site, *cards) for site in ("007", "007", "007", "B")
    ]
    output_dir = tmp_path / "out"
    full_run_dir = tmp_path / "whole"
    Run(
        spark, tables.write(tmp_path / "before"), str(output_dir), crawls_per_range=2
    ).process_new_crawls()
    inodes_before = {
        file: file.stat().st_ino
        for file in output_dir.glob("*/batch=1/crawls_from=*/**/part-*")
    }

    refetched.land(
        "grid_page", "/zh/tea", grid_page(grid_card("新茶", "New")), minute=5
    )
    Run(
        spark, tables.write(tmp_path / "after"), str(output_dir)
    ).redo_refetched_crawls()
    Run(spark, f"{tmp_path}/after", str(full_run_dir)).process_new_crawls()

    unchanged = {
        file
        for file in inodes_before
        if file.exists() and file.stat().st_ino == inodes_before[file]
    }
    assert unchanged and unchanged == {
        f for f in inodes_before if f"crawls_from={refetched.id}" not in f.parts
    }

    def read_lines(directory):
        files = directory.glob("listings/batch=*/crawls_from=*/site=*/*.csv")
        return sorted(
            (f.parent.name, line)
            for f in files
            for line in f.read_bytes().splitlines()[1:]
        )

    assert read_lines(output_dir) == read_lines(full_run_dir) and any(
        b',"",' in line for _, line in read_lines(output_dir)
    )


def test_adopted_rules_stay_fixed_across_batches_of_a_run(spark, tables, tmp_path):
    def run(input_name):
        pipeline = Run(
            spark, tables.write(tmp_path / input_name), f"{tmp_path}/out", adopt=True
        )
        return pipeline.process_new_crawls(crawls_per_batch=1)[
            "crawl_id", "rows_written"
        ]

    rule_source_crawl = add_grid_crawl(tables, "A", ("Acme 茶", None), ("綠茶", "Acme"))
    same_run_crawl = add_grid_crawl(tables, "B", ("Acme 茶", None))
    run("first")
    next_run_crawl = add_grid_crawl(tables, "B", ("Acme 茶", None))
    assert_rows_equal(
        run("next"),
        [(rule_source_crawl.id, 1), (same_run_crawl.id, 0), (next_run_crawl.id, 1)],
    )


def test_export_overwrites_only_its_own_source(spark, tables, tmp_path):
    titles = [f' "茶",\n{number}' for number in range(25)]
    add_grid_crawl(tables, "Large", *((title, "Acme") for title in titles))
    add_grid_crawl(tables, "007/x", ("舊茶", "Acme"))
    empty_crawl = add_grid_crawl(tables, "007/x", started=9)
    data_dir = tables.write(tmp_path / "in")
    export_dir = tmp_path / "exports"
    crawls_df, *other_dfs = (read_table(spark, data_dir, name) for name in INPUT_TABLES)
    for predicate in (f"crawl_id != {empty_crawl.id}", "site != 'Large'"):
        exports.export_newest_crawls(
            crawls_df.filter(predicate), *other_dfs, str(export_dir), rows_per_file=2
        )

    records_df = exports.read_exports(spark, str(export_dir))["site", "line_no", "name"]
    assert_rows_equal(records_df, [("Large", *line) for line in enumerate(titles, 1)])
    empty_partition, large_partition = sorted(export_dir.glob("layout=grid/site=*"))
    assert [row[3] for row in read_csv_rows(large_partition, LISTING_HEADER)] == titles
    assert len({file.name[:10] for file in large_partition.glob("*.csv")}) > 4
    assert (
        list(empty_partition.glob("*.csv"))
        and read_csv_rows(empty_partition, LISTING_HEADER) == []
    )


def test_run_exports_incrementally_from_stored_pages(spark, tables, tmp_path):
    refetched = add_grid_crawl(
        tables, "A", ("紅茶", "Acme"), ("奶茶", "Acme"), started=5
    )
    add_grid_crawl(tables, "B", ("綠茶", "Bolt"), started=5)
    catalog_crawl = tables.crawl("collections", "Maker")
    catalog_crawl.category("tea")
    url = "/collections/tea/search_products.json?page=1&per=1000"
    catalog_crawl.land("collection", url, {"products": [{"title": "茶包"}]})
    run = Run(spark, tables.write(tmp_path / "before"), f"{tmp_path}/out")
    run.process_new_crawls()

    def list_export_files(site_pattern):
        return set(tmp_path.glob(f"out/exports/layout=*/site={site_pattern}/*.csv"))

    def read_records():
        return exports.read_exports(spark, export_dir)["site", "line_no", "name"]

    responses_df = read_table(spark, tables.write(tmp_path / "copy"), "responses")
    with spoil([tmp_path / "copy/responses.parquet"]):
        export_dir = Run(
            spark, run.input_dir, run.output_dir, responses=responses_df
        ).export_sources()
    unchanged_rows = [("B", 1, "綠茶"), ("Maker", 1, "茶包")]
    files_before = list_export_files("[BM]*")
    assert_rows_equal(
        read_records(), [("A", 1, "紅茶"), ("A", 2, "奶茶"), *unchanged_rows]
    )

    refetched.land(
        "grid_page", "/zh/tea", grid_page(grid_card("新茶", "New")), minute=5
    )
    updated_input_dir = tables.write(tmp_path / "after")
    cli.main(
        ["redo", "--input", updated_input_dir, "--output", run.output_dir, "--export"],
        spark,
    )
    assert_rows_equal(read_records(), [("A", 1, "新茶"), *unchanged_rows])
    assert list_export_files("[BM]*") == files_before

    current_files = list_export_files("*")
    Run(spark, updated_input_dir, run.output_dir).export_sources()
    assert list_export_files("*") == current_files


def test_learned_brands_are_written_back_to_settings_file(spark, tables, tmp_path):
    brands = {"Bolt": {}, "X": {"x": "1", "y": "2"}}
    # Dummy password, used only in this test.
    settings = {"db": {"password": "made-up"}, "product2brand2manufacturer": brands}
    settings["product2category"] = {"茶": "飲品"}
    tables.add(
        "rule_files",
        file_id=1,
        site="_A.店",
        saved_at=at(0),
        content=json.dumps(settings),
    )
    tables.add("rule_files", file_id=2, site="_A.店", saved_at=at(1), content="{")
    later_crawl = add_grid_crawl(
        tables, "_A.店", ("茶", "山川 Plus"), ("茶", "Bolt"), started=9
    )
    earlier_crawl = add_grid_crawl(
        tables, "_A.店", ("茶", "山川"), ("茶", "X1"), ("油", "Untracked")
    )

    saved_df = rules.update_settings_files(
        spark, tables.write(tmp_path / "in"), str(tmp_path)
    )

    learned_df = saved_df.dropna(subset="learned_in")[
        "site", "priority", "keyword", "learned_in"
    ]
    assert_rows_equal(
        learned_df,
        [("_A.店", 1, "Bolt", later_crawl.id), ("_A.店", 3, "山川", earlier_crawl.id)],
    )
    brands |= {name: {name: name} for name in ("Bolt", "山川")}
    (file,) = tmp_path.glob("settings/version=1/*.json")
    assert file.read_text("utf-8") == json.dumps(settings, indent=4, ensure_ascii=False)
    invalid_files = read_csv_rows(tmp_path / "invalid_files", "file_id,site,reason")
    assert invalid_files == [("2", "_A.店", "not_json")]


def test_exported_rules_round_trip_in_priority_order(spark, sample_dir, tmp_path):
    active_rules_df = read_table(spark, sample_dir, "keyword_rules")
    files_df = rule_files.read_settings_files(
        spark, rule_files.export_rules(active_rules_df, str(tmp_path))
    )
    reloaded_df = rule_files.parse_rule_files(files_df).selectExpr("inline(entries)")
    expected_df, actual_df = (
        df.orderBy("ruleset", "priority") for df in (active_rules_df, reloaded_df)
    )
    assert collect_rows(actual_df.drop("priority")) == collect_rows(
        expected_df.drop("priority")
    )
