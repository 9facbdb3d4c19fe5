"""Tests for the outputs that jobs write in addition to the DataFrames they return."""

import csv
import re
import shutil
from collections import Counter
from hashlib import sha256

import pytest

from shelfspark.plans import flyers
from shelfspark.queries import crawling, jobs, rules
from shelfspark.schemas import LOAD_ROW_SCHEMA
from tests import odd_tables
from tests.brute_force import crawl_results, rule_results
from tests.brute_force.tables import group_by
from tests.compare import assert_rows_equal, collect_rows
from tests.sites import TablesBuilder, flyer_landing


def read_csv_rows(directory, header):
    rows = []
    for file in sorted(directory.rglob("*.csv")):
        assert file.read_bytes().startswith(f"\ufeff{header}\n".encode())
        with file.open(encoding="utf-8-sig", newline="") as lines:
            rows += map(tuple, list(csv.reader(lines))[1:])
    return rows


def to_csv_fields(*values):
    return tuple("" if value is None else str(value) for value in values)


def get_data_file_mtimes(directory):
    return {
        file: file.stat().st_mtime_ns for file in directory.glob("*/batch=*/**/part-*")
    }


def test_load_rules_quarantines_without_leaking_settings(spark, odd_dir, tmp_path):
    rules.load_rules(spark, odd_dir, str(tmp_path))
    rules_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{t}") for t in ("rules", "quarantine")
    )
    assert_rows_equal(rules_df, rule_results.load_rules(odd_dir))
    assert Counter(row.reason for row in quarantine_df.collect()) == {
        "no_content": 1,
        "not_json": 4,
        "wrong_shape": 9,
        "no_brand_pair": 3,
    }
    assert odd_tables.PASSWORD not in repr(
        collect_rows(rules_df) + collect_rows(quarantine_df)
    )


def test_export_keywords_overwrites_previous_export(
    spark, sample_dir, odd_dir, tmp_path
):
    rules.export_keywords(spark, sample_dir, str(tmp_path))
    rules.export_keywords(spark, odd_dir, str(tmp_path))
    expected = [row[2:] for row in sorted(rule_results.export_keywords(odd_dir))]
    assert read_csv_rows(tmp_path / "keywords", "0") == expected
    assert len(read_csv_rows(tmp_path / "invalid_files", "file_id,site,reason")) == 14


def test_flatten_category_tree_quarantines_skipped_records(spark, odd_dir, tmp_path):
    crawling.flatten_category_tree(spark, odd_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    nameless_nodes = [("nameless_node", position) for position in (2, 3, 4)]
    assert_rows_equal(
        quarantine_df.selectExpr("reason", "place[0]"),
        [*nameless_nodes, ("broken", None), *[("missing", None)] * 3],
    )


def test_crawl_frontier_writes_requests_as_json(spark, odd_dir, tmp_path):
    columns = crawling.crawl_frontier(spark, odd_dir, str(tmp_path)).columns
    requests_df = spark.read.json(f"{tmp_path}/requests").select(*columns)
    assert_rows_equal(requests_df, crawl_results.crawl_frontier(odd_dir))


def test_flyer_archive_preserves_content_and_ignores_remote_file_names(
    spark, odd_dir, tmp_path
):
    manifest_df = jobs.flyer_manifest(spark, odd_dir, str(tmp_path))
    assert flyers.unpack_flyers(spark, f"{tmp_path}/archive", f"{tmp_path}/型 錄") == 4
    checksums = [
        (int(f.stem), sha256(f.read_bytes()).hexdigest())
        for f in tmp_path.rglob("*.pdf")
    ]
    assert_rows_equal(manifest_df.select("crawl_id", "sha256").dropna(), checksums)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/incomplete").groupBy("reason").count(),
        [("no_share_link", 3), ("no_file_id", 1), ("no_file", 2), ("no_file_name", 1)],
    )


def test_flyers_are_deduplicated_without_shuffling_content(
    spark, tmp_path, monkeypatch, capsys
):
    tables = TablesBuilder()
    contents = [b"weekly", b"weekly", b"monthly"]
    for content in contents:
        crawl = tables.crawl("flyer")
        url = "https://files.example/uc?id=7&export=download"
        crawl.land(
            "flyer_landing", "/edm", flyer_landing("https://files.example/d/7/preview")
        )
        crawl.land("flyer_file", url, content=b"superseded")
        crawl.land("flyer_file", url, content=content, minute=1)

    def store_twice(df, *args, store=flyers.store_by_content):
        df.explain("formatted")
        assert [store(df, *args), store(df, *args)] == [2, 0]

    monkeypatch.setattr(flyers, "store_by_content", store_twice)
    jobs.flyer_manifest(spark, tables.write(tmp_path / "in"), str(tmp_path))

    stored = {
        file.name: file.read_bytes() for file in tmp_path.glob("archive/_files/*/*/*")
    }
    assert stored == {sha256(content).hexdigest(): content for content in contents}
    shuffle_inputs = re.findall(r"Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and "content" not in "".join(shuffle_inputs)


def test_run_all_sources_resumes_idempotently(spark, odd_dir, tmp_path, monkeypatch):
    def run(*layouts):
        return jobs.run_all_sources(spark, odd_dir, str(tmp_path), layouts or None)

    def simulate_crash(*_):
        raise RuntimeError("stopped")

    full_log = list(crawl_results.run_all_sources(odd_dir))
    assert_rows_equal(run("tabbed"), [row for row in full_log if row[2] == "tabbed"])
    assert not (tmp_path / "listings").exists()

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(flyers, "collect_flyers", simulate_crash)
        run()
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert (tmp_path / "products/batch=2").exists()
    assert not (tmp_path / "run_log/batch=2").exists()

    page_files = set(tmp_path.glob("pages/**/*.parquet"))
    assert_rows_equal(run(), full_log)
    assert page_files and set(tmp_path.glob("pages/**/*.parquet")) == page_files
    mtimes_after = get_data_file_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()
    added_outputs = {
        file.relative_to(tmp_path).parts[0]
        for file in mtimes_after.keys() - mtimes_before
    }
    assert added_outputs == {"flyers", "run_log"}
    assert_rows_equal(run(), full_log)
    assert get_data_file_mtimes(tmp_path) == mtimes_after

    catalog_rows = read_csv_rows(
        tmp_path / "catalogs", "類別,子類別,公司,品牌,產品,規格,crawl_id"
    )
    expected = crawl_results.union_catalogs(odd_dir)
    assert Counter(catalog_rows) == Counter(
        to_csv_fields(*row[4:], row[1]) for row in expected
    )

    header = (
        "CATEGORY,MANUFACTURER,BRAND,PRODUCT_NAME,SPEC,PRICE,PROMO,REQUEST_URL,crawl_id"
    )
    expected = crawl_results.listings_from_grid(odd_dir)
    expected += crawl_results.listings_from_marketplace(odd_dir)
    for site, rows in group_by(sorted(expected), lambda row: row[4]).items():
        expected_site_rows = [to_csv_fields(*row[5:13], row[0]) for row in rows]
        (site_dir,) = tmp_path.glob(f"listings/batch=2/*/site={site}")
        assert read_csv_rows(site_dir, header) == expected_site_rows
    assert len(read_csv_rows(tmp_path / "listings", header)) == len(expected)

    products_df = spark.read.parquet(f"{tmp_path}/products").select(
        "id", *LOAD_ROW_SCHEMA.names
    )
    assert_rows_equal(products_df, crawl_results.load_promo_listings(odd_dir))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").drop(
        "batch", "crawls_from"
    )
    assert_rows_equal(quarantine_df, crawl_results.quarantined(odd_dir))
    learned_df = spark.read.parquet(f"{tmp_path}/learned_rules").orderBy("priority")
    assert [rule.keyword for rule in learned_df.collect()] == [
        "Acme",
        "Bolt",
        "Ac",
        "Q",
        "Deep",
    ]


def test_restart_without_parsed_pages_parses_only_for_missing_outputs(
    spark, odd_dir, tmp_path
):
    full_log = collect_rows(jobs.run_all_sources(spark, odd_dir, f"{tmp_path}/whole"))
    ignore_outputs = shutil.ignore_patterns("pages", "flyers", "run_log")
    shutil.copytree(tmp_path / "whole", tmp_path / "stopped", ignore=ignore_outputs)
    assert_rows_equal(
        jobs.run_all_sources(spark, odd_dir, f"{tmp_path}/stopped"), full_log
    )
    parsed_kinds = {
        partition.name for partition in tmp_path.glob("stopped/pages/**/kind=*")
    }
    assert parsed_kinds == {
        "kind=flyer_landing",
        "kind=flyer_viewer",
        "kind=flyer_file",
    }
