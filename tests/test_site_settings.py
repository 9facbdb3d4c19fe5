"""Tests for settings files that are edited manually between runs."""

import json

import pytest

from shelfspark.cli import main
from shelfspark.plans import site_settings
from shelfspark.schemas import BRAND_RULES, CATEGORY_RULES, RULE_FILES_SCHEMA
from tests.compare import assert_rows_equal
from tests.sites import at
from tests.test_job_outputs import read_csv_rows

CARD_SCHEMA = """
    site STRING, crawl_id BIGINT, item_no INT, title STRING, site_brand STRING,
    category_no BIGINT, page_no INT, started_at TIMESTAMP_NTZ
"""
# Dummy password, used only in these tests.
SETTINGS = {"db": {"password": "made-up"}, CATEGORY_RULES: {"茶": "飲品"}}


@pytest.fixture
def run(spark, tmp_path):
    def run_sites(sites, cards, settings=SETTINGS):
        file_rows = [
            (file_id, site, at(0), json.dumps(settings))
            for file_id, site in enumerate(sites)
        ]
        card_rows = [
            (site, crawl_id, item_no, *card, 1, 1, at(0))
            for crawl_id, site in enumerate(sites)
            for item_no, card in enumerate(cards, 1)
        ]
        input_dfs = spark.createDataFrame(
            file_rows, RULE_FILES_SCHEMA
        ), spark.createDataFrame(card_rows, CARD_SCHEMA)
        site_settings.run_from_settings(
            *(df.coalesce(1) for df in input_dfs), str(tmp_path)
        )
        return site_settings.compare_last_runs(spark, str(tmp_path)).drop(
            "category_no", "page_no"
        )

    return run_sites


def saved_settings_path(output_dir, version, site):
    return output_dir / f"settings/version={version}/settings-{site}.json"


def test_edits_apply_and_corrupt_files_are_reported_and_preserved(run, tmp_path):
    sites = ["edited", "cut", "emptied", "latin"]
    cards = [("Acme 茶", None), ("綠茶", "Acme"), ("油", "Bolt")]
    no_labels = (None, None, None)
    old_labels = ("飲品", "Acme", "Acme")
    assert_rows_equal(
        run(sites, cards),
        [(crawl_id, 2, *no_labels, *old_labels) for crawl_id in range(4)],
    )

    edited = json.loads(saved_settings_path(tmp_path, 1, "edited").read_bytes())
    edited[BRAND_RULES]["Acme"] = {"Acme": "Acme Foods"}
    edited[CATEGORY_RULES]["油"] = "油品"
    saved_settings_path(tmp_path, 1, "edited").write_text(
        json.dumps(edited), encoding="utf-8-sig"
    )
    # Deliberately corrupt these files to simulate bad manual edits.
    corrupt_files = {"cut": b'{"db": {', "emptied": b"", "latin": b'{"caf\xe9": 1}'}
    for site, content in corrupt_files.items():
        saved_settings_path(tmp_path, 1, site).write_bytes(content)

    new_labels = ("飲品", "Acme", "Acme Foods")
    oil_labels = ("油品", "Bolt", "Bolt")
    changes = [
        (0, 1, *no_labels, *new_labels),
        (0, 2, *old_labels, *new_labels),
        (0, 3, *no_labels, *oil_labels),
    ]
    assert_rows_equal(
        run(sites, cards),
        changes + [(n, 2, *old_labels, *no_labels) for n in (1, 2, 3)],
    )
    edited[BRAND_RULES]["Bolt"] = {"Bolt": "Bolt"}
    expected = {
        **corrupt_files,
        "edited": json.dumps(edited, indent=4, ensure_ascii=False).encode(),
    }
    assert {
        site: saved_settings_path(tmp_path, 2, site).read_bytes() for site in sites
    } == expected
    invalid_files = read_csv_rows(tmp_path / "invalid_files", "file_id,site,reason")
    assert sorted(row[1] for row in invalid_files) == list(corrupt_files)
    files_with_password = [
        f for f in tmp_path.rglob("*") if f.is_file() and b"made-up" in f.read_bytes()
    ]
    assert {file.parts[-3] for file in files_with_password} == {"settings"}


def test_edits_to_a_copy_are_merged_with_learned_rules(spark, run, tmp_path):
    def make_settings(**brand_rules):
        return {
            **SETTINGS,
            BRAND_RULES: {k: {v: v} if v else {} for k, v in brand_rules.items()},
        }

    before = make_settings(gone="G", moved="M", changed="C", filled=None, emptied="E")
    after = make_settings(new="N", emptied=None, filled="F", changed="D", moved="M") | {
        "db": "other"
    }
    run(["shop", "alone"], [("綠茶", "Acme")], before)
    args = ["merge-settings", "--output", str(tmp_path)]
    for name, settings in {"before": before, "after": after}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "shop.json").write_text(json.dumps(settings))
        args += [f"--{name}", str(tmp_path / name)]

    main(args, spark)

    merged = make_settings(moved="M", changed="D", filled="F", Acme="Acme", new="N")
    expected = json.dumps(merged, indent=4, ensure_ascii=False)
    assert saved_settings_path(tmp_path, 2, "shop").read_text("utf-8") == expected
    assert (
        len(
            {
                saved_settings_path(tmp_path, version, "alone").read_bytes()
                for version in (1, 2)
            }
        )
        == 1
    )
