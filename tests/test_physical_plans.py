"""Tests for the physical plan properties that determine whether a job scales."""

import re
from itertools import dropwhile, takewhile

import pytest

from shelfspark.plans.layouts import COLLECTIONS, LAYOUTS, PROMOS
from shelfspark.plans.pages import read_pages
from shelfspark.queries import cards, extraction, jobs
from shelfspark.sources import buckets
from shelfspark.sources.tables import read_table
from tests.brute_force import crawl_results
from tests.compare import assert_rows_equal


@pytest.fixture
def steps_of(capsys):
    """Return a function that finds plan node descriptions by operator, such as ``Exchange``."""

    def find_nodes(df, operator_pattern):
        capsys.readouterr()
        df.explain("formatted")
        nodes = re.split(r"\n\(\d+\) ", capsys.readouterr().out)[1:]
        return [node for node in nodes if re.match(operator_pattern, node)]

    return find_nodes


def test_all_kinds_are_parsed_in_one_pass_without_shuffling_bodies(
    spark, sample_dir, steps_of
):
    kinds = [kind for layout in LAYOUTS for kind in layout.kinds]
    pages_df = read_pages(read_table(spark, sample_dir, "responses"), kinds)
    assert len(steps_of(pages_df, "Scan")) == len(steps_of(pages_df, r"\w*Python")) == 1
    (shuffle,) = steps_of(pages_df, "Exchange")
    assert "body#" not in shuffle
    assert "partial_max_by" in steps_of(pages_df, r"\w*Aggregate")[0]


def test_read_pages_pushes_down_kind_filter_and_prunes_columns(
    spark, sample_dir, steps_of
):
    pages_df = read_pages(read_table(spark, sample_dir, "responses"), PROMOS.kinds)
    (scan,) = steps_of(pages_df, "Scan")
    assert "EqualTo(kind,promo_page)" in scan
    assert "content" not in scan


def test_stored_pages_are_partition_pruned_and_never_broadcast(
    spark, sample_dir, steps_of
):
    catalog_df = jobs.catalog_from_brand_pages(spark, sample_dir)
    scans = [scan for scan in steps_of(catalog_df, "Scan") if "-pages-" in scan]
    assert len(scans) == 2
    assert all(
        re.search(r"PartitionFilters: .*kind#\d+ = brand_", scan) for scan in scans
    )
    assert not steps_of(catalog_df, "Broadcast")


@pytest.mark.parametrize(
    "job",
    [jobs.union_catalogs, jobs.listings_from_promos, jobs.listings_from_marketplace],
)
def test_bucketed_join_does_not_shuffle_pages(
    spark, sample_dir, capsys, monkeypatch, job
):
    monkeypatch.setattr(buckets, "_LEAST_BYTES_PER_BUCKET", 1)
    result_df = job(spark, sample_dir)
    result_df.explain()
    plan = capsys.readouterr().out.splitlines()
    join_count = 0
    for index, line in enumerate(plan):
        if (indent := line.find("SortMergeJoin [request_key")) >= 0:
            right_branch = dropwhile(
                lambda node: not node[indent:].startswith("+-"), plan[index + 1 :]
            )
            page_side = list(
                takewhile(lambda node: "FileScan" not in node, right_branch)
            )
            assert page_side and not any("Exchange" in node for node in page_side)
            join_count += 1
    assert join_count and spark.sql("SHOW TABLES").isEmpty()
    assert_rows_equal(result_df, getattr(crawl_results, job.__name__)(sample_dir))


def test_extraction_does_not_shuffle(spark, sample_dir, steps_of):
    records_df = extraction.extract_records(spark, sample_dir).filter(
        "error IS NULL AND heading > ''"
    )
    assert not steps_of(records_df, "Exchange")
    assert len(steps_of(records_df, r"\w*Python")) == 1


def test_label_filter_does_not_reevaluate_keyword_udf(spark, sample_dir, steps_of):
    python_nodes = "".join(
        steps_of(cards.to_load_rows(spark, sample_dir), r"\w*Python")
    )
    assert python_nodes.count("match_keywords(") == 2


@pytest.mark.parametrize(
    "query",
    [
        cards.dedup_first_seen,
        cards.exclude_known,
        cards.extract_quantity,
        cards.first_int,
        cards.split_name_spec,
        extraction.explode_json_records,
        lambda spark, data_dir: read_pages(
            read_table(spark, data_dir, "responses"), COLLECTIONS.kinds
        ),
    ],
)
def test_text_and_json_processing_stays_in_the_jvm(spark, sample_dir, steps_of, query):
    assert not steps_of(
        query(spark, sample_dir), r"\w*(Python|InArrow|Cartesian|NestedLoop)"
    )
