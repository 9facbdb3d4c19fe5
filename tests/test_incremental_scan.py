"""Tests for incremental scans of a landing directory."""

import json
import random
from operator import itemgetter

import pytest

from shelfspark.schemas import REQUEST_KEY, RESPONSE_ORDER, RESPONSES_SCHEMA
from shelfspark.sources import commits
from shelfspark.sources.landing import scan_responses
from shelfspark.sources.response_table import ResponseTable
from tests.brute_force.tables import group_by
from tests.compare import assert_rows_equal
from tests.sites import TablesBuilder, write_table
from tests.test_streaming import spoil, crash_after


@pytest.fixture
def land(tmp_path):
    def write_responses(*responses, format="json"):
        (tmp_path / "lines").mkdir(exist_ok=True)
        path = tmp_path / f"lines/{len(list(tmp_path.glob('lines/*')))}.{format}"
        if format == "json":
            path.write_text(
                "\n".join(json.dumps(response, default=str) for response in responses)
            )
        else:
            write_table(path, "responses", responses)

    return write_responses


@pytest.fixture
def scan(spark, tmp_path):
    return lambda **options: scan_responses(
        spark, str(tmp_path), f"{tmp_path}/out", **options
    )


def expected_latest_responses(responses):
    for group in group_by(responses, itemgetter(*REQUEST_KEY)).values():
        latest = max(group, key=itemgetter(*RESPONSE_ORDER))
        yield *map(latest.get, RESPONSES_SCHEMA.names), len(
            {row["response_id"] for row in group}
        )


def test_out_of_order_merges_match_full_scan(land, scan):
    rng, tables = random.Random(5), TablesBuilder()
    crawls = [tables.crawl("promos") for _ in range(3)]
    responses = [
        rng.choice(crawls).land("k", f"/{rng.randrange(40)}", str(n), minute=n % 4)
        for n in range(200)
    ]
    batches = [rng.choices(responses, k=size) for size in (150, 3, 100)]
    for batch in batches:
        land(*batch)
    assert_rows_equal(
        scan(bytes_per_merge=1), expected_latest_responses(sum(batches, []))
    )


def test_scan_skips_processed_files_and_unaffected_crawls(tmp_path, land, scan):
    tables = TablesBuilder()
    finished_crawl = tables.crawl("promos")
    running_crawl = tables.crawl("promos")
    old = finished_crawl.land("k", "/a", "old")
    first = running_crawl.land("k", "/a", "first")
    land(old)
    scan()
    with spoil([*tmp_path.glob("lines/*"), *tmp_path.glob("out/*/scan=1/*/*.parquet")]):
        land(first)
        land(first, retry := running_crawl.land("k", "/a", "retry", minute=1))
        scan(bytes_per_merge=1)
    assert_rows_equal(scan(), expected_latest_responses([old, first, retry]))
    assert len(list(tmp_path.glob("out/_commits/*"))) == 3


def test_late_content_is_backfilled_and_retained_after_source_expires(
    spark, tmp_path, land, scan
):
    crawl = TablesBuilder().crawl("flyer")
    flyer = crawl.land("file", "/flyer", content_bytes=3)
    land(flyer)
    assert_rows_equal(scan().select("content"), [(None,)])

    content_path = tmp_path / f"files/{flyer['response_id']}.bin"
    content_path.parent.mkdir()
    content_path.write_bytes(b"pdf")
    land(crawl.land("page", "/other", crawl_id=99))
    expected = [("file", b"pdf", 1), ("page", None, 1)]
    assert_rows_equal(scan()["kind", "content", "attempts"], expected)

    content_path.write_bytes(b"")
    land(flyer)
    assert_rows_equal(scan()["kind", "content", "attempts"], expected)


def test_parquet_is_merged_exactly_once_across_restart(
    spark, tmp_path, land, scan, monkeypatch
):
    crawl = TablesBuilder().crawl("flyer")
    responses = [
        crawl.land("file", "/a", content=bytes([n]), minute=n) for n in range(3)
    ]
    land(*responses, null_key_row := crawl.land(None, "/b"), format="parquet")
    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(ResponseTable, "merge", crash_after(ResponseTable.merge))
        scan(format="parquet")
    assert_rows_equal(scan(format="parquet"), expected_latest_responses(responses))
    quarantine_df = ResponseTable(spark, f"{tmp_path}/out").quarantine()
    assert_rows_equal(
        quarantine_df["reason", "response_id"],
        [("no_request_key", null_key_row["response_id"])],
    )
    with pytest.raises(ValueError, match="format"):
        scan(format="csv")


def test_content_backfill_needs_no_new_input_and_does_not_skip_next_batch(
    tmp_path, land, scan
):
    crawl = TablesBuilder().crawl("flyer")
    land(flyer := crawl.land("file", "/flyer", content_bytes=3))
    scan()
    scan()
    assert len(list(tmp_path.glob("out/_commits/*"))) == 1

    (tmp_path / "files").mkdir()
    (tmp_path / f"files/{flyer['response_id']}.bin").write_bytes(b"pdf")
    assert_rows_equal(scan()["content", "attempts"], [(b"pdf", 1)])
    land(crawl.land("page", "/other"))
    assert_rows_equal(scan()["kind", "content"], [("file", b"pdf"), ("page", None)])


def test_compacted_table_does_not_depend_on_earlier_commits(
    spark, tmp_path, land, scan
):
    crawl = TablesBuilder().crawl("promos")
    responses = [crawl.land("k", f"/{n % 2}", str(n), minute=n) for n in range(4)]
    land(*responses[:2], null_key_row := crawl.land(None, "/b"))
    land(*responses[1:3])
    scan(bytes_per_merge=1, commits_per_compaction=2)

    markers = tmp_path.glob("out/_commits/[12].json")
    with spoil([*markers, *tmp_path.glob("out/*/scan=[12]/*/*.parquet")]):
        land(responses[0], responses[3])
        assert_rows_equal(scan(), expected_latest_responses(responses))
        quarantine_df = (
            ResponseTable(spark, f"{tmp_path}/out").quarantine().select("response_id")
        )
        assert_rows_equal(quarantine_df, [(null_key_row["response_id"],)])


def test_compaction_skips_large_commits_and_excludes_superseded_rows(
    spark, tmp_path, land, scan
):
    tables = TablesBuilder()
    table = ResponseTable(spark, f"{tmp_path}/out")
    crawl = tables.crawl("promos")
    other_crawl = tables.crawl("promos")
    # Repeated requests are written to separate files, so the retry replaces only a small part.
    large_batch = [crawl.land("k", f"/{n % 20}", str(n)) for n in range(21)]
    upserts = [
        crawl.land("k", "/0", "retry", minute=1),
        other_crawl.land("k", "/0", "other"),
    ]
    land(*large_batch)
    scan()
    for response in upserts:
        land(response)
    scan(bytes_per_merge=1)

    assert not table.compact(min_commits=3, large_rows=20)
    with spoil(list(tmp_path.glob("out/*/scan=1/*/*.parquet"))):
        assert table.compact(min_commits=2, large_rows=20)
    assert not table.compact(min_commits=2, large_rows=20)
    assert_rows_equal(table.read(), expected_latest_responses(large_batch + upserts))


def test_concurrent_merges_of_same_batch_are_idempotent(
    spark, tmp_path, land, scan, monkeypatch
):
    def merge_with_conflict(
        *merge_args, merge=ResponseTable.merge, create=commits.create_exclusively
    ):
        def create_with_conflict(*marker_args):
            monkeypatch.setattr(commits, "create_exclusively", create)
            merge(*merge_args)
            return create(*marker_args)

        monkeypatch.setattr(commits, "create_exclusively", create_with_conflict)
        merge(*merge_args)

    crawl = TablesBuilder().crawl("promos")
    land(response := crawl.land("k", "/a", "body"), crawl.land(None, "/b"))
    monkeypatch.setattr(ResponseTable, "merge", merge_with_conflict)
    assert_rows_equal(scan(), expected_latest_responses([response]))
    assert ResponseTable(spark, f"{tmp_path}/out").quarantine().count() == 1
