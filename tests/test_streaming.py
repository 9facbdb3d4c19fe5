import os
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from shelfspark.sources.product_table import ParquetTable
from shelfspark.sources.tables import read_table
from shelfspark.streaming import fetch_health
from shelfspark.streaming.arrivals import stream_responses
from shelfspark.streaming.new_products import ingest_incremental
from tests.compare import assert_rows_equal
from tests.sites import (
    NO_RESULTS,
    TablesBuilder,
    at,
    market_card,
    market_page,
    write_table,
)
from tests.test_sources import make_load_rows


@pytest.fixture
def arrive(tmp_path):
    def write_responses(*responses):
        file_index = len(list(tmp_path.glob("arrivals/*")))
        write_table(f"{tmp_path}/arrivals/{file_index}.parquet", "responses", responses)
        # The file source orders files by modification time, so set distinct times to avoid ties.
        os.utime(f"{tmp_path}/arrivals/{file_index}.parquet", (10**9 + file_index,) * 2)

    return write_responses


def crash_after(func):
    def wrapper(*args, **kwargs):
        func(*args, **kwargs)
        raise RuntimeError("stopped before the batch was committed")

    return wrapper


@contextmanager
def spoil(files):
    """Temporarily corrupt the given files so that any read of them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"spoiled")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_fetch_health_counts_responses_exactly_once_across_restarts(
    spark, tmp_path, arrive, monkeypatch
):
    def run_stream():
        stream_df = stream_responses(spark, f"{tmp_path}/arrivals", files_per_batch=1)
        fetch_health.monitor_fetch_health(
            stream_df, f"{tmp_path}/table"
        ).awaitTermination()
        return fetch_health.read_fetch_health(spark, f"{tmp_path}/table")

    assert fetch_health.read_fetch_health(spark, f"{tmp_path}/table").isEmpty()
    monkeypatch.setattr(fetch_health, "_BATCHES_PER_SNAPSHOT", 3)
    crawl = TablesBuilder().crawl("flyer")
    on_time_response = crawl.land("page", "/a", "茶", delay=60)
    arrive(
        on_time_response,
        on_time_response,
        crawl.land("page", "/a", None, status=None, minute=60),
    )
    arrive(crawl.land("file", "/b", content=b"12345", minute=10 * 1440))
    unchanged_rows = [("Shop", at(60), 1, 1, 0, 0), ("Shop", at(10 * 1440), 1, 0, 5, 0)]
    assert_rows_equal(run_stream(), [("Shop", at(0), 1, 0, 3, 0), *unchanged_rows])

    arrive(
        on_time_response,
        crawl.land("page", "/c", "no", status=503, minute=59, delay=20 * 1440),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(
            fetch_health, "publish_once", crash_after(fetch_health.publish_once)
        )
        run_stream()
    arrive(crawl.land("page", "/d", "", minute=1, delay=61))
    arrive(on_time_response)
    assert_rows_equal(run_stream(), [("Shop", at(0), 3, 1, 5, 2), *unchanged_rows])


def test_fetch_health_uses_rocksdb_and_no_python_udfs_in_default_session(
    spark, tmp_path, arrive, capsys
):
    arrive(*[TablesBuilder().crawl("flyer").land("page", "/a")] * 50)
    stream_df = stream_responses(spark.newSession(), f"{tmp_path}/arrivals")
    query = fetch_health.monitor_fetch_health(stream_df, f"{tmp_path}/table")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan and "Arrow" not in plan and "Python" not in plan
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )


def test_hourly_windows_are_independent_of_session_time_zone(spark, tmp_path):
    tables = TablesBuilder()
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    tables.crawl("flyer").land("page", "/a", fetched_at=dst_gap_timestamp)
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    health_df = fetch_health.compute_hourly_health(
        read_table(session, tables.write(tmp_path), "responses")
    )
    assert health_df.first().hour_start == datetime(2025, 3, 9, 2)


def test_ingest_appends_each_product_once(spark, tmp_path, arrive, monkeypatch):
    tables = TablesBuilder()
    tables.rules("product2category", ("茶", "飲品"))
    crawl = tables.crawl("marketplace")
    unregistered_crawl = tables.crawl("marketplace", registered=False)
    data_dir = tables.write(tmp_path / "input")
    table = ParquetTable(f"{tmp_path}/products")

    def run_stream():
        stream_df = stream_responses(spark, f"{tmp_path}/arrivals")
        ingest_incremental(
            stream_df, data_dir, table, f"{tmp_path}/state"
        ).awaitTermination()
        return table.read(spark).select(
            "id", "request_url", "product_name", "category", "spec"
        )

    def make_page(minute, *cards, source_crawl=crawl):
        body = market_page(*(market_card(*card) for card in cards))
        return source_crawl.land(
            "market_page", f"/category/{minute}", body, minute=minute
        )

    arrive(
        make_page(2, ("u1", "改名"), ("u2", "油")),
        make_page(1, ("u1", " 【Shop量販】綠茶 1L")),
    )
    expected_rows = [(1, "u1", "綠茶 1L", "飲品", "1l"), (2, "u2", "油", "", None)]
    assert_rows_equal(run_stream(), expected_rows)

    arrive(
        make_page(3, ("u2", "改名"), ("u3", "紅茶"), source_crawl=unregistered_crawl),
        make_page(4, ("u4", NO_RESULTS)),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(ParquetTable, "append", crash_after(ParquetTable.append))
        run_stream()
    assert_rows_equal(run_stream(), [*expected_rows, (3, "u3", "紅茶", "飲品", None)])
    assert len(list(tmp_path.glob("products/batch=*"))) == 2


@pytest.fixture
def show(spark, tmp_path, arrive):
    """Return a helper that ingests one page of product URLs per micro-batch into ``products``."""
    tables = TablesBuilder()
    crawl = tables.crawl("marketplace")
    data_dir = tables.write(tmp_path / "input")

    def ingest_batches(*batches):
        for urls in batches:
            body = market_page(*(market_card(url, "streamed") for url in urls))
            arrive(crawl.land("market_page", "/category/all", body))
        stream_df = stream_responses(spark, f"{tmp_path}/arrivals", files_per_batch=1)
        table = ParquetTable(f"{tmp_path}/products")
        query = ingest_incremental(stream_df, data_dir, table, f"{tmp_path}/state")
        query.awaitTermination()
        return query

    return ingest_batches


@pytest.mark.parametrize("history", [10_000, 100_000])
def test_micro_batch_does_not_rescan_history(spark, tmp_path, show, history):
    history_df = spark.range(1, history + 1).selectExpr(
        "id", "'u' || id AS request_url"
    )
    history_df.write.parquet(f"{tmp_path}/products")
    show(["u1", "first"])

    with spoil(
        [*tmp_path.glob("products/**/*.parquet"), *tmp_path.glob("state/**/*.parquet")]
    ):
        query = show(["first", *(f"u{i}" for i in range(-2499, 2500))])

    (progress,) = query.recentProgress
    assert (progress.numInputRows, progress.stateOperators[0].numRowsUpdated) == (
        1,
        5000,
    )
    appended_df = ParquetTable(f"{tmp_path}/products").read(spark, after_id=history + 1)
    assert_rows_equal(
        appended_df.select("request_url"), [(f"u{-i}",) for i in range(2500)]
    )


def test_ingest_deduplicates_against_external_writes_across_restarts(
    spark, tmp_path, show, monkeypatch
):
    table = ParquetTable(f"{tmp_path}/products")
    original_append = ParquetTable.append

    def write_external_row(url):
        original_append(
            table,
            make_load_rows(spark, "loaded").withColumn("request_url", lit(url)),
            ["new"],
        )

    def append_then_write_external_row(*args):
        monkeypatch.undo()
        original_append(*args)
        write_external_row("while running")

    monkeypatch.setattr(ParquetTable, "append", append_then_write_external_row)
    show(["a"], ["while running", "b"])
    write_external_row("while stopped")
    with spoil(tmp_path.glob("products/batch=[123]/*/*.parquet")):
        show(["a", "b", "while running", "while stopped", "c"])

    expected_urls = ["a", "while running", "b", "while stopped", "c"]
    assert_rows_equal(
        table.read(spark)["id", "request_url"], enumerate(expected_urls, 1)
    )
