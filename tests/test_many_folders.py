"""Tests for sinks partitioned by site or by crawl range."""

from shelfspark.plans.batches import Batch, crawl_range_start
from shelfspark.plans.run_all import Run
from shelfspark.sources import csv_export
from tests.sites import TablesBuilder, grid_card, grid_page
from tests.test_reruns import add_grid_crawl


def test_partitioned_csv_writer_matches_spark_writer(spark, tmp_path):
    sites = [None, "007", "a/../b", "a b.c", "50%=\"x\":'y'#[^]{}*?\\\n\x7f", "店"]
    texts = [None, "", " 茶 ", 'a "b",\r\nc\\', "#", "\0", "x" * 70_000]
    rows = [(text, n, text, site) for site in sites for n, text in enumerate(texts)]
    df = spark.createDataFrame(
        rows, "name STRING, number INT, spec STRING, site STRING"
    )
    df = df.repartition(3, "site").sortWithinPartitions("site", "number")
    headers = {"name": "產品"}
    csv_export.write_csv(df, f"{tmp_path}/spark", headers, partition_by=["site"])
    csv_export.write_partitioned_csv(df, f"{tmp_path}/by tasks", headers, ["site"])

    def read_partitions(output_name):
        files = tmp_path.glob(f"{output_name}/*/*.csv")
        return sorted((file.parent.name, file.read_bytes()) for file in files)

    assert len(read_partitions("spark")) == len(sites) and read_partitions(
        "by tasks"
    ) == read_partitions("spark")


def test_redo_leaves_one_file_per_site_partition(spark, tmp_path):
    tables = TablesBuilder()
    tables.rules("product2category", ("茶", "飲品"))
    refetched, *_ = [add_grid_crawl(tables, site, ("綠茶", "Acme")) for site in "AAB"]
    Run(
        spark, tables.write(tmp_path / "before"), f"{tmp_path}/out"
    ).process_new_crawls()
    refetched.land(
        "grid_page", "/zh/tea", grid_page(grid_card("新茶", "New")), minute=5
    )
    Run(
        spark, tables.write(tmp_path / "after"), f"{tmp_path}/out"
    ).redo_refetched_crawls()
    files = tmp_path.glob("out/listings/batch=*/crawls_from=*/site=*/*")
    assert sorted(file.parent.name for file in files) == ["site=A", "site=A", "site=B"]


def test_publish_rows_writes_one_file_per_crawl_range(spark, tmp_path):
    df = spark.range(0, 600, 1, 6).selectExpr("id % 40 AS crawl_id")
    Batch(spark, str(tmp_path), 1).publish_rows(
        "log", df, crawl_range_start([0, 10, 20, 30])
    )
    assert len(list(tmp_path.glob("log/batch=1/*/*.parquet"))) == 4
    assert spark.read.parquet(f"{tmp_path}/log").count() == 600
