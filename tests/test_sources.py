import csv
import json
import random
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id

from shelfspark import storage
from shelfspark.operators.shape import to_load_rows
from shelfspark.schemas import KEYWORD_RULES_SCHEMA, LOAD_ROW_SCHEMA
from shelfspark.sources import response_table, rule_files
from shelfspark.sources.csv_export import read_csv, write_csv
from shelfspark.sources.files import write_files
from shelfspark.sources.landing import scan_responses
from shelfspark.sources.product_table import JdbcTable, ParquetTable
from shelfspark.sources.tables import SchemaError, validate_tables
from tests.compare import assert_rows_equal
from tests.sites import TablesBuilder, write_table


def make_load_rows(spark, *names):
    listings_df = spark.createDataFrame(
        [(name,) for name in names], "product_name STRING"
    )
    return to_load_rows(listings_df, lit("Shop"))


def test_scan_responses_keeps_latest_and_quarantines_invalid_records(spark, tmp_path):
    def make_line(response_id, url, time="08:00:00.000001", **fields):
        timestamps = dict.fromkeys(["fetched_at", "landed_at"], f"2025-09-01T{time}")
        request = {"crawl_id": 1, "site": "Shop", "kind": "k", "url": url, "form": ""}
        return json.dumps(
            {"response_id": response_id, **request, **timestamps, **fields}
        )

    body = "茶\r\n\u2028\x00 "
    # Synthetic malformed records.
    malformed_lines = [
        '{"response_id": 9, "url": "cut',
        "[]",
        make_line("nine", "page"),
        make_line(10, None),
    ]
    malformed_lines += [
        make_line(None, "page"),
        make_line(11, "glued") + make_line(12, "glued"),
    ]
    lines = [
        make_line(1, "page", "08:00:00.000002", body=body, http_status=503),
        *[make_line(2, "page", body="older", http_status=200)] * 2,
        make_line(3, "file", content_bytes=3),
        *[make_line(4, "file", content_bytes=2)] * 2,
        make_line(5, "empty", content_bytes=0),
        make_line(6, "short", content_bytes=9),
        "",
    ]
    landing_dir = tmp_path / "landing zone"
    (landing_dir / "lines/day1").mkdir(parents=True)
    (landing_dir / "files/a").mkdir(parents=True)
    (landing_dir / "lines/day1/part.json").write_text(
        "\n".join(lines + malformed_lines)
    )
    for name, content in [
        ("3", b"old"),
        ("a/4", b"\x00\xff"),
        ("5", b""),
        ("6", b"cut"),
    ]:
        (landing_dir / f"files/{name}.bin").write_bytes(content)

    latest_df = scan_responses(spark, str(landing_dir), f"{tmp_path}/out")

    assert_rows_equal(
        latest_df.select(
            "url", "form", "response_id", "attempts", "http_status", "body", "content"
        ),
        [
            ("page", "", 1, 2, 503, body, None),
            ("file", "", 4, 2, None, None, b"\x00\xff"),
            ("empty", "", 5, 1, None, None, b""),
            ("short", "", 6, 1, None, None, None),
        ],
    )
    assert latest_df.agg(F.max("fetched_at")).first()[0] == datetime(
        2025, 9, 1, 8, 0, 0, 2
    )
    reasons = ["unreadable"] * 3 + ["no_request_key", "no_id_or_time", "unreadable"]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("reason", "line"),
        [*zip(reasons, malformed_lines), ("no_content_file", None)],
    )


def test_scan_responses_shuffles_bodies_only_for_duplicate_requests(
    spark, tmp_path, monkeypatch
):
    crawl = TablesBuilder().crawl("promos")
    shuffled_bodies = []
    pages = [crawl.land("k", f"/{min(n, 98)}", f"body {n}") for n in range(100)]
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/1.json").write_text(
        "\n".join(json.dumps(p, default=str) for p in pages)
    )

    def spy_keep_latest(
        responses_df, *keys, original_keep_latest=response_table.keep_latest
    ):
        shuffled_bodies.extend(row.body for row in responses_df.collect())
        return original_keep_latest(responses_df, *keys)

    monkeypatch.setattr(response_table, "keep_latest", spy_keep_latest)
    assert scan_responses(spark, str(tmp_path), f"{tmp_path}/out").count() == 99
    assert shuffled_bodies == ["body 98", "body 99"]


def test_csv_has_bom_and_standard_quoting(spark, tmp_path):
    rows = [(' a,"b" ', "茶\r\n\\"), ("", None)]
    df = spark.createDataFrame(rows, "product STRING, spec STRING").coalesce(1)
    write_csv(df, f"{tmp_path}/export", {"product": "產品"})
    (file,) = (tmp_path / "export").glob("*.csv")
    assert file.read_bytes().startswith("\ufeff產品,spec\n".encode())
    with file.open(encoding="utf-8-sig", newline="") as lines:
        assert list(csv.reader(lines))[1:] == [list(rows[0]), ["", ""]]
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/export", df.schema, keep_empty=True), rows
    )


def test_partition_discovery_uses_at_most_one_task_per_core(spark, tmp_path):
    for site in range(100):
        (tmp_path / f"site=s{site}").mkdir()
        (tmp_path / f"site=s{site}/part-0.csv").write_text(f"number\n{site}\n")
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    df = read_csv(spark, str(tmp_path), "number INT, site STRING")
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    (listing_job_id,) = tracker.getJobIdsForGroup(job_group)
    (stage_id,) = tracker.getJobInfo(listing_job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= sc.defaultParallelism
    assert_rows_equal(df, [(site, f"s{site}") for site in range(100)])


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(3)

    def make_text():
        return (
            "".join(rng.choices('",\\\r\n\t #\x00茶🎁a', k=rng.randint(0, 4))) or None
        )

    rows = [(make_text(), make_text(), i) for i in range(5000)]
    schema = "first STRING, second STRING, number INT"
    write_csv(spark.createDataFrame(rows, schema), f"{tmp_path}/export")
    assert_rows_equal(read_csv(spark, f"{tmp_path}/export", schema), rows)
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/export", schema).select("number"), zip(range(5000))
    )


def test_csv_overwrites_only_previous_exports(spark, tmp_path):
    write_csv(spark.range(3), f"{tmp_path}/export")
    write_csv(spark.range(1), f"{tmp_path}/export", bom=False, overwrite=True)
    assert_rows_equal(spark.read.csv(f"{tmp_path}/export", header=True), [("0",)])
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path), overwrite=True)
    assert (tmp_path / "export").exists()


def test_parquet_append_assigns_ids_and_is_idempotent_per_batch(spark, tmp_path):
    table = ParquetTable(f"{tmp_path}/products")
    assert table.read(spark).count() == 0
    table.append(make_load_rows(spark, "b", "a"), ["product_name"])
    table.append(make_load_rows(spark), ["product_name"])
    for _ in range(2):
        table.append(make_load_rows(spark, "c", "c"), ["product_name"], batch=7)
    stored_df = table.read(spark)
    assert_rows_equal(stored_df.select("id", "product_name"), enumerate("abcc", 1))
    assert stored_df.filter("create_date IS NULL OR create_user_id IS NULL").isEmpty()


@pytest.fixture
def database_url():
    """Return the URL of an in-memory Derby database that runs in the test JVM and opens no port."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_jdbc_append_uses_database_identity_and_default_values(spark, database_url):
    column_defs = [
        f"{name} {'INT' if name == 'new' else 'CLOB'}" for name in LOAD_ROW_SCHEMA.names
    ]
    connection = spark._jvm.java.sql.DriverManager.getConnection(database_url)
    connection.createStatement().execute(
        f"CREATE TABLE goods (id BIGINT GENERATED ALWAYS AS IDENTITY, {', '.join(column_defs)},"
        " create_user_id VARCHAR(9) DEFAULT 'loader')"
    )
    connection.close()
    table = JdbcTable(database_url, "goods", connections=2)
    df = make_load_rows(spark, "茶", "it's")
    assert table.read(spark).isEmpty()

    for _ in range(2):
        table.append(df.withColumn("extra", lit(1)), ["product_name"])

    stored_df = table.read(spark)
    assert_rows_equal(
        stored_df.select("id", "create_user_id"), [(n, "loader") for n in (1, 2, 3, 4)]
    )
    assert_rows_equal(stored_df.select(*LOAD_ROW_SCHEMA.names), df.collect() * 2)


def test_jdbc_append_is_atomic_and_idempotent_per_batch(spark, database_url):
    column_defs = [
        f"{name} {'INT' if name == 'new' else 'CLOB'}" for name in LOAD_ROW_SCHEMA.names
    ]
    connection = spark._jvm.java.sql.DriverManager.getConnection(database_url)
    execute = connection.createStatement().execute
    execute(
        f"CREATE TABLE goods ({', '.join(column_defs)}, CONSTRAINT brief CHECK (new < 3))"
    )
    table = JdbcTable(database_url, "goods", split_column=None, connections=3)
    df = make_load_rows(spark, "a", "bb", "ccc").withColumn(
        "new", length("product_name")
    )

    with pytest.raises(Exception, match="BRIEF"):
        table.append(df, ["product_name"], batch=1)
    assert table.read(spark).isEmpty()
    execute("ALTER TABLE goods DROP CONSTRAINT brief")
    connection.close()
    for _ in range(2):
        table.append(df, ["product_name"], batch=1)

    assert_rows_equal(table.read(spark), df.collect())
    tables_df = table.select(
        spark, "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert_rows_equal(tables_df, zip(["GOODS", "GOODS_LOADS"]))


def test_jdbc_table_reads_in_parallel_and_runs_queries(spark, database_url):
    spark.range(100).toDF("ID").write.jdbc(database_url, "goods")
    # Dummy password used only by this test.
    table = JdbcTable(database_url, "goods", {"password": "made-up"}, connections=4)
    assert_rows_equal(table.read(spark), [(n,) for n in range(100)])
    assert table.read(spark).select(spark_partition_id()).distinct().count() == 4
    assert table.last_id(spark) == 99
    assert_rows_equal(table.read(spark, after_id=98), [(99,)])
    assert_rows_equal(
        table.select(spark, "SELECT COUNT(*) AS n FROM goods WHERE id < 10"), [(10,)]
    )
    assert "made-up" not in repr(table)


def test_saved_rules_are_versioned(spark, tmp_path):
    rules = [
        ("product2category", 1, "茶", "飲品", None),
        ("product2category", 2, "油", "油", None),
    ]
    with pytest.raises(FileNotFoundError):
        rule_files.load_saved_rules(spark, str(tmp_path))
    for count in (1, 2):
        rules_df = spark.createDataFrame(rules[:count], KEYWORD_RULES_SCHEMA)
        assert rule_files.save_rules(rules_df, str(tmp_path)) == count
    assert_rows_equal(rule_files.load_saved_rules(spark, str(tmp_path)), rules)
    assert_rows_equal(
        rule_files.load_saved_rules(spark, str(tmp_path), version=1), rules[:1]
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../escape.pdf", b"x")], "name STRING, content BINARY"
    )
    with pytest.raises(Exception, match="not a plain file name"):
        write_files(files_df, f"{tmp_path}/flyers", col("name"), col("content"))
    assert not list(tmp_path.rglob("*.pdf"))


def test_validate_tables_reports_all_errors(spark, tmp_path):
    data_dir = TablesBuilder().write(tmp_path / "good")
    validate_tables(spark, data_dir, ["crawls", "responses"])

    spark.sql("SELECT '1' AS crawl_id").write.parquet(f"{tmp_path}/bad/crawls.parquet")
    error_pattern = "crawl_id is string.*site is absent.*responses is absent"
    with pytest.raises(SchemaError, match=error_pattern):
        validate_tables(spark, f"{tmp_path}/bad", ["crawls", "responses"])

    write_table(
        f"{tmp_path}/nulls/crawl_categories.parquet",
        "crawl_categories",
        [{"crawl_id": 1}],
    )
    with pytest.raises(SchemaError, match="^crawl_categories.category_no has nulls$"):
        validate_tables(spark, f"{tmp_path}/nulls", ["crawl_categories"])


def test_publish_once_is_atomic_and_idempotent(spark, tmp_path):
    def write_then_fail(path):
        spark.range(5).write.parquet(path)
        raise RuntimeError("stopped")

    batch_dir = f"{tmp_path}/table/batch=1"
    with pytest.raises(RuntimeError):
        storage.publish_once(spark, batch_dir, write_then_fail)
    assert not list(tmp_path.glob("table/*"))
    assert storage.publish_once(spark, batch_dir, spark.range(2).write.parquet)
    assert not storage.publish_once(spark, batch_dir, write_then_fail)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/table"), [(0, 1), (1, 1)])


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = storage.scratch_table(spark.range(3), "test").inputFiles()
    shared_dir = storage.shared_folder(spark).removeprefix("file:")
    assert files and all(f"{shared_dir}/" in file for file in files)


def test_release_deletes_scratch_tables_and_ignores_other_dataframes(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    scratch_df = storage.scratch_table(source_df, "test")
    storage.release(source_df, scratch_df.select("id"))
    assert source_df.count() == scratch_df.count() == 2
    storage.release(scratch_df, scratch_df)
    assert not any(storage.exists(spark, file) for file in scratch_df.inputFiles())
