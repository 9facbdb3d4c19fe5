"""Tests that commits are atomic, need no renames, and never reuse a commit number or row ID."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from shelfspark import storage
from shelfspark.schemas import KEYWORD_RULES_SCHEMA
from shelfspark.sources import commits, rule_files
from shelfspark.sources.commits import CommitLog
from shelfspark.sources.product_table import ParquetTable
from tests.compare import assert_rows_equal
from tests.test_sources import make_load_rows


@pytest.fixture(autouse=True)
def no_renames(monkeypatch):
    monkeypatch.delattr(storage, "_rename")


@pytest.fixture(params=["file", "viewfs"])
def root(request, spark, tmp_path):
    """Return a temporary directory as either a local path or a Hadoop ViewFs URI."""
    if request.param == "file":
        return str(tmp_path)
    mount_table = f"m{abs(hash(tmp_path))}"
    config_key = f"fs.viewfs.mounttable.{mount_table}.link./table"
    spark._jsc.hadoopConfiguration().set(config_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/table"


def crash(*_):
    raise RuntimeError("crashed")


def test_concurrent_writers_get_distinct_commit_numbers(spark, root):
    log = CommitLog(spark, root, "step")
    barrier = Barrier(2)

    def commit(writer):
        def write(pending_commit):
            if pending_commit.number == 1:
                barrier.wait(60)
                if writer == "slow":
                    fast_future.result()
            return {"writer": writer}

        return log.commit(write)

    with ThreadPoolExecutor(2) as pool:
        fast_future = pool.submit(commit, "fast")
        assert pool.submit(commit, "slow").result().number == 2
    assert [(c.number, c.facts["writer"]) for c in log.history()] == [
        (2, "slow"),
        (1, "fast"),
    ]


def test_exclusive_create_succeeds_for_exactly_one_writer(spark, tmp_path):
    barrier = Barrier(8)

    def create_marker(writer_id):
        barrier.wait(60)
        return storage.create_exclusively(spark, f"{tmp_path}/marker", str(writer_id))

    with ThreadPoolExecutor(8) as pool:
        created = list(pool.map(create_marker, range(8)))
    assert sum(created) == 1
    assert [file.read_text() for file in tmp_path.iterdir()] == [
        str(created.index(True))
    ]


def test_commits_are_monotonic_and_idempotent(spark, root):
    log = CommitLog(spark, root, "step")
    for number in range(2, 20, 2):
        assert log.commit(lambda _: None, number) == log.latest()
    assert log.commit(crash, 4) == log.find(4) and log.find(5) is None
    with pytest.raises(ValueError, match="step 5 cannot follow step 18"):
        log.commit(crash, 5)


def test_empty_marker_is_not_treated_as_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path), "step")
    first_commit = log.commit(lambda _: None)
    (tmp_path / "_commits/2.json").touch()
    assert log.latest() == first_commit
    with pytest.raises(OSError, match="is empty"):
        log.commit(lambda _: None)


def test_append_retries_with_higher_ids_after_commit_conflict(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(str(tmp_path))

    def create_with_conflict(*marker_args):
        monkeypatch.setattr(commits, "create_exclusively", storage.create_exclusively)
        assert table.read(spark).isEmpty()
        table.append(make_load_rows(spark, "rival"), ["product_name"])
        return storage.create_exclusively(*marker_args)

    monkeypatch.setattr(commits, "create_exclusively", create_with_conflict)
    table.append(make_load_rows(spark, "a", "b"), ["product_name"])
    assert_rows_equal(
        table.read(spark)["id", "product_name"], enumerate(["rival", "a", "b"], 1)
    )
    assert len(list(tmp_path.glob("batch=*/attempt=*"))) == 2


def test_uncommitted_files_are_ignored_after_crash(spark, tmp_path, monkeypatch):
    table = ParquetTable(f"{tmp_path}/products")
    rules_dir = f"{tmp_path}/rules"
    rules_df = spark.createDataFrame(
        [("product2category", 1, "茶", "飲品", None)], KEYWORD_RULES_SCHEMA
    )
    with monkeypatch.context() as patched:
        patched.setattr(commits, "create_exclusively", crash)
        with pytest.raises(RuntimeError):
            table.append(make_load_rows(spark, "lost"), ["product_name"], batch=1)
        with pytest.raises(RuntimeError):
            rule_files.save_rules(rules_df, rules_dir)
    for file in tmp_path.rglob("*.parquet"):
        # Truncate the file to simulate a write interrupted by the crash.
        file.write_bytes(b"PAR1")

    assert table.read(spark).isEmpty()
    with pytest.raises(FileNotFoundError):
        rule_files.load_saved_rules(spark, rules_dir)
    table.append(make_load_rows(spark, "kept"), ["product_name"], batch=1)
    assert_rows_equal(table.read(spark)["id", "product_name"], [(1, "kept")])
    assert rule_files.save_rules(rules_df, rules_dir) == 1
    assert_rows_equal(rule_files.load_saved_rules(spark, rules_dir), rules_df.collect())


@pytest.mark.parametrize("folder", ["products", "products/batch=4"])
def test_append_continues_id_sequence_of_externally_written_table(
    spark, tmp_path, folder
):
    spark.range(8, 11).write.parquet(f"{tmp_path}/{folder}")
    table = ParquetTable(f"{tmp_path}/products")
    table.append(make_load_rows(spark, "a"), ["product_name"])
    for after_id, expected_ids in [
        (None, [8, 9, 10, 11]),
        (9, [10, 11]),
        (10, [11]),
        (11, []),
    ]:
        assert_rows_equal(table.read(spark, after_id).select("id"), zip(expected_ids))
