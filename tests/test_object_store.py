"""Tests for recovery from a crash at any step of a non-atomic rename on an object store."""

import shutil
from itertools import count
from pathlib import Path

import pytest

from shelfspark import storage
from shelfspark.plans import batches
from shelfspark.plans.run_all import Run
from shelfspark.sources import rule_files
from tests.compare import assert_rows_equal
from tests.sites import TablesBuilder
from tests.test_reruns import add_grid_crawl

OLD_FILES = {
    "range=1/site=a/x": "old",
    "range=1/y": "old",
    "range=2/x": "old",
    "range=3/x": "stays",
}
NEW_FILES = {"range=1/site=a/x": "new", "range=1/site=a/z": "new"}


class SimulatedCrash(Exception):
    pass


class FakeObjectStore:
    """Simulates S3-style renames by copying every file and then deleting the originals."""

    def __init__(self):
        self.stop_after(None)

    def stop_after(self, steps, target_filter=""):
        self._steps, self._moving_to = steps, target_filter

    def move(self, _spark, source, target):
        source, target = (Path(path.removeprefix("file:")) for path in (source, target))
        assert not target.exists()
        files = [
            file for file in [source, *sorted(source.rglob("*"))] if file.is_file()
        ]
        for file in files:
            self._step(target)
            target_file = target / file.relative_to(source)
            target_file.parent.mkdir(parents=True, exist_ok=True)
            shutil.copy(file, target_file)
        for file in files:
            self._step(target)
            file.unlink()
        shutil.rmtree(source, ignore_errors=True)
        self._step(target)

    def _step(self, target):
        if self._steps is not None and self._moving_to in str(target):
            self._steps -= 1
            if self._steps < 0:
                self.stop_after(None)
                raise SimulatedCrash


@pytest.fixture
def store(monkeypatch):
    fake_store = FakeObjectStore()
    monkeypatch.setattr(storage, "_ATOMIC_SCHEMES", set())
    monkeypatch.setattr(storage, "_move", fake_store.move)
    return fake_store


def populate_folder(directory, files):
    for name, text in files.items():
        file = Path(directory.removeprefix("file:")) / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)


def read_visible_files(directory):
    """Return the contents of the non-hidden files under ``directory``, keyed by relative path."""
    files = (
        file.relative_to(directory)
        for file in Path(directory).rglob("*")
        if file.is_file()
    )
    visible_files = (
        file for file in files if not any(part[0] in "._" for part in file.parts)
    )
    return {str(file): (directory / file).read_text() for file in visible_files}


def run_until_crash(store, steps, action):
    store.stop_after(steps)
    try:
        action()
    except SimulatedCrash:
        return True
    store.stop_after(None)
    return False


def test_publish_once_is_idempotent_and_partial_output_is_not_listed(
    spark, store, tmp_path
):
    def publish():
        storage.publish_once(
            spark, batch_dir, lambda target: populate_folder(target, contents.pop())
        )

    for steps in count():
        batch_dir, contents = f"{tmp_path}/{steps}/batch=7", [OLD_FILES]
        if not run_until_crash(store, steps, publish):
            break
        assert storage.list_names(spark, f"{tmp_path}/{steps}").count("batch=7") == 0
        run_until_crash(store, steps % 3, publish)
        publish()
        assert storage.list_partition_numbers(
            spark, f"{tmp_path}/{steps}", "batch"
        ) == [7]
        assert read_visible_files(batch_dir) == OLD_FILES
    assert steps > 2 * len(OLD_FILES)


@pytest.mark.parametrize(
    "parts", [None, ["range=1", "range=2"]], ids=["whole", "parts"]
)
def test_replace_recovers_from_crash_at_any_step(spark, store, tmp_path, parts):
    def write_partitions(existing_partitions, target):
        assert (
            len(existing_partitions) == 2 and read_visible_files(table_dir) == OLD_FILES
        )
        populate_folder(target, NEW_FILES)

    def replace():
        if parts:
            storage.replace_partitions(
                spark, table_dir, parts, "change", write_partitions
            )
        else:
            storage.replace_once(
                spark,
                table_dir,
                "change",
                lambda target: populate_folder(target, NEW_FILES),
            )

    for steps in count():
        table_dir = f"{tmp_path}/{steps}/table"
        populate_folder(table_dir, OLD_FILES)
        if not run_until_crash(store, steps, replace):
            break
        run_until_crash(store, steps % 4, replace)
        replace()
        assert read_visible_files(table_dir) == NEW_FILES | (
            {"range=3/x": "stays"} if parts else {}
        )
        backup_dir = next(Path(table_dir).parent.rglob("change/old"))
        assert list(read_visible_files(backup_dir).values()).count("old") == 3
    assert steps > 15


def test_partially_written_settings_version_is_ignored(spark, store, tmp_path):
    def save_settings(content):
        files_df = spark.range(2).selectExpr(
            "'site' || id AS site", f"binary('{content}') AS content"
        )
        rule_files.write_settings_files(files_df, str(tmp_path))

    def read_settings():
        return rule_files.read_saved_settings(spark, str(tmp_path)).select("content")

    save_settings("first")
    assert run_until_crash(store, 1, lambda: save_settings("second"))
    assert_rows_equal(read_settings(), [("first",)] * 2)
    save_settings("third")
    assert_rows_equal(read_settings(), [("third",)] * 2)


def test_run_interrupted_during_renames_loses_no_rows(
    spark, store, tmp_path, monkeypatch
):
    tables = TablesBuilder()
    tables.rules("product2category", ("茶", "飲品"))
    crawls = [
        add_grid_crawl(tables, site, ("綠茶", "Acme"), ("紅茶", "Bolt"))
        for site in "ABC"
    ]
    run = Run(spark, tables.write(tmp_path / "tables"), f"{tmp_path}/out")
    for output in ("claimed_crawls", "pages", "listings", "run_log"):
        store.stop_after(3, f"/{output}/batch=1")
        with pytest.raises(SimulatedCrash):
            run.process_new_crawls()
    monkeypatch.delattr(batches, "read_pages")

    assert_rows_equal(
        run.process_new_crawls()["crawl_id", "rows_written"],
        [(c.id, 2) for c in crawls],
    )
    listings_df = spark.read.csv(f"{tmp_path}/out/listings", header=True)
    assert_rows_equal(listings_df["batch", "site"], [(1, site) for site in "AABBCC"])


def test_rename_markers_are_cleaned_up_on_viewfs(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.notes.link./table"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    export_dir = "viewfs://notes/table/export"
    assert storage.publish_once(spark, export_dir, spark.range(2).write.parquet)
    storage.replace_once(spark, export_dir, "change", spark.range(5, 6).write.parquet)
    assert_rows_equal(spark.read.parquet(export_dir), [(5,)])
    assert not list(tmp_path.rglob("*moving*"))
