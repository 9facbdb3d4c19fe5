"""Shared storage for intermediate results that survive executor loss, and for atomic outputs.

Paths go through the Hadoop FileSystem API, so any location Spark can write to is supported.

Object stores rename a folder one file at a time. On those stores, a hidden marker file next to the
target records the source path while a move is in progress. ``list_names`` excludes such targets,
and if a writer is interrupted, the next writer uses the marker to complete the move.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from pathlib import Path
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Makes an object store reject the write if the file was created after Hadoop's existence check.
_CREATE_IF_ABSENT = "fs.option.create.conditional.overwrite"

# File systems with atomic folder renames, and the move marker prefix used on all others.
_ATOMIC_SCHEMES = {"file", "hdfs"}
_MOVING = ".moving-"

_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shelfspark-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder in shared storage that is deleted when the application exits."""
    folder = f"{shared_folder(spark)}/shelfspark-{purpose}-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Best for narrow rows that are read in full."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_table(
    df: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet. Best for wide rows where each reader needs only a subset."""
    spark = df.sparkSession
    folder = scratch_folder(spark, purpose)
    df.write.parquet(f"{folder}/table", partitionBy=partition_by)
    table = spark.read.schema(df.schema).parquet(f"{folder}/table")
    _scratch_folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete ``scratch_table`` results that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if folder := _scratch_folders.pop(table, None):
            file_system, path = _get_fs_and_path(table.sparkSession, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


@contextmanager
def temporary_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield a ``scratch_table`` and delete it when the block exits, for jobs that create many."""
    table = scratch_table(df, purpose)
    try:
        yield table
    finally:
        release(table)


class WriteAttempt:
    """A write attempt with a unique folder ``name`` to use under each of ``parents``."""

    def __init__(self, spark: SparkSession, parents: Sequence[str]) -> None:
        self._spark, self._parents = spark, parents
        # The "x" prefix stops Spark from inferring a numeric type for the partition value.
        self.name = f"attempt=x{uuid.uuid4().hex}"

    def abandon(self) -> None:
        """Delete everything written by this attempt."""
        for parent in self._parents:
            file_system, path = _get_fs_and_path(self._spark, f"{parent}/{self.name}")
            file_system.delete(path, True)


def create_exclusively(spark: SparkSession, location: str, text: str) -> bool:
    """Create a small file if absent and return whether this call did. Only one writer succeeds."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.mkdirs(path.getParent())
    if path.toUri().getScheme() == "file":
        return _create_file_atomically(Path(path.toUri().getPath()), text)
    try:
        builder = (
            file_system.createFile(path).overwrite(False).opt(_CREATE_IF_ABSENT, True)
        )
        with closing(builder.recursive().build()) as file:
            file.write(bytearray(text.encode()))
    except Py4JJavaError:
        if not file_system.exists(path):
            raise
    return read_text(spark, location) == text


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file as text."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.open(path)) as file:
        return bytes(file.readAllBytes()).decode()


def publish_once(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> bool:
    """Create ``folder`` using ``write`` if it does not exist, and return whether it was created.

    ``write`` populates a hidden sibling staging folder that is renamed on completion, making the
    call idempotent. Failed attempts are deleted, and readers ignore any left behind by a crash.
    Requires a single writer.
    """
    if is_published(spark, folder):
        return False
    file_system, final_path = _get_fs_and_path(spark, folder)
    staging_dir = f"{final_path.getParent().toString()}/_attempt-{uuid.uuid4().hex}"
    try:
        write(staging_dir)
    except Exception:
        file_system.delete(_get_fs_and_path(spark, staging_dir)[1], True)
        raise
    _rename(spark, staging_dir, folder)
    return True


def is_published(spark: SparkSession, folder: str) -> bool:
    """Complete any interrupted move to ``folder`` and return whether it exists. Writer use only."""
    file_system, path = _get_fs_and_path(spark, folder)
    if marker_path := _move_marker_path(path):
        _finish_move(spark, marker_path, folder)
    return file_system.exists(path)


def finish_interrupted_moves(spark: SparkSession, parent: str) -> None:
    """Complete all interrupted moves to direct subfolders of ``parent``. Writer use only."""
    for name in _find_interrupted_moves(_list_file_statuses(spark, parent)):
        _finish_move(spark, f"{parent}/{_MOVING}{name}", f"{parent}/{name}")


def replace_once(
    spark: SparkSession, folder: str, change: str, write: Callable[[str], None]
) -> None:
    """Replace ``folder`` with the output of ``write``, which may itself read from ``folder``.

    The previous content is kept as a backup in the hidden sibling ``_replaced/<change>``.
    Retrying with the same ``change`` only completes an interrupted replacement.
    """
    staging_dir, backup_dir = (
        _backup_path(spark, folder, f"{change}/{subdir}") for subdir in ("new", "old")
    )
    if not is_published(spark, backup_dir):
        publish_once(spark, staging_dir, write)
    if is_published(spark, folder) and exists(spark, staging_dir):
        _rename(spark, folder, backup_dir)
    if exists(spark, staging_dir):
        _rename(spark, staging_dir, folder)


def replace_partitions(
    spark: SparkSession,
    folder: str,
    parts: Sequence[str],
    change: str,
    write: Callable[[list[str], str], None],
) -> None:
    """Like ``replace_once``, but replace only the given partitions of ``folder``, one at a time.

    ``write`` receives the paths of the existing ``parts`` and a staging folder in which to write
    replacements with the same names. A partition with no replacement is just moved to the backup.
    """
    staging_dir, backup_dir = (
        f"{folder}/_replaced/{change}/{subdir}" for subdir in ("new", "old")
    )
    backed_up_parts = {
        part for part in parts if is_published(spark, f"{backup_dir}/{part}")
    }
    if existing_paths := [
        f"{folder}/{part}" for part in parts if is_published(spark, f"{folder}/{part}")
    ]:
        publish_once(spark, staging_dir, lambda target: write(existing_paths, target))
    for part in parts:
        if f"{folder}/{part}" in existing_paths and part not in backed_up_parts:
            _rename(spark, f"{folder}/{part}", f"{backup_dir}/{part}")
        if exists(spark, f"{staging_dir}/{part}"):
            _rename(spark, f"{staging_dir}/{part}", f"{folder}/{part}")


def swap_folder(spark: SparkSession, new: str, folder: str, aside: str) -> None:
    """Rename ``new`` to ``folder``, first moving any existing ``folder`` to ``aside``."""
    if is_published(spark, folder):
        _rename(spark, folder, aside)
    _rename(spark, new, folder)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file listed by ``DataFrame.inputFiles``."""
    file_system, path = _get_fs_and_path(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the direct children of ``folder``, skipping incomplete moves; empty if it is missing."""
    statuses = _list_file_statuses(spark, folder)
    complete_names = statuses.keys() - _find_interrupted_moves(statuses)
    return sorted(name for name in complete_names if not name.startswith(_MOVING))


def list_partition_numbers(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the value ``n`` of each ``column=n`` partition in ``folder``, in ascending order."""
    prefix = f"{column}="
    names = list_names(spark, folder)
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, resolved the way Spark resolves it."""
    return _get_fs_and_path(spark, location)[1].toString()


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute URI, resolved the way Spark resolves it."""
    return _get_fs_and_path(spark, location)[1].toUri().toASCIIString()


def _backup_path(spark: SparkSession, folder: str, shelf: str) -> str:
    path = _get_fs_and_path(spark, folder)[1]
    return f"{path.getParent().toString()}/_replaced/{shelf}/{path.getName()}"


def _create_file_atomically(file: Path, text: str) -> bool:
    """Create a local file if absent using a hard link; Hadoop's check-then-create is not atomic."""
    temp_file = file.with_name(f".{uuid.uuid4().hex}")
    temp_file.write_text(text, encoding="utf-8")
    try:
        file.hardlink_to(temp_file)
    except FileExistsError:
        return False
    finally:
        temp_file.unlink()
    return True


def _list_file_statuses(spark: SparkSession, folder: str) -> dict[str, JavaObject]:
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return {}
    return {
        status.getPath().getName(): status for status in file_system.listStatus(path)
    }


def _find_interrupted_moves(statuses: Mapping[str, JavaObject]) -> set[str]:
    markers = (
        name
        for name in statuses
        if name.startswith(_MOVING) and statuses[name].getLen()
    )
    return {marker.removeprefix(_MOVING) for marker in markers}


def _move_marker_path(target: JavaObject) -> str | None:
    if target.toUri().getScheme() in _ATOMIC_SCHEMES:
        return None
    return f"{target.getParent().toString()}/{_MOVING}{target.getName()}"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _get_fs_and_path(spark, target)
    if marker_path := _move_marker_path(path):
        _write_text(spark, marker_path, qualify_path(spark, source))
    _move(spark, source, target)
    if marker_path:
        file_system.delete(_get_fs_and_path(spark, marker_path)[1], False)


def _finish_move(spark: SparkSession, note: str, target: str) -> None:
    """Complete the interrupted move recorded in the marker file ``note``.

    Another run created the marker and the source, so the marker is truncated and any remaining
    source is moved to a backup instead of being deleted.
    """
    if not exists(spark, note) or not (source := read_text(spark, note)):
        return
    if exists(spark, source):
        _move_missing_files(spark, source, target)
    if exists(spark, source):
        _move(spark, source, _backup_path(spark, source, uuid.uuid4().hex))
    _write_text(spark, note, "")


def _move_missing_files(spark: SparkSession, source: str, target: str) -> None:
    """Move files missing from ``target``. Files appear atomically, so existing ones are skipped."""
    target_statuses = _list_file_statuses(spark, target)
    for name, status in _list_file_statuses(spark, source).items():
        if name not in target_statuses:
            _move(spark, f"{source}/{name}", f"{target}/{name}")
        elif status.isDirectory():
            _move_missing_files(spark, f"{source}/{name}", f"{target}/{name}")


def _write_text(spark: SparkSession, location: str, text: str) -> None:
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.create(path, True)) as file:
        file.write(bytearray(text.encode()))


def _move(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _get_fs_and_path(spark, target)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(_get_fs_and_path(spark, source)[1], path):
        raise OSError(f"could not rename {source} to {target}")


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)
