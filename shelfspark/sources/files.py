"""Writers for individual binary files, which Spark cannot write, and for many small text files.

Each value is written by the executor task that holds it, so file contents are never shuffled.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, make_valid_utf8, sha2

from shelfspark.functions.evaluation import evaluate_once
from shelfspark.storage import qualify_path, qualify_uri

_SAFE_PATH_PATTERN = re.compile(r"(?:[\w=-]+/)*[\w=-]+(?:\.\w+)?", re.ASCII)
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_files(
    df: DataFrame, output_dir: str, file_name: Column, content: Column
) -> int:
    """Write each non-null ``content`` to ``output_dir/file_name`` and return the file count.

    File names must be unique and contain only safe path segments, which prevents path traversal.
    Task retries are idempotent: they write the same bytes to the same paths.
    """

    def write_file(target: _TaskFolder, path: str, data: bytes) -> bool:
        target.write(path, data)
        return True

    return _apply_and_count(
        df, [output_dir], file_name, evaluate_once(content), write_file
    )


def write_lines(
    df: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    header: str,
    line: Column,
    extension: str,
) -> int:
    """Write each row's ``line`` under a mounted ``output_dir`` and return the file count.

    Output is partitioned by ``keys`` using the ``partitionBy`` layout, and every file starts with
    ``header``. Each input partition must be sorted by ``keys``, so that a retried task produces
    the same files. Files are written under a temporary name and renamed once complete.
    """
    spark = df.sparkSession
    root = qualify_path(spark, output_dir).removeprefix("file:")
    # Spark can only find folders whose names use the JVM's file name encoding.
    encoding = spark._jvm.System.getProperty("sun.jnu.encoding")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        file_count = 0
        rows = (row for batch in batches for row in zip(*map(np.array, batch.columns)))
        for file_count, (key_values, group) in enumerate(
            groupby(rows, lambda row: row[1:]), 1
        ):
            partition_path = "/".join(
                [root, *map(_partition_folder_name, keys, key_values)]
            )
            parent = Path(os.fsdecode(partition_path.encode(encoding, "replace")))
            parent.mkdir(parents=True, exist_ok=True)
            temp_path = parent / f".{uuid.uuid4().hex}"
            with temp_path.open("wb") as file:
                file.write(f"{header}\n".encode())
                file.writelines(row[0] for row in group)
            temp_path.replace(
                parent / f"part-{partition_id:05d}-{file_count:05d}.{extension}"
            )
        yield pa.record_batch({"files": [file_count]})

    key_cols = (coalesce(col(key).cast("string"), lit("")) for key in keys)
    lines_df = df.select(
        concat(line, lit("\n")).cast("binary"), *map(make_valid_utf8, key_cols)
    )
    counts_df = lines_df.toDF("_line", *keys).mapInArrow(
        write_partition, "files BIGINT"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def store_by_content(df: DataFrame, store: str, content: Column) -> int:
    """Write each non-null ``content`` to ``store`` under its SHA-256; return the new file count.

    Identical content is deduplicated across tasks and runs. Files are moved into place only once
    complete, so task failures, retries and concurrent writes of the same content are safe.
    """

    def write_if_absent(target: _TaskFolder, digest: str, data: bytes) -> bool:
        if target.size_of(_digest_to_path(digest)) == len(data):
            return False
        temp_path = f"_drafts/{uuid.uuid4().hex}"
        target.write(temp_path, data)
        target.move(temp_path, _digest_to_path(digest))
        return True

    return _apply_and_count(df, [store], sha2(content, 256), content, write_if_absent)


def copy_from_store(
    df: DataFrame, store: str, digest: Column, output_dir: str, file_name: Column
) -> int:
    """Copy the content for each non-null ``digest`` from ``store``, as in ``write_files``."""

    def copy_file(
        source: _TaskFolder, target: _TaskFolder, path: str, file_digest: str
    ) -> bool:
        target.write(path, source.read(_digest_to_path(file_digest)))
        return True

    return _apply_and_count(df, [store, output_dir], file_name, digest, copy_file)


class _TaskFolder:
    """File system access to a folder from within an executor task."""

    def __init__(self, uri: str) -> None:
        self._file_system, self._root = FileSystem.from_uri(uri)

    def size_of(self, path: str) -> int | None:
        return self._file_system.get_file_info(self._inside(path)).size

    def read(self, path: str) -> bytes:
        with self._file_system.open_input_stream(
            self._inside(path), compression=None
        ) as file:
            return file.read()

    def write(self, path: str, data: bytes) -> None:
        with self._file_system.open_output_stream(
            self._made(path), compression=None
        ) as file:
            file.write(data)

    def move(self, source: str, target: str) -> None:
        self._file_system.move(self._inside(source), self._made(target))

    def _made(self, path: str) -> str:
        self._file_system.create_dir(self._inside(path).rpartition("/")[0])
        return self._inside(path)

    def _inside(self, path: str | None) -> str:
        if not _SAFE_PATH_PATTERN.fullmatch(path or ""):
            raise ValueError(f"not a plain file name: {path!r}")
        return f"{self._root}/{path}"


def _partition_folder_name(key: str, value: str) -> str:
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{key}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def _digest_to_path(digest: str) -> str:
    """Return the digest's path, sharded by two prefix levels to keep folders small."""
    return f"{digest[:2]}/{digest[2:4]}/{digest}"


def _apply_and_count(
    df: DataFrame,
    folders: list[str],
    name: Column,
    value: Column,
    func: Callable[..., bool],
) -> int:
    """Call ``func(*folders, name, value)`` for each non-null value and count the True results."""
    uris = [qualify_uri(df.sparkSession, folder) for folder in folders]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_folders = list(map(_TaskFolder, uris))
        for batch in batches:
            results = (
                func(*task_folders, k.as_py(), v.as_py())
                for k, v in zip(*batch.columns)
            )
            yield pa.record_batch({"done": [sum(results)]})

    pairs_df = df.select(name.alias("name"), value.alias("value")).filter(
        "value IS NOT NULL"
    )
    return (
        pairs_df.mapInArrow(process_partition, "done BIGINT")
        .agg(F.sum("done"))
        .first()[0]
        or 0
    )
