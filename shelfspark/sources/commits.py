"""An append-only commit log for tables with concurrent writers, on any file system.

Each commit writes directly to its final location, a unique ``<label>=<number>/attempt=<random>``
folder, so no rename is needed. The data becomes visible once the marker
``_commits/<position>.json`` references it. Concurrency control is optimistic: positions are
contiguous and a marker can be created only once, so when two writers start from the same state,
one commits and the other retries.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfspark.storage import (
    WriteAttempt,
    create_exclusively,
    exists,
    list_partition_numbers,
    read_text,
)


class Commit(NamedTuple):
    """A commit to the table at ``root``, with writer-supplied metadata in ``facts``."""

    root: str
    position: int
    number: int
    folder: str
    facts: Mapping[str, Any]

    def path(self, table: str = "") -> str:
        """Return the commit's data path, optionally for one table of a multi-table commit."""
        return "/".join(filter(None, [self.root, table, self.folder]))


@dataclass(frozen=True)
class CommitLog:
    """The commit log stored under ``root``.

    Attributes:
        label: the partition key used for the commit number in folder names.
        tables: the sub-folders that each commit writes to; defaults to ``root`` itself.
    """

    spark: SparkSession
    root: str
    label: str
    tables: tuple[str, ...] = ("",)

    def history(self, start: int | None = None) -> Iterator[Commit]:
        """Lazily yield commits, newest first, beginning at position ``start`` if given.

        Numbered folders that Spark wrote successfully outside this log count as the oldest commits.
        """
        for position in range(self._length() if start is None else start, 0, -1):
            if marker := read_text(self.spark, self._marker(position)):
                yield Commit(self.root, position, **json.loads(marker))
        for number in reversed(
            list_partition_numbers(self.spark, self.root, self.label)
        ):
            folder = f"{self.label}={number}"
            if exists(self.spark, f"{self.root}/{folder}/_SUCCESS"):
                yield Commit(self.root, 0, number, folder, {})

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if there are no commits."""
        return next(self.history(), None)

    def find(self, number: int) -> Commit | None:
        """Return the commit with the given number, or None if it does not exist."""
        nearest = next(
            (commit for commit in self.history() if commit.number <= number), None
        )
        return nearest if nearest and nearest.number == number else None

    def commit(
        self,
        write_fn: Callable[[Commit], Mapping[str, Any] | None],
        number: int | None = None,
    ) -> Commit:
        """Create a commit using ``write_fn``, which writes the data and returns its metadata.

        Uses the next commit number unless ``number`` is given, in which case the write is skipped
        if that commit exists. ``write_fn`` may read the history. If another writer commits first,
        this attempt's data is deleted and ``write_fn`` is retried. Data orphaned by a crash never
        becomes visible.
        """
        while True:
            previous = self.latest()
            position, last = (
                (previous.position, previous.number) if previous else (0, 0)
            )
            if previous and number is not None and number <= last:
                if existing := self.find(number):
                    return existing
                raise ValueError(
                    f"{self.label} {number} cannot follow {self.label} {last}"
                )
            if commit := self._try(
                write_fn, position + 1, last + 1 if number is None else number
            ):
                return commit
            if self.latest() == previous:
                raise OSError(
                    f"{self._marker(position + 1)} is empty; has its writer died?"
                )

    def read_parquet(self, schema: StructType) -> DataFrame:
        """Read all committed rows, plus any files that predate the first commit."""
        committed = ", ".join(
            f"'{commit.folder.partition('/')[2]}'" for commit in self.history()
        )
        attempt = f"regexp_extract(_metadata.file_path, '/{self.label}=[0-9]+/(attempt=[^/]+)/')"
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        df = reader.parquet(*([self.root] if exists(self.spark, self.root) else []))
        return df.filter(f"{attempt} IN ('', {committed or 'null'})").select(
            *schema.names
        )

    def _try(self, write_fn: Callable, position: int, number: int) -> Commit | None:
        base_commit = Commit(self.root, position, number, f"{self.label}={number}", {})
        attempt = WriteAttempt(
            self.spark, [base_commit.path(table) for table in self.tables]
        )
        commit = base_commit._replace(folder=f"{base_commit.folder}/{attempt.name}")
        try:
            commit = commit._replace(facts=write_fn(commit) or {})
        except Exception:
            attempt.abandon()
            raise
        marker = json.dumps(
            {"number": number, "folder": commit.folder, "facts": commit.facts}
        )
        if create_exclusively(self.spark, self._marker(position), marker):
            return commit
        attempt.abandon()
        return None

    def _length(self) -> int:
        """Find the log length by binary search, to avoid listing a long history."""

        def is_unused(position: int) -> bool:
            return not exists(self.spark, self._marker(position))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )

    def _marker(self, position: int) -> str:
        return f"{self.root}/_commits/{position}.json"
