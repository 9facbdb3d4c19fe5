"""A copy-on-write table of the latest response per request, upserted as new responses arrive.

Each merge is one commit, which writes a folder to each of these tables::

    newest       the new latest responses, plus the remaining rows of the files being rewritten
    seen         the response ids first seen in this commit, by request
    quarantine   the invalid records

A merge reads only the commits whose crawl id range overlaps the batch, and rewrites only the files
that contain an affected request. The old files stay on disk and are listed as replaced in the
commit marker.

Frequent scans produce many small commits. Compaction rewrites the most recent of these as a single
commit, whose marker records the commit that it ``follows``. Readers skip the commits in between.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfspark.operators.bloom import mark_members
from shelfspark.operators.keyed import keep_latest
from shelfspark.operators.shape import union_all
from shelfspark.schemas import REQUEST_KEY, RESPONSE_ORDER, RESPONSES_SCHEMA
from shelfspark.session import run_concurrently
from shelfspark.sources.commits import Commit, CommitLog
from shelfspark.storage import list_names, temporary_table

# ``awaited_bytes`` is the expected size of a content file that has not arrived yet.
_LATEST_SCHEMA = (
    StructType([*RESPONSES_SCHEMA]).add("awaited_bytes", "long").add("attempts", "long")
)
_SEEN_SCHEMA = StructType(
    [RESPONSES_SCHEMA[name] for name in (*REQUEST_KEY, "response_id")]
)
_QUARANTINE_SCHEMA = (
    "reason STRING, response_id BIGINT, source_file STRING, line STRING"
)
_SCHEMAS = {
    "newest": _LATEST_SCHEMA,
    "seen": _SEEN_SCHEMA,
    "quarantine": _QUARANTINE_SCHEMA,
}
_FILE_KEY = ["response_id", "awaited_bytes"]

# Commits with at least this many rows are never compacted, which bounds the cost of compaction.
LARGE_COMMIT_ROWS = 1_000_000

# Minimum number of small commits that makes compaction worthwhile.
COMMITS_PER_COMPACTION = 32


@dataclass(frozen=True)
class ResponseTable:
    """The response table stored in ``folder``."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read the latest responses with ``attempts``, each request's distinct response count."""
        history = self._history()
        return self._current(history, history).select(
            *RESPONSES_SCHEMA.names, "attempts"
        )

    def quarantine(self) -> DataFrame:
        """Read all quarantine rows: ``reason``, ``response_id``, ``source_file`` and ``line``."""
        return self._read("quarantine", _QUARANTINE_SCHEMA, self._history())

    def merge(
        self, lines: DataFrame, files: DataFrame, number: int | None = None
    ) -> None:
        """Atomically upsert a batch of records. Idempotent when ``number`` is given.

        Args:
            lines: the ``responses`` and quarantine columns, plus ``awaited_bytes``. Rows with a
                ``reason`` go only to the quarantine. Evaluated once.
            files: ``response_id``, ``awaited_bytes``, ``modificationTime`` and ``content`` of all
                landed files. A file that arrives after its record is attached by the next merge.
            number: an increasing batch number. Batches at or below the last one merged are skipped.
        """

        def write_commit(commit: Commit) -> dict:
            history = self._history()
            last_delivery = _get_last_delivery_number(next(iter(history), None))
            delivery = max(number or 0, last_delivery)
            # A concurrent writer may have merged the same batch since this call started.
            batch_df = (
                lines if number is None or number > last_delivery else lines.limit(0)
            )
            with temporary_table(batch_df, "landed-lines") as staged_df:
                replaced_files = self._merge(staged_df, files, history, commit)
            return {
                **self._extent(commit),
                "replaced": replaced_files,
                "delivery": delivery,
            }

        if number is None or number > _get_last_delivery_number(self._log().latest()):
            self._log().commit(write_commit)

    def may_await_files(self) -> bool:
        """Return whether any response may be missing its file, using only commit metadata."""
        return bool(_get_commits_awaiting_files(self._history()))

    def attach_files(self, files: DataFrame) -> None:
        """Attach late-arriving ``files`` to stored responses. Skip the commit if there are none."""
        if not self._completed(self._history(), files).isEmpty():
            empty_dfs = (
                self._read(table, _SCHEMAS[table], [])
                for table in ("newest", "quarantine")
            )
            self.merge(union_all(empty_dfs), files)

    def compact(
        self,
        min_commits: int = COMMITS_PER_COMPACTION,
        large_rows: int = LARGE_COMMIT_ROWS,
    ) -> bool:
        """Compact the commits since the last large one, or return False if there are too few.

        Rows, attempts and quarantine are unchanged. Replaced files are skipped, small files are
        coalesced on read, and nothing is shuffled or deleted.
        """

        def get_recent_small_commits(history: list[Commit]) -> list[Commit]:
            return list(
                takewhile(
                    lambda c: c.facts.get("rows", large_rows) < large_rows, history
                )
            )

        def write_commit(commit: Commit) -> dict:
            history = self._history()
            to_compact = get_recent_small_commits(history)
            older_commits = history[len(to_compact) :]
            self._current(history, to_compact).drop("file").write.parquet(
                commit.path("newest")
            )
            for table in ("seen", "quarantine"):
                self._read(table, _SCHEMAS[table], to_compact).write.parquet(
                    commit.path(table)
                )
            compacted_files = {
                name
                for c in to_compact
                for name in list_names(self.spark, c.path("newest"))
            }
            return {
                **self._extent(commit),
                "replaced": sorted(_get_replaced_files(to_compact) - compacted_files),
                "delivery": _get_last_delivery_number(history[0]),
                "follows": older_commits[0].position if older_commits else 0,
            }

        should_compact = len(get_recent_small_commits(self._history())) >= max(
            min_commits, 2
        )
        if should_compact:
            self._log().commit(write_commit)
        return should_compact

    def _merge(
        self, lines: DataFrame, files: DataFrame, history: list[Commit], commit: Commit
    ) -> list[str]:
        """Write the commit's data and return the names of the files that it replaces."""
        rows = incoming_df = lines.filter("reason IS NULL").select(
            *RESPONSES_SCHEMA.names, "awaited_bytes"
        )
        new_ids_df, pruned_files_df, replaced_files = (
            incoming_df.select(*_SEEN_SCHEMA.names).distinct(),
            files,
            [],
        )
        if history:
            overlapping = _find_overlapping_commits(history, incoming_df)
            new_ids_df = new_ids_df.join(
                self._read("seen", _SEEN_SCHEMA, overlapping),
                _SEEN_SCHEMA.names,
                "left_anti",
            )
            replaced_files, existing_df = self._outdated_files(
                history, overlapping, incoming_df, files
            )
            rows = union_all([incoming_df, existing_df])
            pruned_files_df = _prune_files_by_time(files, rows)

        def write_responses() -> None:
            new_ids_df.write.parquet(commit.path("seen"))
            latest_df = _get_latest_rows(
                rows, self._read("seen", _SEEN_SCHEMA, [commit]), pruned_files_df
            )
            latest_df.write.parquet(commit.path("newest"))

        def write_quarantine() -> None:
            _build_quarantine_rows(lines, files).write.parquet(
                commit.path("quarantine")
            )

        run_concurrently(self.spark, [write_responses, write_quarantine])
        return replaced_files

    def _extent(self, commit: Commit) -> dict:
        stats_df = self._read("newest", _LATEST_SCHEMA, [commit]).selectExpr(
            "count(*) AS rows",
            "min(crawl_id) AS first_crawl",
            "max(crawl_id) AS last_crawl",
            "count(awaited_bytes) AS awaited_files",
        )
        return stats_df.first().asDict()

    def _completed(self, history: list[Commit], files: DataFrame) -> DataFrame:
        """Return the stored rows whose pending content file is now in ``files``."""
        return self._current(history, _get_commits_awaiting_files(history)).join(
            files, _FILE_KEY, "left_semi"
        )

    def _outdated_files(
        self,
        history: list[Commit],
        overlapping: list[Commit],
        incoming_df: DataFrame,
        files: DataFrame,
    ) -> tuple[list[str], DataFrame]:
        """Return the names and rows of data files affected by new records or late content files."""
        pending = _get_commits_awaiting_files(history)
        completed_df = self._completed(history, files)
        keys_df = incoming_df.select(*REQUEST_KEY).distinct()
        matched_df = self._current(history, overlapping).join(
            keys_df, REQUEST_KEY, "left_semi"
        )
        outdated_df = (
            matched_df.select("file").union(completed_df.select("file")).distinct()
        )
        file_names = sorted(row.file for row in outdated_df.collect())
        df = self._current(
            history, {c.position: c for c in overlapping + pending}.values()
        )
        return file_names, df.filter(_build_file_predicate(file_names)).drop("file")

    def _current(
        self, history: Sequence[Commit], commits: Iterable[Commit]
    ) -> DataFrame:
        """Read the current rows of ``commits`` with a ``file`` column, pruning replaced files."""
        df = self._read("newest", _LATEST_SCHEMA, commits).selectExpr(
            "*", "_metadata.file_name AS file"
        )
        return df.filter(
            f"NOT {_build_file_predicate(sorted(_get_replaced_files(history)))}"
        )

    def _history(self) -> list[Commit]:
        """Return the commits not superseded by a compaction, newest first."""
        history, remaining = [], self._log().history()
        while commit := next(remaining, None):
            history.append(commit)
            if "follows" in commit.facts:
                remaining = self._log().history(commit.facts["follows"])
        return history

    def _read(
        self, table: str, schema: StructType | str, commits: Iterable[Commit]
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(commit.path(table) for commit in commits)
        )

    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.folder, "scan", tuple(_SCHEMAS))


def _get_last_delivery_number(latest: Commit | None) -> int:
    """Return the last merged batch number, falling back to the commit number if unrecorded."""
    return latest.facts.get("delivery", latest.number) if latest else 0


def _get_commits_awaiting_files(history: Iterable[Commit]) -> list[Commit]:
    return [commit for commit in history if commit.facts["awaited_files"]]


def _get_replaced_files(commits: Iterable[Commit]) -> set[str]:
    return {name for commit in commits for name in commit.facts["replaced"]}


def _get_latest_rows(
    rows: DataFrame, new_ids_df: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the latest row per request. Single-row requests needing no file skip the shuffle."""
    if "attempts" not in rows.columns:
        rows = rows.selectExpr("*", "bigint(null) AS attempts")
    hashed_df = rows.withColumn("request", xxhash64(*REQUEST_KEY))
    is_unresolved = expr("count(*) > 1 OR count(awaited_bytes) > 0 AS is_open")
    unresolved_df = hashed_df.groupBy("request").agg(is_unresolved).filter("is_open")
    flagged_df = mark_members(hashed_df, unresolved_df, "request", "may_be_open")

    prior_attempts_df = rows.filter("attempts > 0").select(*REQUEST_KEY, "attempts")
    grouped_attempts = prior_attempts_df.union(
        new_ids_df.select(*REQUEST_KEY, lit(1))
    ).groupBy(*REQUEST_KEY)
    # If a stored response is redelivered, break the tie in favor of the row that has content.
    candidates_df = flagged_df.filter("may_be_open").withColumn(
        "has_content", isnotnull("content")
    )
    latest_df = keep_latest(
        candidates_df.drop("attempts"), REQUEST_KEY, [*RESPONSE_ORDER, "has_content"]
    )
    contents_df = files.select(
        *_FILE_KEY, col("content").alias("landed")
    ).dropDuplicates(_FILE_KEY)
    resolved_df = (
        latest_df.join(
            grouped_attempts.agg(F.sum("attempts").alias("attempts")), REQUEST_KEY
        )
        .join(contents_df.hint("merge"), _FILE_KEY, "left")
        .withColumn("content", coalesce("content", "landed"))
        .withColumn("awaited_bytes", expr("if(landed IS NULL, awaited_bytes, null)"))
    )
    passthrough_df = flagged_df.filter("NOT may_be_open").fillna(1, ["attempts"])
    return union_all(
        df.select(*_LATEST_SCHEMA.names) for df in (resolved_df, passthrough_df)
    )


def _build_quarantine_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    missing_file_df = (
        lines.filter("reason IS NULL AND awaited_bytes IS NOT NULL")
        .dropDuplicates(_FILE_KEY)
        .join(files, _FILE_KEY, "left_anti")
        .withColumn("reason", lit("no_content_file"))
    )
    quarantine_df = union_all([lines.filter("reason IS NOT NULL"), missing_file_df])
    return quarantine_df.select("reason", "response_id", "source_file", "line")


def _find_overlapping_commits(
    history: Sequence[Commit], incoming_df: DataFrame
) -> list[Commit]:
    min_crawl_id, max_crawl_id = incoming_df.agg(
        F.min("crawl_id"), F.max("crawl_id")
    ).first()
    return [
        commit
        for commit in history
        if None not in (min_crawl_id, commit.facts["first_crawl"])
        and commit.facts["first_crawl"] <= max_crawl_id
        and commit.facts["last_crawl"] >= min_crawl_id
    ]


def _prune_files_by_time(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter on modification time so Spark skips older files; a join alone would read them all."""
    required_df = files.join(
        rows.select(*_FILE_KEY).dropna().distinct(), _FILE_KEY, "left_semi"
    )
    min_mtime = required_df.agg(F.min(unix_micros("modificationTime"))).first()[0]
    return files.filter(col("modificationTime") >= timestamp_micros(lit(min_mtime)))


def _build_file_predicate(file_names: Iterable[str]) -> str:
    return f"file IN ({', '.join(map(repr, ['', *file_names]))})"
