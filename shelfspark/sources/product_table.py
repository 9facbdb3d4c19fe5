"""The append-only product table, backed by a database or Parquet.

A load supplies the 13 columns of ``schemas.LOAD_ROW_SCHEMA``. The table generates ``id``,
``create_date`` and ``create_user_id``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfspark.operators.ordered import number_rows
from shelfspark.schemas import LOAD_ROW_SCHEMA, STORED_PRODUCTS_SCHEMA
from shelfspark.sources.commits import Commit, CommitLog


class ProductTable(Protocol):
    """The product table interface used by the load jobs."""

    def read(self, spark: SparkSession, after_id: int | None = None) -> DataFrame:
        """Read all rows, or only those with an id greater than ``after_id``."""

    def last_id(self, spark: SparkSession) -> int | None:
        """Return the highest assigned id, 0 if empty, or None if there is no incrementing id."""

    def append(
        self, df: DataFrame, order: Sequence[str], batch: int | None = None
    ) -> None:
        """Atomically append the load columns of ``df``; ``order`` must uniquely identify each row.

        The load is skipped if its ``batch`` number has already been committed.
        """


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table in which each load is an atomic commit.

    Supports concurrent appends. Ids are contiguous and increase in commit order.

    Attributes:
        lineage: input columns to store in addition to the load columns.
        partition_by: input columns to partition each load by.
    """

    path: str
    lineage: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    def loads(self, spark: SparkSession) -> CommitLog:
        """Return the commit log. Each commit records its id range as ``(after_id, last_id]``."""
        return CommitLog(spark, self.path, "batch")

    def read(self, spark: SparkSession, after_id: int | None = None) -> DataFrame:
        """Read all rows, or only those with an id above ``after_id``, skipping older loads."""
        if after_id is None:
            return self.loads(spark).read_parquet(STORED_PRODUCTS_SCHEMA)
        paths = self._loads_after(spark, after_id)
        reader = spark.read.schema(STORED_PRODUCTS_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        df = self.read(spark) if paths is None else reader.parquet(*paths)
        return df.filter(col("id") > after_id)

    def last_id(self, spark: SparkSession) -> int:
        """Return the highest id. Only an externally created table with no loads needs a scan."""
        latest = self.loads(spark).latest()
        if latest and latest.facts:
            return latest.facts["last_id"]
        return self.read(spark).agg(F.max("id")).first()[0] or 0

    def append(
        self, df: DataFrame, order: Sequence[str], batch: int | None = None
    ) -> None:
        """Append ``df``, assigning the next ids to its rows sorted by ``order``.

        Uses the next batch number unless ``batch`` is given; a committed ``batch`` is skipped.
        """
        spark = df.sparkSession

        def write_commit(commit: Commit) -> dict[str, int]:
            last_id = self.last_id(spark)
            number_rows(df, [], order, "_number").selectExpr(
                f"{last_id} + _number AS id",
                *LOAD_ROW_SCHEMA.names,
                "convert_timezone('UTC', localtimestamp()) AS create_date",
                "current_user() AS create_user_id",
                *self.lineage,
                *self.partition_by,
            ).write.partitionBy(list(self.partition_by)).parquet(commit.path())
            row_count = spark.read.schema("id BIGINT").parquet(commit.path()).count()
            return {"after_id": last_id, "last_id": last_id + row_count}

        self.loads(spark).commit(write_commit, batch)

    def _loads_after(self, spark: SparkSession, last_id: int) -> list[str] | None:
        """Return load paths with ids above ``last_id``, or None if external data may have any."""
        paths = []
        for commit in self.loads(spark).history():
            if not commit.facts:
                break
            if commit.facts["last_id"] > last_id:
                paths.append(commit.path())
            if commit.facts["after_id"] <= last_id:
                return paths
        return None


@dataclass(frozen=True)
class JdbcTable:
    """A database table, e.g. in SQL Server. The JDBC driver jar must be on Spark's classpath.

    Attributes:
        options: additional options for Spark's JDBC source, such as ``user`` and ``password``.
        split_column: the incrementing id column used to partition reads, or None.
        connections: the maximum number of concurrent connections.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str | None = "id"
    connections: int = 16

    def read(self, spark: SparkSession, after_id: int | None = None) -> DataFrame:
        """Read the table with lowercase column names. Filters are pushed down to the database."""
        read_options = {}
        if column := self.split_column:
            query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.table}"
            lower, upper = self.select(spark, query).first()
            if lower is not None:
                read_options = {
                    "partitionColumn": column,
                    "lowerBound": lower,
                    "upperBound": upper,
                }
        df = self._load(spark, dbtable=self.table, **read_options)
        return df if after_id is None else df.filter(col(self.split_column) > after_id)

    def last_id(self, spark: SparkSession) -> int | None:
        """Query the database for the maximum value of ``split_column``."""
        if self.split_column is None:
            return None
        query = f"SELECT MAX({self.split_column}) AS highest FROM {self.table}"
        return int(self.select(spark, query).first()[0] or 0)

    def select(self, spark: SparkSession, query: str) -> DataFrame:
        """Run a SELECT in the database and read the result over a single connection."""
        return self._load(spark, query=query)

    def append(
        self, df: DataFrame, order: Sequence[str], batch: int | None = None
    ) -> None:
        """Atomically insert ``df`` sorted by ``order``, so that a failed load is safe to retry.

        The executors write to a per-load staging table in parallel. A single transaction then
        copies it into the target table and records ``batch`` in ``<table>_loads``.
        """
        spark = df.sparkSession
        loads_table = f"{self.table}_loads"
        log_statements = []
        if batch is not None:
            self._insert(spark.createDataFrame([], "batch BIGINT"), loads_table)
            if (
                not self._load(spark, dbtable=loads_table)
                .filter(col("batch") == batch)
                .isEmpty()
            ):
                return
            log_statements = [f"INSERT INTO {loads_table} VALUES ({batch:d})"]

        staged_df = number_rows(df, [], order, "place").select(
            *LOAD_ROW_SCHEMA.names, "place"
        )
        staging_table = f"{self.table}_{uuid.uuid4().hex[:12]}"
        self._insert(staged_df.drop("place").limit(0), self.table)
        self._insert(staged_df.limit(0), staging_table)
        try:
            self._insert(staged_df, staging_table)
            self._commit(
                spark, self._copy_statement(spark, staging_table), *log_statements
            )
        finally:
            self._commit(spark, f"DROP TABLE {staging_table}")

    def _insert(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to ``table``, which Spark creates if it does not exist."""
        df.write.format("jdbc").mode("append").options(
            **self._settings(), dbtable=table
        ).save()

    def _copy_statement(self, spark: SparkSession, staging_table: str) -> str:
        quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier
        target_df = (
            spark.read.format("jdbc")
            .options(**self._settings(), dbtable=self.table)
            .load()
        )
        target_names = {name.lower(): name for name in target_df.columns}
        target_cols = ", ".join(
            quote(target_names[name]) for name in LOAD_ROW_SCHEMA.names
        )
        source_cols = ", ".join(map(quote, LOAD_ROW_SCHEMA.names))
        select_sql = (
            f"SELECT {source_cols} FROM {staging_table} ORDER BY {quote('place')}"
        )
        return f"INSERT INTO {self.table} ({target_cols}) {select_sql}"

    def _commit(self, spark: SparkSession, *statements: str) -> None:
        """Run statements in a single transaction, which Spark's JDBC source does not support."""
        properties = spark._jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, str(value))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _load(self, spark: SparkSession, **read_options: object) -> DataFrame:
        df = (
            spark.read.format("jdbc").options(**self._settings(), **read_options).load()
        )
        return df.toDF(*(name.lower() for name in df.columns))

    def _settings(self) -> dict[str, object]:
        defaults = {
            "numPartitions": self.connections,
            "fetchsize": 10_000,
            "batchsize": 10_000,
        }
        return {**defaults, **self.options, "url": self.url}
