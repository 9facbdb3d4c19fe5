"""Parquet datasets bucketed and sorted by a key, so joins on that key do not shuffle them.

Spark only reads bucketing metadata from its catalog. Each dataset is therefore registered under a
unique table name in the current database, only while writing it or planning a read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfspark.session import settings_applied
from shelfspark.storage import file_size, qualify_path

# Discover partitions from the file system so the plan stays valid after the table is dropped. The
# setting is session-wide, so a lock guards changing and restoring it.
_OWN_LISTING = {"spark.sql.hive.manageFilesourcePartitions": "false"}
_PLANNING_TURN = Lock()

# Minimum input size to justify another bucket, since each bucket adds a file to every partition.
_LEAST_BYTES_PER_BUCKET = 32 * 2**20


def bucket_count(source: DataFrame) -> int:
    """Choose a bucket count for ``source``: enough to use all cores, or fewer for small inputs.

    The count divides the shuffle partition count, so each shuffle partition maps to one bucket.
    """
    spark = source.sparkSession
    files = source.inputFiles()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_buckets = min(spark.sparkContext.defaultParallelism, num_partitions)
    if 0 < len(files) < min_buckets:
        total_bytes = sum(file_size(spark, file) for file in files)
        min_buckets = min(min_buckets, 1 + total_bytes // _LEAST_BYTES_PER_BUCKET)
    return next(
        n for n in range(min_buckets, num_partitions + 1) if num_partitions % n == 0
    )


@dataclass(frozen=True)
class Bucketing:
    """Bucketing spec: ``count`` buckets on column ``key``, partitioned by column ``partition``."""

    key: str
    count: int
    partition: str

    def write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` to a new folder. Repartition it by ``key`` first to limit the file count."""
        writer = df.write.partitionBy(self.partition).bucketBy(self.count, self.key)
        with _temp_table_name(df.sparkSession) as name:
            path = qualify_path(df.sparkSession, folder)
            writer.sortBy(self.key).saveAsTable(name, "parquet", path=path)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a dataset created by ``write`` as a bucketed table."""
        escaped_path = "".join(
            rf"\U{ord(char):08x}" for char in qualify_path(spark, folder)
        )
        with _PLANNING_TURN, settings_applied(spark, _OWN_LISTING), _temp_table_name(
            spark
        ) as name:
            spark.sql(f"""
                CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet
                PARTITIONED BY ({self.partition})
                CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS
                LOCATION '{escaped_path}'
            """)
            return spark.table(name).select(*schema.names)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External tables keep their files."""
    name = f"shelfspark_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
