"""Spark session configuration for scanning and parsing large, highly compressed page bodies."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static settings that must be set before the session starts.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Streaming queries checkpoint in every micro-batch; clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run generates several hundred classes and reuses many; the default cache size is 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even at the cost of an extra shuffle: one shop can dominate the data.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Markup compresses about 10x, so even small files are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Bodies reach hundreds of kilobytes; the default of 4,096 rows would need gigabytes per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

# Python workers hold several copies of each Arrow batch, and document batches can reach 64 MB.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# The default 4 MB file open cost would create a task for every few kilobyte-sized files.
SMALL_FILE_CONF = {"spark.sql.files.openCostInBytes": "64k"}


def build_session(
    app_name: str = "shelfspark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session. ``settings`` and the cluster configuration override ``SQL_DEFAULTS``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_CONF, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply ``defaults`` for keys that are not already set on the session."""
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return settings_applied(spark, missing_settings)


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], None]], most: int = 6
) -> None:
    """Run independent steps on up to ``most`` threads so small jobs keep the cluster busy."""
    with ThreadPoolExecutor(max_workers=most) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]:
            future.result()
