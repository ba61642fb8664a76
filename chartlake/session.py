"""Spark session setup for the CLI."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A raw body can reach 0.5 MB, so the default of 4,096 rows could exhaust a task's memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state on disk so it can grow beyond executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reduce per-query overhead, since each run executes many queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a tuned Spark session. The tuning affects performance only, not results.

    Sizing (executors, memory, shuffle partitions) and `spark.checkpoint.dir` are left to the
    cluster's own configuration or to `settings`.
    """
    builder = SparkSession.builder.appName("chartlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a Spark setting for the duration of a `with` block."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's files and memory."""
    return spark.sparkContext.master.split("[")[0] == "local"
