"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and gives the planner accurate size
statistics, so it is broadcast exactly when it is small enough.
"""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chartlake.session import configured, is_single_process
from chartlake.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE_SETTING = "spark.chartlake.scratchScope"


def scratch_root(spark: SparkSession) -> Location:
    """Return the shared scratch folder. Only local mode can fall back to a temporary folder."""
    if scope := spark.conf.get(_SCOPE_SETTING, None):
        return Location(spark, scope)
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = _local_scratch_folder()
    return Location(spark, folder) / f"chartlake-{context.applicationId}"


@cache
def _local_scratch_folder() -> str:
    folder = tempfile.TemporaryDirectory(
        prefix="chartlake-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return folder.name


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique scratch location for data that a returned DataFrame still needs to read."""
    return scratch_root(spark).unique_child(label)


def temporary_folder(
    spark: SparkSession, label: str
) -> AbstractContextManager[Location]:
    """Return a context manager for a unique scratch location that is deleted on exit."""
    return scratch_root(spark).temporary_child(label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate data on exit. Save or consume results before it ends."""
    with temporary_folder(spark, "scope") as folder, configured(
        spark, _SCOPE_SETTING, folder.uri
    ):
        yield


def materialize(rows: DataFrame, parent: Location | None = None) -> DataFrame:
    """Write `rows` to Parquet under `parent` (default: the scratch root) and read them back."""
    folder = (parent or scratch_root(rows.sparkSession)).unique_child("rows")
    rows.write.parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.pattern)


def materialize_with_metric(
    rows: DataFrame, metric: Column, parent: Location | None = None
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and evaluate the aggregate `metric` in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, metric.alias("measure")), parent
    )
    return materialized, observation.get["measure"]
