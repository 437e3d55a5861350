"""Intermediate results, written to the shared folder that ``spark.checkpoint.dir`` names.

A snapshot survives the loss of executors and ends a plan's lineage. Being Parquet, it can also
be read in part, and its true size tells Spark whether it is small enough to broadcast.
"""

import re
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from crosstally import files

# Snapshot directories created by this process. Cleanup only ever deletes these.
_created_dirs: set[str] = set()
_snapshot_dirs: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    app_dir = f"crosstally-{spark.sparkContext.applicationId}"
    return f"{_shared_dir(spark).rstrip('/')}/{app_dir}/{purpose}-{uuid.uuid4().hex}"


def _shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crosstally-"))
    return sc.getCheckpointDir()


def snapshot(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a DataFrame that reads the result."""
    spark = rows.sparkSession
    path = new_scratch_dir(spark, "snapshot")
    rows.write.parquet(path, mode="errorifexists")
    snapshot_df = spark.read.schema(rows.schema).parquet(path)
    _created_dirs.add(path)
    _snapshot_dirs[snapshot_df] = path
    return snapshot_df


def measured_snapshot(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Return a snapshot and the value of the aggregate ``measure``, observed during the write."""
    observation = Observation()
    snapshot_df = snapshot(rows.observe(observation, measure.alias("measure")))
    return snapshot_df, observation.get["measure"]


def release_snapshots(*snapshots: DataFrame) -> None:
    """Delete snapshots that are no longer needed, ignoring DataFrames that are not snapshots."""
    for df in snapshots:
        if _snapshot_dirs.get(df) in _created_dirs:
            _remove(df.sparkSession, _snapshot_dirs[df])


def _remove(spark: SparkSession, path: str) -> None:
    _created_dirs.remove(path)
    files.remove_folder(spark, path)


@contextmanager
def temporary_snapshots(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every snapshot this process created while the context was active.

    A job's result may still depend on them, so write or collect it inside the block.
    """
    existing_dirs = set(_created_dirs)
    try:
        yield
    finally:
        for path in _created_dirs - existing_dirs:
            _remove(spark, path)
