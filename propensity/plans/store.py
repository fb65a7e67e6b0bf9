"""Persisted steps: write a result once and reuse it on later runs.

A step's output counts as finished only when its ``_SUCCESS`` marker exists
(Spark's output committer writes it last), so a job stopped midway redoes that
step on restart and skips the steps before it.  Paths go through the Hadoop
file system of the session, so the same code works on local disk, HDFS or an
object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import work_root


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI the file system reports."""
    fs, hpath = _fs_path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def children(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it doesn't exist."""
    fs, hpath = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def finished(spark: SparkSession, path: str) -> bool:
    """True when a Parquet or text output at ``path`` was fully committed."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def parquet_step(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read ``path`` if a previous run finished it, else build, write, read."""
    if not finished(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def mark_finished(spark: SparkSession, path: str) -> None:
    """Record that a multi-part output (such as a saved model, whose parts are
    written one after another) is complete."""
    spark.createDataFrame([("done",)], "status string").write.mode("overwrite").text(path)


def new_scratch(spark: SparkSession) -> str:
    """A fresh folder name for one job's intermediate tables."""
    return f"{work_root(spark)}/intermediate/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, scratch: str | None = None) -> DataFrame:
    """Write an intermediate table once and continue from the stored copy.

    Parquet rather than an RDD checkpoint: later readers prune columns and
    push filters into the stored copy, and the lineage ends at the write, so
    a lost executor costs a re-read, not a recompute.  Tables go below
    ``scratch`` (a fresh folder per call when not given).
    """
    spark = df.sparkSession
    path = f"{scratch or new_scratch(spark)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created (its scratch area)."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)
