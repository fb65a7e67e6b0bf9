"""Readers for the typed input tables.

Every reader projects and casts to the documented schema so that later
operators can rely on column names and types; Parquet column pruning and
filter pushdown still apply because the casts are no-ops on typed files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..periods import Period, periods_from_table

ACTION_COLUMNS = ["user_id", "item_id", "behavior", "geohash", "category", "ts", "loaded_at"]


def read_actions(spark: SparkSession, path: str) -> DataFrame:
    """The behaviour log: one row per user action, repeats being real actions."""
    df = spark.read.parquet(path)
    cols = [
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("item_id").cast("bigint").alias("item_id"),
        F.col("behavior").cast("int").alias("behavior"),
        F.col("geohash").cast("string").alias("geohash"),
        F.col("category").cast("bigint").alias("category"),
        F.col("ts").cast("timestamp_ntz").alias("ts"),
    ]
    if "loaded_at" in df.columns:
        cols.append(F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"))
    return df.select(*cols)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The recommendable-item catalog: one row per known item location."""
    return spark.read.parquet(path).select(
        F.col("item_id").cast("bigint").alias("item_id"),
        F.col("geohash").cast("string").alias("geohash"),
        F.col("category").cast("bigint").alias("category"),
    )


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered text files as (file, line_no, line) rows."""
    return spark.read.parquet(path).select(
        F.col("file").cast("string"), F.col("line_no").cast("bigint"),
        F.col("line").cast("string"))


def read_periods(spark: SparkSession, path: str) -> dict[str, Period]:
    return periods_from_table(spark.read.parquet(path))


@dataclass
class Inputs:
    """The inputs of one run: log, catalog and evaluation periods."""

    actions: DataFrame
    catalog: DataFrame
    periods: dict[str, Period]

    def period(self, name: str) -> Period:
        return self.periods[name]


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Open ``actions``, ``catalog`` and ``periods`` Parquet tables in a folder."""
    base = data_dir.rstrip("/")
    return Inputs(
        actions=read_actions(spark, f"{base}/actions.parquet"),
        catalog=read_catalog(spark, f"{base}/catalog.parquet"),
        periods=read_periods(spark, f"{base}/periods.parquet"),
    )
