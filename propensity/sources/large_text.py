"""Ingest of a log delivered as one large text file, read by many tasks.

Spark cuts the file into splits at line feeds.  A first pass over the file counts the
lines of each split; their running sum gives every line its number in the file,
however the file was cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans import store
from . import text_ingest


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of one uncompressed UTF-8 text file as ``(line_no, line)``, numbered
    from 1.  Only a line feed ends a line; text after the last one is a line
    unless it is empty."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("id"))
    earlier = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # One row per split of the file.
    splits = lines.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).select(
        "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(F.broadcast(splits), "split").select(
        (F.col("id") + F.col("shift")).alias("line_no"), F.col("value").alias("line"))


def load_behavior_file(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Loads a behaviour log from one text file and returns its typed rows.

    ``target`` receives one table, written once: ``quarantined=false`` holds the typed
    rows, ``quarantined=true`` the malformed lines as ``line_no`` and ``text``.  A load
    that was stopped leaves no success marker and is done again from the start.
    """
    def build() -> DataFrame:
        return text_ingest.mark_behavior_lines(read_numbered_lines(spark, path).withColumn("file", F.lit(path))).select(
            "line_no", *[F.when(F.col("good"), F.col(c)).alias(c) for c in text_ingest.BEHAVIOR_COLUMNS],
            F.when(~F.col("good"), F.col("line")).alias("text"), (~F.col("good")).alias("quarantined"))

    if not store.finished(spark, target):
        build().write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            "quarantined").parquet(target)
    columns = text_ingest.BEHAVIOR_SCHEMA.split(", file")[0]
    rows = spark.read.schema(f"line_no bigint, {columns}, text string, quarantined boolean").parquet(target)
    return rows.where("NOT quarantined").select("line_no", *text_ingest.BEHAVIOR_COLUMNS)
