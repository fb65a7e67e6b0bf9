"""Running totals over the behaviour log read as a stream in landing order.

Each micro-batch is summed up by itself and merged into a stored keyed table, so a row
that lands days late updates its key, and no state outlives the batch outside that
table.  A micro-batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import KEY
from ..operators.prepare import exclude_days
from ..plans.keyed_table import KeyedTable
from ..sources.tables import ACTION_COLUMNS
from .ingest import ANY_AGE

ACTIONS_SCHEMA = ("user_id bigint, item_id bigint, behavior int, geohash string, "
                  "category bigint, ts timestamp_ntz, loaded_at timestamp_ntz")

Update = Callable[[DataFrame, int], None]


def actions_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet action files landing below ``landing_dir``, oldest first."""
    return (spark.readStream.schema(ACTIONS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", True).option("maxFileAge", ANY_AGE).parquet(landing_dir)
            .select(*ACTION_COLUMNS))


def pair_totals(spark: SparkSession, path: str) -> KeyedTable:
    """Totals of each candidate."""
    counts = ["events", "buys", "favorites", "carts"]
    schema = ", ".join(f"{c} bigint" for c in [*KEY, *counts]) + ", last_ts timestamp_ntz"
    return KeyedTable(spark, path, schema, KEY, dict.fromkeys(counts, F.sum) | {"last_ts": F.max})


def update_pair_totals(table: KeyedTable, excluded: Iterable[dt.date]) -> Update:
    """Adds each micro-batch to the totals, the excluded days skipped."""
    excluded = list(excluded)

    def update(batch: DataFrame, batch_id: int) -> None:
        table.upsert(exclude_days(batch, excluded).groupBy(*KEY).agg(
            F.count(F.lit(1)).alias("events"), F.count_if(F.col("behavior") == 4).alias("buys"),
            F.count_if(F.col("behavior") == 2).alias("favorites"),
            F.count_if(F.col("behavior") == 3).alias("carts"), F.max("ts").alias("last_ts")), batch_id)

    return update


def hourly_counts(spark: SparkSession, path: str) -> tuple[KeyedTable, KeyedTable]:
    """Actions and distinct users of each hour and behavior, and the table of who was
    seen in which hour that keeps the users exact."""
    seen = KeyedTable(spark, f"{path}/seen", "hour timestamp_ntz, behavior int, user_id bigint, batch bigint",
                      ["hour", "behavior", "user_id"], {"batch": F.min})
    hours = KeyedTable(spark, f"{path}/hours", "hour timestamp_ntz, behavior int, actions bigint, users bigint",
                       ["hour", "behavior"], {"actions": F.sum, "users": F.sum})
    return hours, seen


def update_hourly_counts(hours: KeyedTable, seen: KeyedTable) -> Update:
    """Adds each micro-batch to its hours, however late it lands.  A user counts for an
    hour in the batch that brings the first such action."""

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("ts").alias("hour"), "behavior", "user_id")
        seen.upsert(rows.distinct().withColumn("batch", F.lit(batch_id).cast("long")), batch_id)
        new = seen.written(batch_id).where(F.col("batch") == batch_id).groupBy("hour", "behavior").agg(
            F.lit(0).cast("long").alias("actions"), F.count(F.lit(1)).alias("users"))
        actions = rows.groupBy("hour", "behavior").agg(
            F.count(F.lit(1)).alias("actions"), F.lit(0).cast("long").alias("users"))
        hours.upsert(actions.unionByName(new), batch_id)

    return update


def start_updates(stream: DataFrame, update: Update, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Runs ``update`` on every micro-batch, resuming from ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
