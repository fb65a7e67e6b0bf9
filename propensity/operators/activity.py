"""Hour-grain activity, from which every feature of a period is built.

The log's rows are dealt by user and item once.  Everything that is counted per
candidate and hour, per candidate, or per user and item then comes from the same
task, so no wider row is ever shuffled for it.  A period is a filter on the hour
plus its own offset and age columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import KEY, hours_between, known_geohash, ts_literal
from ..periods import LOG_ORIGIN, Period

BEHAVIORS = {"clicks": 1, "favorites": 2, "carts": 3, "buys": 4}
COUNT_COLUMNS = ["n_events"] + [f"n_{b}" for b in BEHAVIORS]
# Rows that one task of a deal holds, about.
ROWS_PER_TASK = 250_000


def _hour_of(ts: str = "ts") -> F.Column:
    return hours_between(ts_literal(LOG_ORIGIN), F.col(ts))


def hour_number(value: dt.datetime) -> int:
    """Whole hours from the log origin to ``value``."""
    return int((value - LOG_ORIGIN).total_seconds() // 3600)


def span(periods: Iterable[Period]) -> tuple[dt.datetime, dt.datetime]:
    periods = list(periods)
    return min(p.begin for p in periods), max(p.end for p in periods)


def _in_range(log: DataFrame, begin: dt.datetime, end: dt.datetime) -> DataFrame:
    return log.filter((F.col("ts") >= ts_literal(begin)) & (F.col("ts") < ts_literal(end)))


def deal(rows: DataFrame) -> DataFrame:
    """``rows`` with those of one user and item in the same task.

    The rows are counted first, so that a task's memory doesn't grow with the log.  Spark
    would merge tasks by their compressed size, and actions compress to a few bytes each."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
    return rows.repartition(tasks, "user_id", "item_id")


def hourly_activity(log: DataFrame, begin: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per (candidate, hour) in ``[begin, end)``: action counts per behavior and the
    greatest known geohash.

    ``log`` must already have the excluded days removed."""
    rows = _in_range(log, begin, end).select(
        *KEY, _hour_of().alias("hour"), "behavior", known_geohash("geohash").alias("geohash"))
    return deal(rows).groupBy(*KEY, "hour").agg(
        F.count(F.lit(1)).alias("n_events"), F.max("geohash").alias("geohash"),
        *[F.count_if(F.col("behavior") == F.lit(code)).alias(f"n_{name}")
          for name, code in BEHAVIORS.items()])


def located_activity(log: DataFrame, begin: dt.datetime, end: dt.datetime) -> DataFrame:
    """The actions in ``[begin, end)`` with a known geohash, each counting ``n`` = 1."""
    rows = _in_range(log, begin, end).select(
        *KEY, _hour_of().alias("hour"), known_geohash("geohash").alias("geohash"), F.lit(1).cast("bigint").alias("n"))
    return rows.filter(F.col("geohash").isNotNull())


def for_period(activity: DataFrame, period: Period) -> DataFrame:
    """The rows of an hour-grain table inside the period's window, with
    ``offset`` (hours since the window start) and ``age`` (hours to its end)."""
    first, stop = hour_number(period.begin), hour_number(period.end)
    inside = activity.filter((F.col("hour") >= F.lit(first)) & (F.col("hour") < F.lit(stop)))
    return inside.withColumn("offset", F.col("hour") - F.lit(first)) \
        .withColumn("age", F.lit(stop) - F.col("hour"))


class Activity:
    """Hour-grain tables over the span of a set of periods."""

    def __init__(self, log: DataFrame, periods: Iterable[Period]):
        self._log = log
        self.begin, self.end = span(periods)

    @cached_property
    def hourly(self) -> DataFrame:
        return hourly_activity(self._log, self.begin, self.end)

    @cached_property
    def located(self) -> DataFrame:
        return located_activity(self._log, self.begin, self.end)
