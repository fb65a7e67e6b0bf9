"""First steps over the behaviour log: drop excluded days, number hours, cut a
period's window and list its candidates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import KEY, hours_between, known_geohash, on_day, ts_literal
from ..periods import LOG_ORIGIN, Period


def exclude_days(actions: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Remove every action dated on one of ``days``; other rows pass unchanged.

    The test is a timestamp range per day rather than ``to_date(ts)``, so the
    Parquet reader skips row groups of the excluded days.
    """
    out = actions
    for day in days:
        out = out.filter(~on_day(F.col("ts"), day))
    return out


def hour_index(actions: DataFrame, origin: dt.datetime = LOG_ORIGIN) -> DataFrame:
    """Add ``hour``: whole hours from ``origin`` to ``ts`` on the real calendar."""
    return actions.withColumn("hour", hours_between(ts_literal(origin), F.col("ts")))


def window_filter(actions: DataFrame, period: Period) -> DataFrame:
    """Rows with ``begin <= ts < end`` (pushed down to the scan)."""
    return actions.filter((F.col("ts") >= ts_literal(period.begin))
                          & (F.col("ts") < ts_literal(period.end)))


def observation_window(actions: DataFrame, period: Period) -> DataFrame:
    """The period's window rows with ``offset`` (hours since begin, from 0) and
    ``age`` (hours to the end, from 1); unknown geohashes become null.

    ``actions`` must already have the excluded days removed.
    """
    rows = window_filter(actions, period)
    offset = hours_between(ts_literal(period.begin), F.col("ts"))
    return rows.select(
        "user_id", "item_id", "behavior", known_geohash("geohash").alias("geohash"),
        "category", "ts", offset.alias("offset"),
        (F.lit(period.hours) - offset).alias("age"))


def candidate_pairs(window: DataFrame) -> DataFrame:
    """Distinct (user, item, category) keys with at least one window row."""
    return window.select(*KEY).distinct()
