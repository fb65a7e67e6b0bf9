"""Column expressions shared by the operators; all are JVM built-ins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY = ["user_id", "item_id", "category"]

# Characters of a geohash that make up its region.
REGION_LENGTH = 5


def known_geohash(col: str | Column = "geohash") -> Column:
    """The geohash, or null when unknown (null or empty text)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def region(col: str | Column = "geohash") -> Column:
    """First five characters of a known geohash (the whole of a shorter one)."""
    return F.substring(known_geohash(col), 1, REGION_LENGTH)


def key_text(*cols: str) -> Column:
    """The candidate key as text, ``user_item_category`` in decimal; ranking
    ties are broken on this string."""
    return F.concat_ws("_", *[F.col(c).cast("string") for c in (cols or KEY)])


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` on the real calendar."""
    return F.timestamp_diff("HOUR", start, end)


def ts_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal.  Built from text so that neither the
    session nor the process time zone can shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def on_day(ts: Column, day: dt.date) -> Column:
    """``ts`` falls on calendar day ``day``; written as a range so that the
    predicate reaches the Parquet scan."""
    start = day_start(day)
    return (ts >= ts_literal(start)) & (ts < ts_literal(start + dt.timedelta(days=1)))


SAMPLING_SEED = 42


def sampling_draw(seed: int = SAMPLING_SEED) -> Column:
    """A reproducible uniform draw in [0, 1) per candidate key.

    The first 8 hex digits of md5('seed_user_item_category') read as an
    unsigned 32-bit integer, divided by 2^32.
    """
    text = F.concat_ws("_", F.lit(str(seed)), *[F.col(c).cast("string") for c in KEY])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
