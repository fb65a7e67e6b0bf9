"""Positions in a global order, without a task that sees every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans import store

# ``monotonically_increasing_id`` holds the partition above this bit and the row's place below it.
_PLACE_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "rank",
                totals: dict[str, Column] | None = None) -> DataFrame:
    """``df`` with each row's 1-based position in ``order`` and running ``totals``
    (name to a value that is summed up to and including the row).

    Rows are dealt out by ranges of the order, sorted and stored.  Each range is
    then numbered by itself and shifted by the sizes and sums of the ranges before
    it, which are one small row a range.  ``order`` should tell all rows apart.
    """
    totals = totals or {}
    parts = df.select("*", *[v.alias(f"_add_{n}") for n, v in totals.items()]) \
        .repartitionByRange(*order).sortWithinPartitions(*order)
    stored = store.materialize(parts.withColumn("_id", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("_id", _PLACE_BITS)
    stored = stored.withColumn("_part", part)
    sums = {name: F.count(F.lit(1))} | {n: F.sum(f"_add_{n}") for n in totals}
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = stored.groupBy("_part").agg(*[s.alias(f"_sum_{n}") for n, s in sums.items()]).select(
        "_part", *[F.coalesce(F.sum(f"_sum_{n}").over(earlier), F.lit(0)).alias(f"_before_{n}") for n in sums])
    place = F.col("_id").bitwiseAND((1 << _PLACE_BITS) - 1) + 1
    within = Window.partitionBy("_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, 0)
    running = [(F.sum(f"_add_{n}").over(within) + F.col(f"_before_{n}")).alias(n) for n in totals]
    # As many rows as there are ranges: a few bytes for each task of the stage before.
    return stored.join(F.broadcast(shifts), "_part").select(
        *[c for c in df.columns if c != name and c not in totals],
        (place + F.col(f"_before_{name}")).alias(name), *running)
