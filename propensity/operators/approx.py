"""Approximate distinct counts for cheap scans of skewed keys.

HyperLogLog sketches (``hll_sketch_agg``) are built per map task and merged,
so a hot item or user costs one small sketch per task instead of a shuffle of
its distinct (entity, value) pairs.  Small cardinalities are held as exact
coupon lists inside the sketch, so counts up to a few hundred come back
exact; larger ones carry about 1% relative error at the default precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's register count: 2^14 registers give about 0.8% error.
SKETCH_LG_K = 14
# Counts up to this many are checked by a second, smaller sketch.
SMALL, SMALL_LG_K = 150, 12


def _estimate(value: Column) -> Column:
    """Distinct values.  Two values share a coupon about once in 2^26 pairs and
    then count as one; a second sketch, over other hashes, finds them apart."""
    estimate = lambda v, lg_k: F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k)).cast("double")
    est = estimate(value, SKETCH_LG_K)
    again = estimate(F.when(value.isNotNull(), F.xxhash64(value)), SMALL_LG_K)
    return F.coalesce(F.when(est <= SMALL, F.greatest(est, again)).otherwise(est), F.lit(0.0))


def _at_least_one(estimate: Column, present: Column) -> Column:
    return F.when(present, F.greatest(estimate, F.lit(1.0))).otherwise(estimate)


def approx_item_distinct_users(window: DataFrame) -> DataFrame:
    """Per window item: estimated distinct users overall and in the last 24h."""
    recent = F.col("age") <= F.lit(24)
    agg = window.groupBy("item_id").agg(
        _estimate(F.col("user_id")).alias("all"),
        _estimate(F.when(recent, F.col("user_id"))).alias("recent"),
        F.max(recent.cast("int")).alias("has_recent"))
    return agg.select("item_id",
                      _at_least_one(F.col("all"), F.lit(True)).alias("users_estimate"),
                      _at_least_one(F.col("recent"), F.col("has_recent") == 1)
                      .alias("users_24h_estimate"))


def approx_user_distinct_items(window: DataFrame) -> DataFrame:
    """Per window user: estimated distinct items overall and in the last 5 days."""
    recent = F.col("age") <= F.lit(120)
    agg = window.groupBy("user_id").agg(
        _estimate(F.col("item_id")).alias("all"),
        _estimate(F.when(recent, F.col("item_id"))).alias("recent"),
        F.max(recent.cast("int")).alias("has_recent"))
    return agg.select("user_id",
                      _at_least_one(F.col("all"), F.lit(True)).alias("items_estimate"),
                      _at_least_one(F.col("recent"), F.col("has_recent") == 1)
                      .alias("items_5d_estimate"))
