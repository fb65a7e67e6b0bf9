"""Items that the same people bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans import store
from .labels import catalog_items


def also_bought(window: DataFrame, catalog: DataFrame, keep: int = 10) -> DataFrame:
    """Per bought item, the ``keep`` other catalog items most alike in their buyers.

    Likeness is the share of common buyers among the buyers of either item; ties go to the
    smaller id.  Items with exactly the same buyers have the same list but for
    themselves, so they are compared as one group.  Most items have a single buyer: however
    many of them one account bought, they are one group, and pairs only form between groups.
    """
    scratch = store.new_scratch(window.sparkSession)
    buys = store.materialize(window.where("behavior = 4").select("item_id", "user_id").distinct(), "buys", scratch)

    # Two sums over independent hashes stand for the set of buyers, however large it is.
    buyers = buys.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("buyers"), *[F.sum(F.xxhash64(F.lit(i), "user_id").cast("decimal(38,0)")).alias(f"code{i}")
                                             for i in range(2)])
    same = ["buyers", "code0", "code1"]
    groups = buyers.groupBy(*same).agg(F.min("item_id").alias("group"))
    items = store.materialize(buyers.join(groups, same).select("item_id", "group", "buyers"), "items", scratch)

    # One item more than asked for, because an item is not on its own list.
    offered = items.join(catalog_items(catalog), "item_id", "left_semi").withColumn(
        "place", F.row_number().over(Window.partitionBy("group").orderBy("item_id"))).where(F.col("place") <= keep + 1)
    offered = store.materialize(offered.select(F.col("group").alias("other"), F.col("item_id").alias("also_item_id")),
                                "offered", scratch)

    group_buys = buys.join(items.where(F.col("item_id") == F.col("group")), "item_id").select("group", "buyers", "user_id")
    others = group_buys.withColumnsRenamed({"group": "other", "buyers": "other_buyers"}).join(
        offered.select("other").distinct(), "other", "left_semi")
    pairs = group_buys.join(others, "user_id").groupBy("group", "other", "buyers", "other_buyers").agg(
        F.count(F.lit(1)).alias("common_buyers"))
    alike = pairs.select("group", "other", "common_buyers", (
        F.col("common_buyers") / (F.col("buyers") + F.col("other_buyers") - F.col("common_buyers"))).alias("similarity"))

    order = [F.col("similarity").desc(), F.col("also_item_id")]
    best = alike.join(offered, "other").withColumn(
        "place", F.row_number().over(Window.partitionBy("group").orderBy(*order))).where(F.col("place") <= keep + 1)
    listed = items.select("item_id", "group").join(best, "group").where("item_id <> also_item_id")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("place"))
    return listed.withColumn("rank", rank).where(F.col("rank") <= keep).select(
        "item_id", "rank", "also_item_id", "common_buyers", "similarity")
