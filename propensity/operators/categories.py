"""Category features: a category's popularity, a user's interest in it, and an
item's standing among its rivals there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import KEY


def category_features(summary: DataFrame) -> DataFrame:
    """One row per candidate of the candidate summary (``events`` and ``buys`` of each).

    Everything rolls up from the summary, so a category that holds most of the log is
    combined in each map task.  An item's rank needs only how many items of its category
    have each purchase count.  No window sorts a category's items.
    """
    users = summary.groupBy("category", "user_id").agg(
        F.sum("events").alias("uc_events"), F.sum("buys").alias("uc_buys"), F.count(F.lit(1)).alias("uc_items"))
    totals = users.groupBy("category").agg(
        F.sum("uc_events").alias("c_events"), F.sum("uc_buys").alias("c_buys"), F.count(F.lit(1)).alias("c_users"))
    items = summary.groupBy("category", "item_id").agg(
        F.sum("events").alias("item_events"), F.sum("buys").alias("item_buys"))
    better = Window.partitionBy("category").orderBy(F.col("item_buys").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = items.groupBy("category", "item_buys").agg(F.count(F.lit(1)).alias("items")).select(
        "category", "item_buys", (F.coalesce(F.sum("items").over(better), F.lit(0)) + 1).alias("ic_buy_rank"))
    standing = items.join(ranks, ["category", "item_buys"]).join(totals, "category").withColumn(
        "ic_event_share", F.col("item_events") / F.col("c_events"))
    return (summary.select(*KEY, "events").join(standing, ["category", "item_id"]).join(users, ["category", "user_id"])
            .select(*KEY, "c_events", "c_buys", "c_users", "uc_events", "uc_buys", "uc_items", "ic_event_share",
                    "ic_buy_rank", (F.col("events") / F.col("uc_events")).alias("uic_event_share")))
