"""How people come to buy: the time from interest to purchase, and their visits.

Both jobs first fold the log to one row per key and hour.  That shrinks repeated
actions before any shuffle, and bounds what a window sorts for one key by the hours
of the log, however busy the user or item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import KEY, hours_between
from .activity import BEHAVIORS

#: A longer pause between two actions ends a visit.
VISIT_GAP_HOURS = 6


def purchase_delays(log: DataFrame) -> DataFrame:
    """Per behavior (click, favorite, cart) and delay in hours, the purchases that
    came so long after the last such action on the same candidate.

    ``delay_hours`` is null for purchases without one.  ``share_within`` is the share
    of all purchases with at most that delay.
    """
    leads = {code: name for name, code in BEHAVIORS.items() if name != "buys"}
    hours = log.groupBy(*KEY, "ts").agg(
        F.count_if(F.col("behavior") == BEHAVIORS["buys"]).alias("buys"),
        *[F.max(F.col("behavior") == code).alias(name) for code, name in leads.items()])
    so_far = Window.partitionBy(*KEY).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    delays = [F.struct(F.lit(code).alias("behavior"), hours_between(
        F.max(F.when(F.col(name), F.col("ts"))).over(so_far), F.col("ts")).alias("delay_hours"))
        for code, name in leads.items()]
    found = hours.select("buys", F.array(*delays).alias("delays")).where("buys > 0").select(
        "buys", F.inline("delays")).groupBy("behavior", "delay_hours").agg(F.sum("buys").alias("buys"))
    # At most one row per behavior and hour of the log is left.
    of_behavior = Window.partitionBy("behavior")
    known = F.sum(F.when(F.col("delay_hours").isNotNull(), F.col("buys"))).over(of_behavior.orderBy("delay_hours"))
    share = F.when(F.col("delay_hours").isNotNull(), known / F.sum("buys").over(of_behavior))
    return found.select("behavior", "delay_hours", "buys", share.alias("share_within"))


def visit_sessions(log: DataFrame, gap_hours: int = VISIT_GAP_HOURS) -> DataFrame:
    """Each user's visits in time order, with their actions, distinct items and
    purchases.  ``visits_since_buy`` counts the visits since the last one with a
    purchase, or since the user's first."""
    touched = log.groupBy("user_id", "ts", "item_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(F.col("behavior") == BEHAVIORS["buys"]).alias("buys"))
    in_time = Window.partitionBy("user_id").orderBy("ts")
    pause = hours_between(F.lag("ts").over(in_time), F.col("ts"))
    hours = touched.select("user_id", "ts").distinct().withColumn(
        "opens", F.coalesce(pause > gap_hours, F.lit(True)).cast("long"))
    visits = hours.select("user_id", "ts", F.sum("opens").over(in_time).alias("visit"))
    items = touched.join(visits, ["user_id", "ts"]).groupBy("user_id", "visit", "item_id").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.sum("actions").alias("actions"),
        F.sum("buys").alias("buys"))
    whole = items.groupBy("user_id", "visit").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("actions").alias("actions"),
        F.count(F.lit(1)).alias("items"), F.sum("buys").alias("buys"))
    earlier = Window.partitionBy("user_id").orderBy("visit").rowsBetween(Window.unboundedPreceding, -1)
    last_buy = F.max(F.when(F.col("buys") > 0, F.col("visit"))).over(earlier)
    return whole.withColumn("visits_since_buy", F.col("visit") - 1 - F.coalesce(last_buy, F.lit(0)))
