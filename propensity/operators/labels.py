"""Catalog membership and next-day purchase labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import KEY, on_day
from ..periods import Period


def catalog_items(catalog: DataFrame) -> DataFrame:
    """Distinct item ids that may be recommended."""
    return catalog.select("item_id").distinct()


def purchase_labels(actions: DataFrame, period: Period) -> DataFrame:
    """Distinct keys bought on the period's label day, over the whole log.

    Empty when the period has no label day (the live period).
    """
    if period.label_day is None:
        return actions.select(*KEY).limit(0)
    buys = actions.filter((F.col("behavior") == 4) & on_day(F.col("ts"), period.label_day))
    return buys.select(*KEY).distinct()


def in_catalog(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose item is in the catalog; a semi-join, so repeated catalog rows
    add no copies.  Only the catalog's items are held in memory: no task sorts the
    rows of a hot item."""
    return keys.join(catalog_items(catalog).hint("shuffle_hash"), "item_id", "left_semi").select(*keys.columns)


def candidates_in_catalog(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Candidates that may be ranked: those whose item is in the catalog."""
    return in_catalog(candidates, catalog).select(*KEY)


def labels_in_catalog(labels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Purchase labels of catalog items: the recall denominator."""
    return in_catalog(labels, catalog).select(*KEY)


def attach_labels(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Label 1.0 where exactly the candidate's key was bought, else 0.0."""
    marked = labels.select(*KEY, F.lit(1.0).alias("label"))
    return (candidates.join(marked, KEY, "left")
            .select(*[c for c in candidates.columns if c != "label"],
                    F.coalesce(F.col("label"), F.lit(0.0)).alias("label")))


def label_summary(summary: DataFrame, labels: DataFrame) -> DataFrame:
    """``attach_labels`` for the wide candidate summary, which lies dealt by user and item.

    A pair's bought categories come as one array, so the summary meets them where it
    lies and isn't shuffled by the whole key."""
    bought = labels.groupBy("user_id", "item_id").agg(F.collect_set("category").alias("bought"))
    label = F.when(F.array_contains("bought", F.col("category")), 1.0).otherwise(0.0)
    return summary.join(bought, ["user_id", "item_id"], "left").select(*summary.columns, label.alias("label"))
