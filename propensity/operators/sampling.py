"""Class balance and reproducible down-sampling of negatives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import SAMPLING_SEED, sampling_draw
from .labels import in_catalog


def class_balance(labelled: DataFrame, rate: int) -> DataFrame:
    """One row: positives, negatives and the negative keep fraction
    ``min(1, positives * rate / negatives)`` (null with no negatives)."""
    counts = labelled.agg(F.count_if(F.col("label") == 1.0).alias("positives"),
                          F.count_if(F.col("label") == 0.0).alias("negatives"))
    # least() skips nulls, so the no-negatives case is spelled out.
    fraction = F.when(F.col("negatives") > 0, F.least(
        F.lit(1.0), (F.col("positives") * F.lit(rate)).cast("double")
        / F.col("negatives").cast("double")))
    return counts.select("positives", "negatives", fraction.alias("fraction"))


def downsample_negatives(labelled: DataFrame, rate: int, seed: int = SAMPLING_SEED) -> DataFrame:
    """All positives plus each negative whose key draw falls below the keep
    fraction.  The draw is a hash of the key, so the sample is the same on
    every run and every partitioning; the ratio holds in expectation.

    The balance is a one-row aggregate, joined to every row by broadcast.
    ``labelled`` is read twice for it, so sample bare keys before joining
    features to them.
    """
    balance = F.broadcast(class_balance(labelled, rate).select("fraction"))
    keep = (F.col("label") == 1.0) | (
        (F.col("label") == 0.0) & (sampling_draw(seed) < F.coalesce(F.col("fraction"), F.lit(0.0))))
    return labelled.crossJoin(balance).filter(keep).drop("fraction")


def downsample_in_catalog(labelled: DataFrame, catalog: DataFrame, rate: int,
                          seed: int = SAMPLING_SEED) -> DataFrame:
    """Restrict to catalog items first, then sample with the fraction
    recomputed on that subset."""
    return downsample_negatives(in_catalog(labelled, catalog), rate, seed)
