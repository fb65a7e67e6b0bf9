"""Longest-common-prefix matching between location strings.

The affinity of a probe string to an item's set of location strings is the
longest prefix the probe shares with any of them.  An item's distinct prefixes
stand in one row, so probes meet their item once, whatever the number of its
locations, and the affinity is the number of the probe's prefixes among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _prefixes(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda n: F.substring(text, F.lit(1), n))


def item_prefixes(targets: DataFrame, item: str = "item_id", target: str = "target") -> DataFrame:
    """Per item with a known target, ``prefixes``: all distinct ones of its targets."""
    known = targets.filter(F.length(target) > 0).groupBy(item).agg(F.collect_set(target).alias("targets"))
    return known.select(item, F.array_distinct(F.flatten(F.transform("targets", _prefixes))).alias("prefixes"))


def shared_prefix(prefixes: Column, probe: Column) -> Column:
    """How many characters ``probe`` has in common with the best of the targets behind
    ``prefixes``; 0 when either is unknown.  Case matters."""
    known = prefixes.isNotNull() & (F.length(probe) > 0)
    return F.when(known, F.size(F.array_intersect(_prefixes(probe), prefixes))).otherwise(0).cast("bigint")


def prefix_affinity(probes: DataFrame, targets: DataFrame, item: str = "item_id",
                    probe: str = "probe", target: str = "target") -> DataFrame:
    """Best common-prefix length of each distinct (item, probe) against the
    item's targets: ``(item, probe, affinity)``, only for probes sharing at least
    one character with some target."""
    joined = probes.select(item, probe).distinct().join(item_prefixes(targets, item, target), item)
    return joined.select(item, probe, shared_prefix(F.col("prefixes"), F.col(probe)).alias("affinity")).where("affinity > 0")
