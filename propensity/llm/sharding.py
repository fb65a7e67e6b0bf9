"""Shards records through a fixed set of virtual slots.

A record's key hashes to one of a few thousand slots for good.  A small,
versioned map says which shard holds a slot; rebalancing edits that map and
moves whole slots, so records never need hashing anew.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans import store

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """Which shard holds each slot, and the bytes each slot held when the map was
    made; every edit makes the next version."""

    version: int
    shards: int
    shard_of: tuple[int, ...]
    sizes: tuple[int, ...]

    def column(self, slot: Column) -> Column:
        return F.element_at(F.array(*map(F.lit, self.shard_of)), slot + 1)

    def table(self, spark) -> DataFrame:
        """The map as one row, so that a version is stored whole or not at all."""
        return spark.createDataFrame([(self.version, self.shards, list(self.shard_of), list(self.sizes))],
                                     "version int, shards int, shard_of array<int>, sizes array<long>")


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slot_col: str, size_col: str, slots: int = SLOTS) -> list[int]:
    """Bytes held by each slot: at most one row per slot reaches the driver."""
    totals = dict(records.groupBy(slot_col).agg(F.sum(size_col)).collect())
    return [totals.get(s) or 0 for s in range(slots)]


def rebalance(current: SlotMap | None, sizes: list[int], shards: int) -> SlotMap:
    """Edit a map so that the shards hold nearly equal bytes.

    Slots stay where they are while their shard has room for an equal share;
    the rest, largest first, go to the emptiest shard.  Without a current map
    all slots are dealt that way.  Equal sizes and shards leave the map as it is.
    """
    if current and (current.shards, current.sizes) == (shards, tuple(sizes)):
        return current
    share = sum(sizes) / shards
    placed, load, homeless = [-1] * len(sizes), [0] * shards, []
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        home = current.shard_of[slot] if current else shards
        if home < shards and load[home] + sizes[slot] <= share:
            placed[slot], load[home] = home, load[home] + sizes[slot]
        else:
            homeless.append(slot)
    emptiest = [(held, shard) for shard, held in enumerate(load)]
    heapq.heapify(emptiest)
    for slot in homeless:
        held, shard = emptiest[0]
        placed[slot] = shard
        heapq.heapreplace(emptiest, (held + sizes[slot], shard))
    return SlotMap(current.version + 1 if current else 1, shards, tuple(placed), tuple(sizes))


def rebalance_stored(spark: SparkSession, path: str, sizes: list[int], shards: int) -> SlotMap:
    """Rebalances the last map stored at ``path``, if any, and stores the result
    there as its next version."""
    current = None
    if store.finished(spark, path):
        last = spark.read.parquet(path).orderBy(F.desc("version"), "shards", "shard_of").first()
        current = SlotMap(last.version, last.shards, tuple(last.shard_of), tuple(last.sizes))
    slots = rebalance(current, sizes, shards)
    if slots != current:
        slots.table(spark).coalesce(1).write.mode("append").parquet(path)
    return slots


def assign_shards(records: DataFrame, size_col: str, slots: SlotMap,
                  slot_col: str = "virtual_slot") -> DataFrame:
    """Adds ``shard`` and ``position``, the record's place in its shard,
    gapless from 0.

    Records are numbered inside their virtual slot, one small group each, and
    shifted by what the shard's earlier slots hold.
    """
    spark = records.sparkSession
    counts = dict(records.groupBy(slot_col).count().collect())
    held, first = [0] * slots.shards, []
    for slot, shard in enumerate(slots.shard_of):
        first.append(held[shard])
        held[shard] += counts.get(slot, 0)
    places = spark.createDataFrame(
        [(s, shard, start) for s, (shard, start) in enumerate(zip(slots.shard_of, first))],
        f"{slot_col} int, shard int, first long")
    within = Window.partitionBy(slot_col).orderBy(F.col(size_col).desc(), *[
        c for c in records.columns if c not in (slot_col, size_col)])
    return (records.withColumn("within", F.row_number().over(within) - 1)
            .join(F.broadcast(places), slot_col)
            .withColumn("position", F.col("first") + F.col("within")).drop("within", "first"))
