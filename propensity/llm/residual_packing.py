"""Packs pieces into sequences by best fit, task by task, and merges what stays open.

Each task packs its own pieces, largest first, each into the fullest sequence
that has room.  Nearly full sequences are done.  The emptiest others become items
themselves: tasks' open sequences meet in groups, are packed again by best fit,
and what is still open goes on to a larger group, until one group is left.

Best fit leaves a task at most one sequence that is half empty or more, since two
would have been joined.  So few open ones can merge at all, and a task hands on no
more than ``CARRIED``, however many pieces it packs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from ..plans import store
from .tokens import SEQUENCE

#: Pieces that one task packs, about.
TOGETHER = 100_000
#: Open sequences that a group hands on, and how many groups meet in the next one.
CARRIED, FAN = 32, 16
NEARLY_FULL = 0.98


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit, largest first: each item's bin and offset, and each bin's fill."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r is set while a bin has exactly r left
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = waiting[room].pop()
            if not waiting[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[item], offsets[item] = chosen, capacity - room
        if room > size:
            waiting[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets, np.bincount(bins, sizes, count).astype(np.int64)


def _handed_on(fills: np.ndarray, capacity: int) -> np.ndarray:
    """The emptiest bins that are not nearly full."""
    chosen = np.zeros(len(fills), bool)
    chosen[np.argsort(fills, kind="stable")[:CARRIED]] = True
    return chosen & (fills < NEARLY_FULL * capacity)


def _merge(open_bins: DataFrame, sequence: int) -> DataFrame:
    """Packs open sequences as items.  ``open_bins`` has ``group, bin, fill`` and the
    ``members`` that were merged into each one before."""
    columns = ["group", "bin", "fill", "members", "open"]

    def pack(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values(["fill", "bin"], ignore_index=True)
        place, offsets, fills = best_fit(bins["fill"].to_numpy(), sequence)
        members: list[list[dict]] = [[] for _ in fills]
        for target, offset, inner in zip(place, offsets, bins["members"]):
            members[target] += [{"bin": m["bin"], "shift": m["shift"] + int(offset)} for m in inner]
        # A merged sequence goes by the number of its first member.
        names = [next(m["bin"] for m in inner if not m["shift"]) for inner in members]
        return pd.DataFrame(dict(zip(columns, (bins["group"][0], names, fills, members, _handed_on(fills, sequence)))))

    return open_bins.withColumn("group", F.floor(F.col("group") / FAN)).groupBy("group").applyInPandas(
        pack, "group long, bin long, fill long, members array<struct<bin:long,shift:long>>, open boolean")


def pack_residually(pieces: DataFrame, sequence: int = SEQUENCE, together: int = TOGETHER) -> DataFrame:
    """Adds ``sequence_id`` (any numbers) and ``offset`` to pieces with a ``length``
    from 1 to ``sequence``.

    Other columns stay, but for those two names, which are replaced.  They travel
    with the pieces, so they should be small.  Repeated rows are packed one by one.
    """
    groups = max(1, -(-pieces.count() // together))
    schema = (StructType().add("row", pieces.schema).add("group", LongType()).add("bin", LongType())
              .add("at", LongType()).add("fill", LongType()).add("open", BooleanType()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        group = rows["group"][0].as_py()
        bins, offsets, fills = best_fit(rows["length"].to_numpy(), sequence)
        placed = pa.table([rows["row"], rows["group"], *map(pa.array, (
            bins + (group << 40), offsets, fills[bins], _handed_on(fills, sequence)[bins]))], schema.names)
        yield from placed.to_batches(10_000)

    # Dealt in turn, so that repeated rows spread; Spark sorts first, so a rerun deals alike.
    dealt = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long")).repartition(groups)
    placed = store.materialize(dealt.withColumn("group", F.spark_partition_id().cast("long")).mapInArrow(
        pack, schema), "locally_packed")
    alone = F.array(F.struct("bin", F.lit(0).cast("long").alias("shift")))
    level = placed.where("at = 0 AND open").select("group", "bin", "fill", alone.alias("members"))
    moved = None
    while groups > 1:
        groups = -(-groups // FAN)
        merged = store.materialize(_merge(level, sequence), "merged")
        done = merged if groups == 1 else merged.where("NOT open")
        moved = done if moved is None else moved.unionByName(done)
        level = merged.where("open").drop("open")
    sequence_id, offset = F.col("bin"), F.col("at")
    if moved is not None:
        moves = moved.where(F.size("members") > 1).select(F.col("bin").alias("target"), F.explode("members").alias("m"))
        placed = placed.join(moves.select("target", F.col("m.bin").alias("bin"), "m.shift"), "bin", "left")
        sequence_id, offset = F.coalesce("target", "bin"), F.col("at") + F.coalesce("shift", F.lit(0))
    kept = [F.col("row")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*kept, sequence_id.alias("sequence_id"), offset.alias("offset"))
