"""Packs documents into fixed-length training sequences with little padding.

Texts are cut into pieces of at most one sequence.  Packing the pieces is a
cutting-stock problem over the histogram of their lengths: a linear program
weighs filling patterns, a knapsack prices new ones, and the rounded patterns
are dealt to the ranked pieces.  Only the histogram and the patterns reach the
driver; both are bounded by the sequence length, not by the data.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tokens import SEQUENCE

#: Lengths are packed as if rounded up to a multiple of this many ids.
GRAIN = 4
#: Pieces that one ranking task should hold at most.
RANKED_TOGETHER = 1_000_000


def _best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable way to fill one sequence."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        best[room] = best[room - 1]
        if fits:
            gains = best[room - sizes[:fits]] + values[:fits]
            top = int(gains.argmax())
            if gains[top] > best[room] + 1e-12:
                best[room], choice[room] = gains[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return best[capacity], pattern


def _enter(inverse: np.ndarray, place: int, change: np.ndarray) -> None:
    """Update a basis' inverse for a pattern that takes the given place."""
    row = inverse[place] / change[place]
    inverse -= np.outer(change, row)
    inverse[place] = row


def _first_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """A pattern for each size and how often it is used: the largest size left,
    filled up as far as the sizes left allow, until one of them is used up.  Also the patterns' inverse."""
    inverse = np.eye(len(sizes))
    left, uses = demand.copy(), np.zeros(len(sizes))
    patterns, open_sizes = np.zeros((len(sizes), len(sizes))), np.arange(len(sizes))
    while len(open_sizes):
        largest = open_sizes[-1]
        _, filling = _best_pattern(sizes[open_sizes], sizes[open_sizes].astype(float),
                                   capacity - int(sizes[largest]))
        pattern = np.zeros(len(sizes))
        pattern[open_sizes] = filling
        pattern[largest] += 1
        used = np.flatnonzero(pattern)
        gone = used[np.argmin(left[used] / pattern[used])]
        uses[gone] = left[gone] / pattern[gone]
        patterns[:, gone] = pattern
        _enter(inverse, gone, pattern)
        left = np.maximum(left - uses[gone] * pattern, 0)
        open_sizes = open_sizes[open_sizes != gone]
    return patterns, uses, inverse


def packing_patterns(histogram: dict[int, int], capacity: int,
                     tolerance: float = 1e-3) -> list[tuple[int, list[int]]]:
    """How often to use which pattern (a list of sizes, largest first) so that
    all items of the histogram are packed.

    Column generation: a basis of patterns covers the demand exactly, its dual
    prices value the sizes, and a knapsack finds the pattern worth most at
    those prices.  It enters the basis, until no pattern is worth more than one
    sequence or padding is below ``tolerance``.  The solution is rounded down; what remains,
    less than one use of each basis pattern, is packed largest first.
    """
    sizes = np.array(sorted(s for s, n in histogram.items() if n), np.int64)
    if not len(sizes):
        return []
    demand = np.array([histogram[int(s)] for s in sizes], np.float64)
    unit = int(np.gcd.reduce(sizes))
    sizes, capacity = sizes // unit, capacity // unit
    patterns, uses, inverse = _first_basis(sizes, demand, capacity)
    perfect = float((sizes * demand).sum()) / capacity
    for _ in range(20 * len(sizes)):
        worth, pattern = _best_pattern(sizes, inverse.sum(axis=0), capacity)
        if worth <= 1 + 1e-9 or uses.sum() <= perfect * (1 + tolerance):
            break
        change = np.einsum("ij,j->i", inverse, pattern)
        ratio = np.full(len(sizes), np.inf)
        np.divide(uses, change, out=ratio, where=change > 1e-9)
        leaving = int(ratio.argmin())
        step = ratio[leaving]
        uses -= step * change
        uses[leaving] = step
        _enter(inverse, leaving, change)
        patterns[:, leaving] = pattern
    whole = np.floor(np.maximum(uses, 0) + 1e-9)
    left = demand - patterns @ whole
    # Numerical noise may overuse a size by one; give such patterns back.
    while (left < -0.5).any():
        short = int(np.argmin(left))
        giver = int(np.argmax((patterns[short] > 0) * whole))
        whole[giver] -= 1
        left += patterns[:, giver]
    plan = [(int(n), [int(s) * unit for s, c in zip(sizes[::-1], patterns[::-1, p]) for _ in range(int(c))])
            for p, n in enumerate(whole) if n >= 1]
    rest = np.rint(left).astype(int)
    while rest.any():
        room, items = capacity, []
        for i in range(len(sizes) - 1, -1, -1):
            take = min(int(rest[i]), room // int(sizes[i]))
            if take:
                items += [int(sizes[i]) * unit] * take
                rest[i] -= take
                room -= take * int(sizes[i])
        plan.append((1, items))
    return plan


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE, grain: int = GRAIN) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have ``doc_id``,
    ``start`` and ``length`` (1 to ``sequence``); other columns stay.

    The input is read several times, so it should be a stored table.  Pieces
    are ranked inside their length class.  A class may hold most of all pieces,
    so it is ranked in hashed parts whose sizes then shift the ranks.
    """
    spark = pieces.sparkSession
    size = (F.ceil(F.col("length") / grain) * grain).cast("int")
    histogram = {r[0]: r[1] for r in pieces.groupBy(size.alias("s")).count().collect()}
    parts = -(-sum(histogram.values()) // RANKED_TOGETHER) or 1
    next_sequence, dealt, slots = 0, Counter(), []
    for uses, items in packing_patterns(histogram, sequence):
        for slot, item in enumerate(items):
            slots.append((item, dealt[item], dealt[item] + uses, next_sequence, slot))
            dealt[item] += uses
        next_sequence += uses
    places = spark.createDataFrame(
        slots, "_size int, _from long, _to long, _sequence long, _slot int")
    parted = pieces.withColumn("_size", size).withColumn(
        "_part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).cast("int"))
    earlier = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (parted.groupBy("_size", "_part").count()
              .select("_size", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_shift")))
    ranked = (parted.withColumn("_rank", F.row_number().over(
        Window.partitionBy("_size", "_part").orderBy("doc_id", "start", F.xxhash64(*pieces.columns))) - 1)
        .join(shifts, ["_size", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_shift")))
    # The pattern slots are bounded by the sequence length, so every task may hold them.
    placed = ranked.join(F.broadcast(places), "_size").where(
        (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    before = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_from"))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .select(*pieces.columns, "sequence_id", "offset"))
