"""Exact similarity join of documents by the Jaccard similarity of their
word shingles, and the groups that the links form.

Equal sets are one node from the start.  Two steps find the others that may be
similar:

* Sets of similar size split the universe of hashes into the same segments; two
  similar sets differ in fewer elements than there are segments, so some segment
  is equal.  A set that shares no segment with another one links with nothing.
  Segments with fewer than two elements would be equal in many unrelated sets.
  A set skips them wherever its other segments are enough for the guarantee;
  failing that it also offers its larger segments with any one element left out,
  and only as a last resort the small segments.
* The remaining sets are put in one order, rarest elements first.  The first
  element that two similar sets share stands near the start of both, and what
  follows it in each is enough for the similarity.  A passage that many texts
  hold stands at their ends, and edits of one's own at the start, so neither
  brings texts together that are not similar.

For each element its sets are first compared with one leader, the set in which
it stands nearest to the start.  That ties a large group of near copies to its
original without comparing all pairs.  Only sets outside the leader's group then
meet the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans import store
from .components import connected_components
from .texts import mix, shingle_sets

WIDTH = 5


@lru_cache(maxsize=None)
def segment_bounds(band: int) -> np.ndarray:
    """Upper ends of the segments for sets of 2**band to 2**(band+1)-1 elements."""
    largest = 2 ** (band + 1) - 1
    count = max(2 * largest // 9 + 1, int(0.3 * largest))
    return np.array([(i + 1) * (1 << 64) // count - 1 for i in range(count)], np.uint64)


def set_key(items: np.ndarray) -> int:
    """A 64-bit number that equal sets share."""
    return int(mix(np.array([mix(items).sum(dtype=np.uint64) + np.uint64(len(items))], np.uint64))
               .view(np.int64)[0])


def signatures(items: np.ndarray) -> np.ndarray:
    """Signatures of a sorted set.  Two different sets whose similarity is at
    least 0.8 share one."""
    n = len(items)
    out = [np.zeros(0, np.uint64)]
    if not n:
        return out[0].view(np.int64)
    codes = mix(items + np.uint64(1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
    own = n.bit_length() - 1
    # A pair is found among the segments of its larger set.
    for band in (own, own + 1)[:1 + (5 * n // 4 >= 2 ** (own + 1))]:
        partner = min(5 * n // 4, 2 ** (band + 1) - 1)
        differences = (n + partner) // 9
        if not differences:
            continue
        uppers = segment_bounds(band)
        ends = np.searchsorted(items, uppers, side="right")
        starts = np.concatenate([[0], ends[:-1]])
        counts, totals = ends - starts, sums[ends] - sums[starts]
        salts = mix(np.arange(len(uppers), dtype=np.uint64) + np.uint64(band << 40))
        firm = counts >= 2
        # The smallest signature that both sets have is among this many of either.
        out.append(np.sort(mix(totals[firm] ^ salts[firm]))[:differences + 1])
        if int(firm.sum()) <= differences:
            large = np.repeat(counts >= 3, counts)
            segment = np.repeat(np.arange(len(uppers)), counts)
            out.append(mix((totals[segment] - codes)[large] ^ salts[segment][large]))
            if 2 * int((counts >= 3).sum()) < differences + 1:
                out.append(mix(totals[~firm] ^ salts[~firm]))
    return np.unique(np.concatenate(out)).view(np.int64)


SETS = "doc_id long, n long, node long, signatures array<long>"


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts).view(np.int64)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 1000):
            part = batch.slice(low, 1000)
            sizes, nodes, found = [], [], []
            for items in shingle_sets(part.column(1), WIDTH):
                sizes.append(len(items))
                nodes.append(set_key(items))
                found.append(signatures(items))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), _lists(found)],
                ["doc_id", "n", "node", "signatures"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 200):
            items = list(shingle_sets(batch.column(0).slice(low, 200), WIDTH))
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_key(i) for i in items], pa.int64()), _lists(items)], ["node", "items"])


def _common(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many elements each two sets have in common."""
    counts = []
    for x, y in zip(a, b):
        x, y = (v.values.to_numpy().view(np.uint64) for v in (x, y))
        x, y = (x, y) if len(x) <= len(y) else (y, x)
        at = np.searchsorted(y, x)
        counts.append(int((y[np.minimum(at, len(y) - 1)] == x).sum()))
    return pa.array(counts, pa.int64())


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 200):
            sets = list(shingle_sets(batch.column(0).slice(low, 200), WIDTH))
            sizes = np.array([len(items) for items in sets], np.int32)
            nodes = np.array([set_key(items) for items in sets], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(nodes, sizes)), pa.array(np.repeat(sizes, sizes)),
                 pa.array(np.concatenate(sets).view(np.int64))], ["node", "n", "element"])


@dataclass(frozen=True)
class _Join:
    """The documents of one run and their described sets; tables go below ``scratch``."""

    documents: DataFrame
    nonempty: DataFrame
    scratch: str

    def store(self, table: DataFrame, name: str) -> DataFrame:
        return store.materialize(table, name, self.scratch)

    def texts(self, nodes: DataFrame, name: str) -> DataFrame:
        """A text for each node.  The ids are stored first, so that a short list is sent
        to the texts and these need not be shuffled."""
        readers = (self.nonempty.select("node", "doc_id").join(nodes, "node", "left_semi")
                   .groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct())
        return self.documents.join(self.store(readers, f"{name}_readers"), "doc_id", "left_semi").select("text")

    def meeting(self) -> DataFrame:
        """``node`` for every set that shares a segment with a different one."""
        first = F.min("node").over(Window.partitionBy("signature").orderBy("node"))
        return (self.nonempty.select(F.explode("signatures").alias("signature"), "node").withColumn("first", first)
                .where("node <> first").select(F.explode(F.array("node", "first")).alias("node")).distinct())

    def starts(self) -> DataFrame:
        """``element, node, n, rest, reach``: the shared elements near the start of each set.

        ``rest`` counts the set's elements from this one on.  If it is the first that two
        similar sets share, both rests hold all common elements, which are at least 4/9 of
        both sizes together.  So four times the other set's size is at most ``reach``.
        """
        elements = self.texts(self.meeting(), "meeting").mapInArrow(_elements, "node long, n int, element long")
        shared = elements.withColumn("held_by", F.count("*").over(Window.partitionBy("element"))).where("held_by > 1")
        # Rows that repeat an id repeat their elements too, which count once.
        from_end = F.dense_rank().over(Window.partitionBy("node").orderBy(F.desc("held_by"), F.desc("element")))
        return (shared.withColumn("rest", from_end).where("5 * rest >= 4 * n")
                .select("element", "node", "n", "rest", (9 * F.col("rest") - 4 * F.col("n")).alias("reach")))

    def linked(self, pairs: DataFrame, name: str) -> DataFrame:
        """The pairs ``a, b`` of nodes whose whole sets are similar."""
        pairs = self.store(pairs, f"{name}_pairs")
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        sets = self.store(self.texts(nodes, name).mapInArrow(_sets, "node long, items array<long>")
                          .dropDuplicates(["node"]), f"{name}_sets")
        both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("x")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("items").alias("y")), "b"))
        compared = both.select("a", "b", (F.size("x") + F.size("y")).alias("sizes"),
                               F.arrow_udf(_common, "long")("x", "y").alias("common"))
        return self.store(compared.where("100 * common >= 80 * (sizes - common)").select("a", "b"), name)


def similar_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    A set holds the distinct 5-word shingles of the whole text, lower-cased
    A-Z; a text of fewer words is one shingle, a null or wordless text none, and
    links with nothing.  Documents link when their sets have a Jaccard
    similarity of at least 0.8; a component is named by its smallest id.  Rows
    that repeat an id belong to one node, whatever their texts.  Rows without an
    id link with nothing and have no component.
    """
    spark = documents.sparkSession
    scratch = store.new_scratch(spark)
    documents = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = store.materialize(documents.mapInArrow(_describe, SETS), "described", scratch)
    nonempty = described.where("n > 0 and doc_id is not null")
    join = _Join(documents, nonempty, scratch)

    leader = F.first(F.struct("node", "n", "reach")).over(
        Window.partitionBy("element").orderBy(F.desc(F.col("rest") / F.col("n")), "node"))
    starts = join.store(join.starts().withColumn("leader", leader), "starts")
    tied = join.linked(starts.where("node <> leader.node and 4 * n <= leader.reach and 4 * leader.n <= reach").select(
        F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct(), "tied")
    groups = join.store(connected_components(tied, f"{scratch}/first"), "groups")

    # Sets outside their leader's group still have to meet the others.
    of = lambda name, alias: groups.select(F.col("node").alias(name), F.col("component").alias(alias))
    placed = join.store(
        starts.select("element", "node", "n", "reach", F.col("leader.node").alias("leader"))
        .join(of("node", "own"), "node", "left").join(of("leader", "led"), "leader", "left")
        .withColumn("own", F.coalesce("own", "node")).withColumn("led", F.coalesce("led", "leader")), "placed")
    limits = placed.groupBy("element").agg(F.min("n").alias("least"), F.max("reach").alias("farthest"))
    apart = (placed.where("own <> led").join(limits, "element")
             .where("4 * least <= reach and 4 * n <= farthest"))
    side = lambda table, end: table.select("element", *(F.col(c).alias(c + end) for c in ("node", "n", "reach", "own")))
    rest = (side(apart, "_a").join(side(placed, "_b"), "element")
            .where("own_a <> own_b and 4 * n_a <= reach_b and 4 * n_b <= reach_a")
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())
    late = join.linked(rest, "late")

    # Documents join the nodes: a node is known by its smallest document.
    names = nonempty.groupBy("node").agg(F.min("doc_id").alias("name"))
    named = (tied.unionByName(late)
             .join(names.select(F.col("node").alias("a"), F.col("name").alias("x")), "a")
             .join(names.select(F.col("node").alias("b"), F.col("name").alias("y")), "b")
             .select(F.col("x").alias("a"), F.col("y").alias("b")))
    copies = nonempty.join(names, "node").select(F.col("doc_id").alias("a"), F.col("name").alias("b"))
    final = connected_components(named.unionByName(copies), f"{scratch}/last")
    return (described.select("doc_id", F.col("n").alias("n_shingles"))
            .join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
