"""Draws documents that resemble a target, by the weight of their word n-grams.

Every run of one to three words falls into a bucket.  A bucket's gain is the log
ratio of its share in the target to its share in the corpus; a document weighs the
sum of its runs' gains.  Random noise, fixed by the document's id, turns the highest
weights into a draw.

Tasks intern the n-grams of a slice of texts in open-addressed tables of numpy
arrays, keyed by xxhash64 and verified: words by their bytes, longer runs by their
words' slots.  Each slot has its bucket and count once, and each occurrence keeps its
slot, through which it gets its gain.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import number_rows
from ..plans import store
from .texts import slices, utf8

BUCKETS = 10_000
LONGEST = 3
SHARE = 5  # per cent of the eligible documents
LEAST_WORDS = 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


# Words up to this many bytes are handled all at once, longer ones one by one.
_SHORT = 24
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _crc_shifts(longest: int) -> np.ndarray:
    """What a CRC-32 becomes after n zero bytes, for each n and each byte of it."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    shifts = np.zeros((longest + 1, 4, 256), np.uint32)
    shifts[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for n in range(longest):
        shifts[n + 1] = step[shifts[n] & 255] ^ shifts[n] >> 8
    return shifts


_LONG = 255
_SHIFTS = _crc_shifts(_LONG)


def _crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each run of bytes."""
    step, value = _SHIFTS[1, 0], np.full(len(starts), 0xFFFFFFFF, np.uint32)
    left = np.flatnonzero(lengths <= _SHORT)
    for i in range(_SHORT):
        left = left[lengths[left] > i]
        now = value[left]
        value[left] = step[(now ^ data[starts[left] + i]) & np.uint32(255)] ^ now >> np.uint32(8)
    value = ~value
    for i in np.flatnonzero(lengths > _SHORT):
        value[i] = zlib.crc32(data[starts[i]:starts[i] + lengths[i]])
    return value


def _joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of two byte strings one after the other; ``length`` is the second's."""
    moved = np.zeros(len(first), np.uint32)
    rest = np.minimum(length, _LONG)
    for b in range(4):
        moved ^= _SHIFTS[rest, b, first >> np.uint32(8 * b) & np.uint32(255)]
    for i in np.flatnonzero(length > _LONG):
        left, value = int(length[i]) - _LONG, int(moved[i])
        while left:
            n = min(left, _LONG)
            value = int(np.bitwise_xor.reduce([_SHIFTS[n, b, value >> 8 * b & 255] for b in range(4)]))
            left -= n
        moved[i] = value
    return moved ^ second


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def xxhash64_lanes(lanes: list[np.ndarray]) -> np.ndarray:
    """The xxhash64 (seed 0) of rows of up to three 64-bit numbers."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    value = np.full(len(lanes[0]), p5 + np.uint64(8 * len(lanes)))
    for lane in lanes:
        value = _rotate(value ^ _rotate(lane * p2, 31) * p1, 27) * p1 + p4
    value = (value ^ value >> np.uint64(33)) * p2
    value = (value ^ value >> np.uint64(29)) * p3
    return value ^ value >> np.uint64(32)


def intern(keys: np.ndarray, same: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A slot for each key, equal items sharing one, and the item that each slot holds
    (-1 if free).  ``same`` compares two arrays of items whose keys are equal."""
    size = 1 << max(4, (2 * len(keys)).bit_length())
    holders, slots = np.full(size, -1), (keys & np.uint64(size - 1)).astype(np.int64)
    open_items = np.arange(len(keys))
    while len(open_items):
        tried = slots[open_items]
        free = holders[tried] < 0
        holders[tried[free]] = open_items[free]
        held = holders[tried]
        found = keys[held] == keys[open_items]
        found[found] = same(held[found], open_items[found])
        open_items = open_items[~found]
        slots[open_items] = (slots[open_items] + 1) & (size - 1)
    return slots, holders


class Ngrams:
    """The word n-grams of a slice of texts (null: none)."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8(texts)
        data = np.frombuffer(data.tobytes().translate(_LOWER) + bytes(_SHORT), np.uint8)
        inside = np.concatenate([[False], _IN_WORD[data]])
        # A word also ends where its text ends.
        edges = np.zeros(len(data), bool)
        edges[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edges))
        lengths = np.flatnonzero(inside[:-1] & (~inside[1:] | edges)) - starts
        self.bounds = np.searchsorted(starts, offsets)
        words, holders = self._intern_words(data, starts, lengths)
        used = np.flatnonzero(holders >= 0)
        crcs, sizes = np.zeros(len(holders), np.uint32), np.zeros(len(holders), np.int64)
        sizes[used] = lengths[holders[used]]
        crcs[used] = _crcs(data, starts[holders[used]], sizes[used])
        spaced = np.zeros(len(holders), np.uint32)
        spaced[used] = _joined_crc(np.full(len(used), zlib.crc32(b" "), np.uint32), crcs[used], sizes[used])

        # Runs of n words that begin at each word, as slots (0 stands for no word).
        ids, owner = words.astype(np.uint64) + np.uint64(1), np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.first, lanes = [], [[] for _ in range(LONGEST)]
        for n in range(1, LONGEST + 1):
            begin = np.arange(max(0, len(words) - n + 1))
            begin = begin[owner[begin] == owner[begin + n - 1]]
            self.first.append(begin)
            for j in range(LONGEST):
                lanes[j].append(ids[begin + j] if j < n else np.zeros(len(begin), np.uint64))
        lanes = [np.concatenate(lane) for lane in lanes]
        same_words = lambda a, b: np.logical_and.reduce([lane[a] == lane[b] for lane in lanes])
        self.slots, holders = intern(xxhash64_lanes(lanes), same_words)
        used = np.flatnonzero(holders >= 0)
        held = [lane[holders[used]].astype(np.int64) - 1 for lane in lanes]
        code = crcs[held[0]]
        for word in held[1:]:
            more = word >= 0
            code[more] = _joined_crc(code[more], spaced[word[more]], sizes[word[more]] + 1)
        self.buckets = np.zeros(len(holders), np.int64)
        self.buckets[used] = code % BUCKETS

    @staticmethod
    def _intern_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words are keyed and verified by their bytes, eight at a time."""
        eight = np.ndarray(len(data) - 7, np.dtype("<u8"), data, strides=(1,))
        lanes = []
        for at in range(0, _SHORT, 8):
            kept = np.clip(lengths - at, 0, 8)
            lanes.append(np.where(kept > 0, eight[np.minimum(starts + at, len(eight) - 1)] & _MASKS[kept], np.uint64(0)))
        long = np.flatnonzero(lengths > _SHORT)
        for i in long:
            lanes[0][i] = xxhash.xxh64_intdigest(data[starts[i]:starts[i] + lengths[i]])

        def same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            equal = np.logical_and.reduce([lane[a] == lane[b] for lane in (*lanes, lengths)])
            for i in np.flatnonzero(equal & (lengths[a] > _SHORT)) if len(long) else ():
                equal[i] = np.array_equal(*(data[starts[w]:starts[w] + lengths[w]] for w in (a[i], b[i])))
            return equal

        return intern(xxhash64_lanes(lanes), same)

    def bucket_counts(self) -> np.ndarray:
        counts = np.bincount(self.slots, minlength=len(self.buckets))
        return np.bincount(self.buckets, counts, BUCKETS).astype(np.int64)

    def weights(self, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's words, n-grams and sum of gains."""
        gain, low = gains[self.buckets][self.slots], 0
        at_word = np.zeros((2, self.bounds[-1] + 1), np.int64)
        for begin in self.first:
            at_word[0, begin + 1] += 1
            at_word[1, begin + 1] += gain[low:low + len(begin)]
            low += len(begin)
        sums = np.cumsum(at_word, axis=1)[:, self.bounds]
        return np.diff(self.bounds), *np.diff(sums, axis=1)


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += Ngrams(part).bucket_counts()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    found = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of smoothed shares, rounded down."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(documents: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS,
             seed: int = 42) -> DataFrame:
    """Every document's ``doc_id, n_features, weight, score`` and ``rank``, which is null
    unless the document is drawn: ``share`` per cent of those with at least
    ``least_words`` words, by highest score, ties to the smaller id.

    Both tables need a ``text`` (null: none), documents a ``doc_id``; other columns are
    left out.  Repeated rows are documents of their own.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in slices(batch.column(1)):
                columns = Ngrams(part).weights(gains)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), *map(pa.array, columns)],
                                                 ["doc_id", "n_words", "n_features", "weight"])
                first += len(part)

    draw = F.conv(F.left(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256), F.lit(8)), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    weighed = store.materialize(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            weigh, "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + noise), "weighed")
    eligible = weighed.where(F.col("n_words") >= least_words)
    drawn = share * eligible.count() // 100
    ranked = number_rows(eligible, [F.col("score").desc(), F.col("doc_id")])
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        weighed.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank")))
