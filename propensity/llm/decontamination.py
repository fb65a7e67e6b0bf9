"""Finds passages of test questions and answers inside documents.

The windows of all test items go into one Aho-Corasick automaton, or one for
each part of a large test set.  A text is normalised and scanned once for each
automaton, and each match is carried back to the words and
characters of the original.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans import store

WINDOW_WORDS = 10
#: Test text that one automaton may hold; a larger test set is split over several.
AUTOMATON_BYTES = 32 << 20

# A-Z lower-cased; digits, a-z and all bytes of non-ASCII characters are kept;
# every other byte parts words.  The length never changes, so offsets stay true.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                for b in range(256))
OVERLAP = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                     ("items", pa.list_(pa.string())),
                     ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

OVERLAP_TYPE = ("struct<n_words:long,n_hit:long,items:array<string>,"
                "spans:array<struct<start:long,end:long>>>")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def windows(text: str | None, width: int = WINDOW_WORDS) -> set[tuple[bytes, ...]]:
    """The windows of a test item: all runs of ``width`` words, or the whole
    item where it is shorter."""
    found = words(text)
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def _joined(found: list[bytes] | tuple[bytes, ...]) -> str:
    return " " + b" ".join(found).decode("latin-1") + " "


def build_automaton(items: list[tuple[str, str | None]], width: int) -> ahocorasick.Automaton | None:
    owners = defaultdict(set)
    for item, text in items:
        for window in windows(text, width):
            owners[window].add(str(item))
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for window, own in owners.items():
        automaton.add_word(_joined(window), (len(window), tuple(own)))
    automaton.make_automaton()
    return automaton


def _scan(text: str | None, automaton: ahocorasick.Automaton | None, before: dict | None) -> dict:
    """The overlap with the automaton's items, added to what was found before."""
    found = words(text)
    result = before or {"n_words": len(found), "n_hit": 0, "items": [], "spans": []}
    if not found or automaton is None:
        return result
    normal, last, items, change = _joined(found), None, set(), None
    for end, (length, own) in automaton.iter(normal):
        if last is None:
            last = np.cumsum([len(w) + 1 for w in found])
            change = np.zeros(len(found) + 1, np.int64)
        word = int(np.searchsorted(last, end))
        change[word - length + 1] += 1
        change[word + 1] -= 1
        items.update(own)
    if items:
        hit = np.cumsum(change[:-1]) > 0
        raw = text.encode()
        inside = np.frombuffer(raw.translate(_NORMAL), np.uint8) != 32
        bounds = np.flatnonzero(np.diff(np.concatenate([[0], inside, [0]])))
        # Offsets in characters: continuation bytes (10xxxxxx) do not count.
        chars = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
        starts, ends = chars[bounds[::2]], chars[bounds[1::2]]
        for span in result["spans"]:
            hit[np.searchsorted(starts, span["start"]):np.searchsorted(ends, span["end"]) + 1] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
        result |= {"n_hit": int(hit.sum()), "items": sorted(items.union(result["items"])), "spans": [
            {"start": int(starts[a]), "end": int(ends[b - 1])}
            for a, b in edges.reshape(-1, 2).tolist()]}
    return result


_BUILT: dict = {}


def _automaton(key: str, shared, width: int):
    """A worker keeps the automaton it used last, known by a key of its own: the
    address of a broadcast may be used again for the next one."""
    if key not in _BUILT:
        _BUILT.clear()
        _BUILT[key] = build_automaton(shared.value, width)
    return _BUILT[key]


def with_overlap(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                 automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """The documents with a column ``overlap``: ``struct<n_words, n_hit, items, spans>``.

    ``n_hit`` counts the text's words inside any occurrence of an item's
    window, ``items`` lists the items that occur and ``spans`` the hit passages
    by character.  A null text has no words; a null or wordless item never
    occurs; without items nothing is hit.

    Test items of more than ``automaton_bytes`` are taken in parts.  Each part is
    one pass over the documents, stored before the next, so that the driver and
    the workers hold one part at a time.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("i"), F.col("text").alias("t")).where(
        F.col("t").isNotNull() & F.col("i").isNotNull())
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    parts = -(-size // automaton_bytes) or 1
    found = documents.withColumn("overlap", F.lit(None).cast(OVERLAP_TYPE))
    scratch = store.new_scratch(documents.sparkSession)
    for part in range(parts):
        own = items if parts == 1 else items.where(F.pmod(F.xxhash64("i", "t"), F.lit(parts)) == part)
        shared = benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in own.collect()])
        found = found.withColumn("overlap", _scanner(shared, width)("text", "overlap"))
        if part < parts - 1:
            found = store.materialize(found, f"part{part}", scratch)
            shared.unpersist()
    return found


def _scanner(shared, width: int):
    key = uuid.uuid4().hex

    @F.arrow_udf(OVERLAP_TYPE)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        automaton = _automaton(key, shared, width)
        return pa.array([_scan(t.as_py(), automaton, b.as_py()) for t, b in zip(texts, before)], OVERLAP)

    return scan
