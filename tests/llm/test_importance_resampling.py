"""Importance resampling against plain counts of every run of words."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from propensity.llm.importance_resampling import intern, resample, xxhash64_lanes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> list[int]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(documents: list[tuple], target: list[str | None], share: int) -> dict:
    s, t = Counter(), Counter()
    for _, text in documents:
        s.update(features(text))
    for text in target:
        t.update(features(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = {}
    for doc, text in documents:
        found = features(text)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = [d for d, _ in documents if rows[d][0] >= 57]  # 20 words have 20 + 19 + 18 runs
    for rank, doc in enumerate(sorted(eligible, key=lambda d: (-rows[d][2], d))[:share * len(eligible) // 100]):
        rows[doc][3] = rank + 1
    return {d: tuple(r) for d, r in rows.items()}


def test_draws_equal_a_plain_count(spark):
    draw = random.Random(5)
    pool = ["Ka", "lo", "MI9", "é", "漢字", "x" * 300, "nu", "re-so", "a_b", "\n", "ÀZ"]
    texts = [" ".join(draw.choices(pool, k=draw.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "...", "w" * 5000, "same words " * 10, "same words " * 10, "a" * 300_000 + " b"]
    documents, target = list(enumerate(texts)), [None, "ka lo mi9 " * 5, "é 漢字", ""]
    found = resample(spark.createDataFrame([(d, t, 1, "x") for d, t in documents], "doc_id long, text string, rank int, score string"),
                     spark.createDataFrame([(t,) for t in target], "text string"), share=30)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain(documents, target, 30)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resample(none, one).count() == 0
    assert resample(one, none).select("n_features", "rank").collect() == [(3, None)]


def test_keys_are_xxhash64_and_equal_keys_are_verified():
    rows = np.arange(12, dtype=np.uint64).reshape(4, 3) * np.uint64(0x123456789ABCDEF)
    assert xxhash64_lanes(list(rows.T)).tolist() == [xxhash.xxh64_intdigest(r.tobytes()) for r in rows]
    items = np.array([1, 2, 1, 3, 2, 1])
    slots, holders = intern(np.zeros(6, np.uint64), lambda a, b: items[a] == items[b])
    assert len(set(slots.tolist())) == 3 and items[holders[slots]].tolist() == items.tolist()
