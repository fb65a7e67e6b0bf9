"""Distances to items against halving of intervals and a comparison of all places."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from propensity.operators.distance import DIGITS, geohash_centre, nearest_item_distance


def centre(geohash: str | None) -> tuple[float, float] | None:
    if not geohash or any(c not in DIGITS for c in geohash):
        return None
    spans, turn = [[-180.0, 180.0], [-90.0, 90.0]], 0
    for digit in geohash:
        for bit in f"{DIGITS.index(digit):05b}":
            low, high = spans[turn]
            spans[turn] = [(low + high) / 2, high] if bit == "1" else [low, (low + high) / 2]
            turn = 1 - turn
    return sum(spans[1]) / 2, sum(spans[0]) / 2


def metres(a: tuple, b: tuple) -> float:
    (p, x), (q, y) = (tuple(map(math.radians, s)) for s in (a, b))
    return 6_371_000 * math.atan2(
        math.hypot(math.cos(q) * math.sin(y - x), math.cos(p) * math.sin(q) - math.sin(p) * math.cos(q) * math.cos(y - x)),
        math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(y - x))


def mean(spots: list[tuple]) -> tuple[float, float]:
    return tuple(sum(s[i] for s in spots) / len(spots) for i in (0, 1))


def test_centres_equal_halved_intervals(spark):
    texts = ["9q8yyk8", "s", "zzzzzzzzzzzz", "wx4g0bm6c408", "a1", "9Q8", "", None, "9q8\n", "b" * 30]
    found = spark.createDataFrame([(t,) for t in texts], "g string").select("g", geohash_centre(F.col("g")).alias("c"))
    for r in found.collect():
        expected = centre(r.g)
        assert (r.c is None) == (expected is None)
        assert expected is None or math.dist(r.c, expected) < 1e-9


def test_nearest_places_equal_a_comparison_of_all(spark):
    draw = random.Random(2)
    # Neighbours across a cell border share a short prefix, though they are close.
    hashes = ["".join(draw.choices(DIGITS, k=n)) for n in (3, 5, 7, 12) for _ in range(3)] + ["7zzzzzz", "kpbpbpb", "oops", None]
    catalog = [(i, draw.choice(hashes), 0) for i in range(8) for _ in range(4)] + [(20, "a", 0)]
    located = [(u, i, i % 3, draw.choice(hashes[:-1]), draw.randint(1, 3)) for u in range(9) for i in range(4, 25) if i % 5]
    candidates = [(u, i, i % 4, draw.choice(hashes)) for u in range(9) for i in range(30)]
    found = nearest_item_distance(
        spark.createDataFrame(candidates, "user_id long, item_id long, category long, geohash string"),
        spark.createDataFrame(catalog, "item_id long, geohash string, category long"),
        spark.createDataFrame(located, "user_id long, item_id long, category long, geohash string, n long"))
    rows = {tuple(r)[:3]: (r.source, r.metres) for r in found.collect()}
    assert len(rows) == len(candidates)
    seen = [(i, c, centre(g)) for _, i, c, g, n in located for _ in range(n) if centre(g)]
    for user, item, category, geohash in candidates:
        known = [centre(g) for i, g, _ in catalog if i == item and centre(g)]
        visits, usual = [s for i, _, s in seen if i == item], [s for _, c, s in seen if c == category]
        source = "catalog" if known else "visits" if visits else "category" if usual else None
        spots = known or ([mean(visits)] if visits else [mean(usual)] if usual else [])
        here = centre(geohash)
        got = rows[user, item, category]
        assert got[0] == source and (got[1] is None) == (not spots or here is None)
        assert got[1] is None or abs(got[1] - min(metres(here, s) for s in spots)) <= 0.51
