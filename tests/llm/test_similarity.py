"""Joins by similarity against comparisons of all pairs."""

from __future__ import annotations

import math
import random
import re

import pytest

from propensity.llm.neighbours import nearest_neighbours
from propensity.llm.shingle_join import similar_groups
from propensity.plans import store


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "one two", "two one", "a b c d e", "A b c d e f"]
    for length in (6, 12, 13, 30, 60, 150, 400):
        for _ in range(4):
            base = draw.choices(words, k=length)
            texts.append(" ".join(base))
            for changes in (0, 1, 2, 3, max(1, length // 45), max(1, length // 40)):
                near = list(base)
                for _ in range(changes):
                    near[draw.randrange(length)] = draw.choice(words)
                texts += [" ".join(near), " ".join(near[:length - changes])]
    # One large group: a chain of changes beside plain copies.
    chain = draw.choices(words, k=80)
    for step in range(30):
        chain[draw.randrange(80)] = f"new{step}"
        texts += [" ".join(chain)] * 2
    texts.append(" ".join(draw.choices(words, k=20000)))
    draw.shuffle(texts)
    rows = [(i, t, i) for i, t in enumerate(texts)]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string, node int")).collect()
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t, _ in rows}
    assert {r.doc_id: r.component_id for r in found} == expected_groups(dict(enumerate(texts)))


def test_groups_of_an_empty_table_and_of_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert similar_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, None)]
    assert sorted(r.component_id for r in similar_groups(spark.createDataFrame(rows, schema)).collect()) == [1, 1, 1, 3]


def test_near_copies_meet_though_many_short_texts_share_their_phrases(spark):
    core = [f"{c}26" for c in "abcdefghijklm"]
    # The words are chosen so that the first two texts share two segments: each is
    # tied to the leader of one, and over 32 other texts hold each.
    texts = [[*core, "n4"], [*core, "n0"], ["p2978", *core, "n4"], ["p4605", *core, "n0"]]
    texts += [phrase + [f"{c}{i}" for c in "vwxyz"] for phrase in (core[:6], core[2:8]) for i in range(150)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected_groups(dict(rows))


def test_rows_without_an_id_part_no_near_copies(spark):
    rows = []
    for i in range(0, 60, 2):
        words = [f"{i}w{j}" for j in range(30)]
        rows += [(i, " ".join([*words, "x"])), (i + 1, " ".join(["y", *words])), (None, " ".join(words))]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id is not None) == [
        (i, i - i % 2) for i in range(60)]
    assert [(r.n_shingles, r.component_id) for r in found if r.doc_id is None] == [(26, None)] * 30


def test_texts_exactly_similar_enough_are_linked(spark):
    rows = []
    for i in range(0, 300, 3):
        words = [f"{i}w{j}" for j in range(14)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:12])), (i + 2, " ".join(words[2:]))]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 3 for i in range(300)}


def test_edited_copies_are_not_all_compared_with_each_other(spark, monkeypatch):
    draw = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 300):
        # Up to three changed words leave a text similar to the first one, more don't.
        words = list(base)
        for at in draw.sample(range(5, 145, 5), i % 7):
            words[at] = f"new{i}at{at}"
        rows.append((i, " ".join(words)))
    pairs, write = [], store.materialize

    def counted(table, *args):
        stored = write(table, *args)
        if {"a", "b"} <= set(stored.columns):
            pairs.append(stored.count())
        return stored

    monkeypatch.setattr(store, "materialize", counted)
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected_groups(dict(rows))
    assert max(pairs) < 5 * len(rows)


def test_neighbours_equal_a_comparison_of_all_vectors(spark):
    draw = random.Random(2)
    vectors = [(i, [draw.gauss(0, 1) for _ in range(6 if i % 10 else 3)], "x") for i in range(300)]
    vectors[7] = (7, list(vectors[8][1]), "x")
    vectors += [(400, None, "x"), (401, [0.0] * 6, "x"), (402, [math.nan] * 6, "x"), (403, [None] + [1.0] * 5, "x"),
                (404, [math.inf] * 6, "x"), (405, [1e-9] * 6, "x")]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, score string")
    found = nearest_neighbours(table.where("vec_id % 4 = 0"), table, k=5).collect()
    usable = {i: v for i, v, _ in vectors if v and None not in v and any(v) and all(map(math.isfinite, v))}
    for query in (i for i in usable if i % 4 == 0):
        near = sorted((math.dist(usable[query], v), i) for i, v in usable.items()
                      if i != query and len(v) == len(usable[query]))[:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [(rank, i) for rank, i, _ in own] == [(n + 1, i) for n, (_, i) in enumerate(near)]
        assert [s for *_, s in own] == pytest.approx([d for d, _ in near])
    assert {r.query_id for r in found} == {i for i in usable if i % 4 == 0}


def test_neighbours_of_empty_and_tiny_tables(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [3.0])], "vec_id long, embedding array<double>")
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table, table.limit(0)).count() == 0
    assert sorted(map(tuple, nearest_neighbours(table, table).collect())) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]


def test_neighbours_never_send_vectors_to_the_driver(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(40)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table.where("vec_id % 4 = 0"), table)
    assert len(found.collect()) == 100
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
