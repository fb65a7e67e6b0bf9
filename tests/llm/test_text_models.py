"""Text models on labelled rows with a planted signal, scored on unseen rows."""

from __future__ import annotations

import random

from propensity.llm.language import language_classifier
from propensity.llm.toxicity import toxicity_scorer

PLAIN = "the river bends past old stone houses where people sell bread fish and paper every morning".split()


def test_toxicity_finds_gapped_and_padded_insults(spark):
    # Made up for the test: an insult that no language has.
    draw = random.Random(1)
    sentence = lambda *extra: " ".join(draw.sample(PLAIN, 8) + list(extra))
    rows = [(sentence("zorgwump"), 1) for _ in range(60)] + [(sentence(), 0) for _ in range(300)] + [(None, 1)]
    rows += rows[:1] * 50
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    score = toxicity_scorer(table.drop("toxic"), table.drop("text"))
    unseen = [(sentence("zorgwump"), 1), (sentence("zorg-wump"), 1), (sentence("zorrgwump"), 1),
              (sentence("zo.rgwump"), 1), (sentence(), 0), (sentence("lantern"), 0), ("", 0), (None, 0),
              ("bread " * 50000, 0)]
    found = spark.createDataFrame(unseen, "text string, toxic int").select("toxic", score("text").alias("s")).collect()
    assert all(0 <= r.s <= 1 and (r.s >= 0.3) == (r.toxic == 1) for r in found), found


def test_toxicity_without_labelled_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    score = toxicity_scorer(empty, empty)
    assert spark.createDataFrame([("a",)], "text string").select(score("text").alias("s")).first().s == 0


def test_languages_of_unseen_texts(spark):
    draw = random.Random(3)
    words = {"a": PLAIN, "b": "der fluss biegt sich an alten häusern vorbei wo leute jeden morgen brot kaufen".split(),
             "c": "река течёт мимо старых домов где люди каждое утро продают хлеб".split()}
    text = lambda lang: " ".join(draw.choices(words[lang], k=12))
    rows = [(i, text(lang), lang) for i, lang in enumerate("abc" * 40)] + [(900, None, "a"), (901, "x", None)]
    classify = language_classifier(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = [(text(lang), lang) for lang in "abc" * 5] + [(None, "und"), ("", "und"), ("12 !?", "und"),
                                                            (text("b") * 5000, "b")]
    found = spark.createDataFrame(unseen, "text string, lang string").select(
        "lang", classify("text").alias("c")).collect()
    assert all(r.c.lang == r.lang and 0 <= r.c.score <= 1 for r in found), found


def test_languages_without_labelled_rows(spark):
    classify = language_classifier(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert spark.createDataFrame([("abc",)], "text string").select(classify("text").alias("c")).first().c.lang == "und"
