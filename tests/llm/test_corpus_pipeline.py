"""The corpus pipeline on a small folder: each stage removes what it should and
keeps clean documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ban", "dor", "fel", "gim", "hus", "jak")]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture
def folder(spark, scratch):
    # Made up for the test: the insult, the test question and the mail address.
    draw = random.Random(4)
    text = lambda n=40: " ".join(draw.choices(WORDS, k=n))
    question, copied = text(12), text()
    texts = {i: text() for i in range(100)} | {i: text() + " zorgwump" for i in range(100, 130)}
    texts |= {200: copied, 201: copied, 202: copied + " more", 203: f"{text()} {question} {text()}",
              204: text() + " ann@mail.example.org", 205: None, 206: ""}
    rows = [(i, t, None, None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(100 <= i < 130)) for i in range(125)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_take_effect_and_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(100)) | {200, 204, 205, 206}
    assert kept == [clean | {201, 202, 203}, clean | {203}, clean, clean]
    changed = docs.where("doc_id = 204").first()
    assert changed.text.endswith("[EMAIL]") and changed.n_chars == len(changed.text)


def test_the_whole_run_packs_what_was_kept(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == 104
