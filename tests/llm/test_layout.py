"""Packing, sharding and chat formatting: exact round trips and their laws."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from propensity.llm import chat
from propensity.llm.packing import pack_pieces, packing_patterns
from propensity.llm.queries import balanced_shards
from propensity.llm.residual_packing import best_fit, pack_residually
from propensity.llm.sharding import assign_shards, rebalance, slot_bytes, slot_of
from propensity.llm.tokens import cut_pieces


def test_packed_ids_give_back_every_text(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "one  two   three \n\n four", "</s> <|endoftext|> é 漢字", "long words " * 3000,
             "ends in spaces  ", "\n \n", " " * 200_000, "x<|endoftext|>y", "a" * 5000]
    texts += [f"text {i} " * (1 + i % 90) for i in range(200)]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    packed = pack_pieces(cut_pieces(documents, path, sequence=64), sequence=64).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc, text in enumerate(texts):
        own = sorted((r for r in packed if r.doc_id == doc), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and sum(ends.values()) > 0.9 * 64 * len(ends)


def test_patterns_hold_exactly_the_items(spark):
    histogram = {4: 1000, 12: 70, 36: 33, 60: 5, 64: 2}
    packed: dict[int, int] = {}
    for uses, items in packing_patterns(histogram, 64):
        assert sum(items) <= 64
        for item in items:
            packed[item] = packed.get(item, 0) + uses
    assert packed == histogram and packing_patterns({}, 64) == []


def test_best_fit_leaves_at_most_one_bin_half_empty():
    sizes = np.random.default_rng(3).integers(1, 65, 5000)
    bins, offsets, fills = best_fit(sizes, 64)
    assert fills.tolist() == np.bincount(bins, sizes).tolist() and fills.max() <= 64 and (fills <= 32).sum() <= 1
    assert len(fills) <= 1.02 * sizes.sum() / 64 and best_fit(sizes[:0], 64)[2].tolist() == []


def test_residual_packing_keeps_every_piece_and_merges_open_bins(spark):
    """Pieces in many small tasks, with repeated rows, extra columns and clashing names."""
    rows = [(i % 900, 0, 1 + (i * i) % 64, "x", -1) for i in range(3000)] + [(7, 0, 40, "x", -1)] * 500
    pieces = spark.createDataFrame(rows, "doc_id long, start long, length long, fill string, offset int")
    packed = pack_residually(pieces, sequence=64, together=40)
    found = packed.collect()
    assert packed.columns == ["doc_id", "start", "length", "fill", "sequence_id", "offset"]
    assert sorted((r.doc_id, r.length) for r in found) == sorted((r[0], r[2]) for r in rows)
    ends: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and sum(e <= 32 for e in ends.values()) <= 1
    alone = best_fit(np.array([r[2] for r in rows]), 64)[2]
    assert len(ends) <= 1.05 * len(alone)
    assert pack_residually(pieces.limit(0)).count() == 0


def test_packing_an_empty_table(spark):
    pieces = spark.createDataFrame([], "doc_id long, start long, length long")
    assert pack_pieces(pieces).count() == 0


def test_shards_hold_equal_bytes_and_rebalancing_moves_few_slots(spark):
    records = spark.range(20000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 50 + 16).alias("size"), slot_of(F.col("id")).alias("virtual_slot"))
    sizes = slot_bytes(records, "virtual_slot", "size")
    before = rebalance(None, sizes, 8)
    placed = assign_shards(records, "size", before)
    shards = placed.groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.max("position").alias(
        "last"), F.count_distinct("position").alias("places")).collect()
    assert len(shards) == 8 and all(s.n == s.places == s.last + 1 for s in shards)
    assert max(s.bytes for s in shards) < 1.02 * min(s.bytes for s in shards)
    after = rebalance(before, sizes, 9)
    moved = [n for n, a, b in zip(sizes, before.shard_of, after.shard_of) if a != b]
    assert after.version == 2 and sum(moved) < 0.2 * sum(sizes)
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_new_documents_move_few_of_the_old_ones(spark, scratch):
    def shards(first: int, end: int) -> dict[int, int]:
        texts = spark.range(first, end).select(F.col("id").alias("doc_id"), F.repeat(
            F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
        texts.write.mode("append").parquet(f"{scratch}/documents.parquet")
        return {r.doc_id: r.shard for r in balanced_shards(spark, scratch).select("doc_id", "shard").collect()}

    before, after = shards(0, 20000), shards(20000, 22000)
    assert len(after) == 22000 and sum(after[d] != s for d, s in before.items()) < 0.2 * len(before)
    assert shards(0, 0) == after


def test_sharding_an_empty_table(spark):
    records = spark.createDataFrame([], "doc_id long, size long, virtual_slot int")
    assert assign_shards(records, "size", rebalance(None, slot_bytes(records, "virtual_slot", "size"), 3)).count() == 0


def test_chat_texts_come_back_and_only_answers_are_learned(spark):
    # Made up for the test: turns that say control strings, whole, escaped and cut.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nyes", "<\\|im_end|>", "<\\\\/s> <", "",
             "$1 \\ é", None, "|im_end|>"]
    rows = [(c, t, "assistant" if t % 2 else "user", texts[(t + c) % len(texts)]) for c in range(8) for t in range(8)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").select(
        "conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts"))
    read = chat.format_conversations(turns).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss")).alias("loss")).collect()
    for row in read:
        own = [(r, x or "") for c, _, r, x in rows if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.loss == "".join(x for r, x in own if r == "assistant")
        assert row.formatted.count("<|im_start|>") == 8 and "</s>" not in row.formatted


def test_chat_attachments_keep_their_order(spark):
    turns = spark.createDataFrame([
        (1, 0, "user", [("text", "see", None, None), ("image", None, "a.png", None), ("document", None, "b.pdf", 9)]),
        (1, 1, None, None)], f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(turns).first()
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 576), ("document", "b.pdf", 9)]
    assert "see\n<|image|>\n<|document|>" in row.formatted and row.loss == []
    assert chat.format_conversations(turns.limit(0)).count() == 0
