"""Approximate counts against exact ones, delivered lines read back, and the
laws of model rankings."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_root
from propensity import queries as q
from propensity.session import work_dir
from propensity.sources import sinks


def _within(joined, exact: str, estimate: str):
    rows = joined.select(exact, estimate).collect()
    small = [(a, b) for a, b in rows if a <= 100]
    large = [(a, b) for a, b in rows if a > 100]
    assert all(float(a) == b for a, b in small)
    assert all(b >= 1 for a, b in rows if a > 0)
    if large:
        close = sum(abs(b - a) / a <= 0.05 for a, b in large)
        assert close >= 0.95 * len(large)


def test_approximate_reach_per_item(spark):
    d = os.path.join(data_root(), "sf0.01")
    joined = q.approx_item_distinct_users(spark, d).join(q.item_distinct_users(spark, d), "item_id")
    assert joined.count() == q.item_distinct_users(spark, d).count()
    _within(joined, "i_users_all", "users_estimate")
    _within(joined, "i_users_24h", "users_24h_estimate")


def test_approximate_items_per_user(spark):
    d = os.path.join(data_root(), "sf0.01")
    joined = q.approx_user_distinct_items(spark, d).join(q.user_distinct_items(spark, d), "user_id")
    _within(joined, "u_items_all", "items_estimate")
    _within(joined, "u_items_5d", "items_5d_estimate")


def test_delivered_lines_read_back_in_rank_order(spark):
    d = os.path.join(data_root(), "sf0.001")
    ranked = q.format_recommendations(spark, d).orderBy("rank").collect()
    path = work_dir(spark, d, "delivery", "live_fixed_score_lines")
    assert sinks.read_text_lines(spark, path) == [r.line for r in ranked]
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))


def test_model_ranking_laws(spark):
    d = os.path.join(data_root(), "sf0.001")
    ranked = q.rank_random_forest(spark, d)
    rows = ranked.orderBy("rank").collect()
    candidates = q.candidates_in_catalog(spark, d, "test").count()
    assert len(rows) == min(500, candidates)
    assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    labels = q.attach_labels(spark, d, "test")
    mismatched = ranked.join(labels, ["user_id", "item_id", "category"]) \
        .filter(ranked["label"] != labels["label"]).count()
    assert mismatched == 0
    assert ranked.filter(F.col("score").isNull()).count() == 0
