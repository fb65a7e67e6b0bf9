"""Invariants of the feature and sampling queries on generated tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_root
from propensity import queries as q
from propensity.operators import features, prepare
from propensity.plans.context import PeriodData
from propensity.sources.tables import load_inputs

KEY = ["user_id", "item_id", "category"]


def _small():
    return os.path.join(data_root(), "sf0.001")


def test_rows_at_or_after_the_window_end_change_nothing(spark):
    inputs = load_inputs(spark, _small())
    data = PeriodData(inputs, "train")
    base = data.pair_features()
    # Shift every row of the label day and later to one hour before the end
    # would change features; dropping them must not.
    trimmed = inputs.actions.filter(F.col("ts") < F.lit(data.period.end))
    inputs2 = type(inputs)(trimmed, inputs.catalog, inputs.periods)
    other = PeriodData(inputs2, "train").pair_features()
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_horizon_counts_are_monotone(spark):
    pf = q.pair_features(spark, _small())
    checks = []
    for behavior, horizons in features.PAIR_TRAILING:
        cols = [f"ui_{behavior}_{h}" for h in horizons]
        checks += [F.col(a) <= F.col(b) for a, b in zip(cols, cols[1:])]
    hours = [f"ui_active_hours_{h}" for h in ["6h", "12h", "24h", "3d", "5d", "all"]]
    checks += [F.col(a) <= F.col(b) for a, b in zip(hours, hours[1:])]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    assert pf.filter(~ok).count() == 0


def test_feature_matrix_has_exactly_the_candidates(spark):
    fm = q.feature_matrix(spark, _small()).select(*KEY)
    cands = q.candidate_pairs(spark, _small())
    assert fm.count() == cands.count()
    assert fm.exceptAll(cands).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    inputs = load_inputs(spark, _small())
    shuffled = type(inputs)(inputs.actions.repartition(13), inputs.catalog, inputs.periods)
    a = PeriodData(inputs, "train").user_features()
    b = PeriodData(shuffled, "train").user_features()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sampling_keeps_every_positive(spark):
    labelled = q.attach_labels(spark, _small())
    sample = q.downsample_negatives(spark, _small())
    pos = labelled.filter("label = 1.0")
    assert pos.join(sample, KEY, "left_anti").count() == 0
    assert sample.join(labelled, KEY, "left_anti").count() == 0


def test_window_offsets_and_ages_add_up(spark):
    w = q.observation_window(spark, _small())
    assert w.filter((F.col("offset") + F.col("age")) != 696).count() == 0
    assert w.agg(F.min("age"), F.max("age")).first() == (1, 696)
    log = q.exclude_days(spark, _small())
    assert log.filter(F.to_date("ts") == F.lit("2014-12-12").cast("date")).count() == 0
    assert prepare.candidate_pairs(w).count() == q.pair_totals(spark, _small()).count()
