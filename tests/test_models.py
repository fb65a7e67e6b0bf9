"""Fitted models recover a planted rule, and the daily run resumes without
refitting.

The planted rule: a (user, item) pair is bought on the label day exactly when
it was carted in the last 24 hours of the window.  Every model must rank those
pairs well above the base rate."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest

from conftest import write_tables
from propensity.plans import jobs, models

END = dt.datetime(2014, 12, 17)


def _planted_log(seed: int = 7):
    rnd = random.Random(seed)
    rows = []

    def add(u, i, b, ts):
        rows.append((u, i, b, None, i % 5, ts, ts + dt.timedelta(hours=1)))

    for u in range(1, 301):
        for i in rnd.sample(range(1, 41), 4):
            for _ in range(rnd.randint(1, 6)):
                add(u, i, 1, END - dt.timedelta(hours=rnd.randint(1, 600)))
            if rnd.random() < 0.15:
                add(u, i, 3, END - dt.timedelta(hours=rnd.randint(1, 24)))
                add(u, i, 4, END + dt.timedelta(hours=rnd.randint(0, 23)))
            elif rnd.random() < 0.3:
                add(u, i, 3, END - dt.timedelta(hours=rnd.randint(30, 400)))
    return rows


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("planted"))
    periods = [("train", dt.datetime(2014, 11, 18), END, END.date(), dt.date(2014, 12, 12), 60, 15)]
    catalog = [(i, None, i % 5) for i in range(1, 41)]
    return write_tables(spark, folder, _planted_log(), catalog, periods)


def test_every_model_ranks_planted_buyers_first(spark, planted, tmp_path):
    run = jobs.Run(spark, planted, work=str(tmp_path / "work"))
    labelled = run.period("train").labelled
    base_rate = labelled.filter("label = 1.0").count() / labelled.count()
    report = {r.model: r for r in jobs.compare_models(run, k=40).collect()}
    assert set(report) == set(jobs.COMPARED_MODELS)
    for name, row in report.items():
        assert row.precision > 3 * base_rate, (name, row.precision, base_rate)
    scores = [r.score for r in run.ranked("logistic_lbfgs", "train").collect()]
    assert all(0 < s < 1 for s in scores) and scores == sorted(scores, reverse=True)
    sgd = run.ranked("logistic_sgd", "train", 40)
    precision = sgd.filter("label = 1.0").count() / sgd.count()
    assert precision > 3 * base_rate


def test_linear_weights_name_every_feature(spark, planted, tmp_path):
    run = jobs.Run(spark, planted, work=str(tmp_path / "work"))
    weights = models.linear_weights(spark, run.model("logistic_lbfgs"))
    assert weights.count() == 130
    assert weights.filter("feature = 'ui_carts_24h'").first().weight > 0


def test_tuning_saves_the_model_with_the_most_hits(spark, planted, tmp_path):
    work = str(tmp_path / "work")
    rows = jobs.tune_logistic(jobs.Run(spark, planted, work=work), [0.0, 0.1, 100.0], "train").orderBy("l2").collect()
    assert [r.l2 for r in rows] == [0.0, 0.1, 100.0] and len({(r.predicted, r.purchases) for r in rows}) == 1
    best, = [r for r in rows if r.chosen]
    assert (best.hits, best.l2) == max((r.hits, r.l2) for r in rows) and best.precision > 0.3
    saved = {r.feature: r.weight for r in spark.read.parquet(f"{work}/models/logistic_tuned").collect()}
    again = jobs.Run(spark, planted, work=work)
    assert jobs.tune_logistic(again, [0.0, 0.1, 100.0], "train").orderBy("l2").collect() == rows
    # A penalty of 100 leaves next to no weight.
    assert len(saved) == 130 and (max(map(abs, saved.values())) < 0.01) == (best.l2 == 100.0)


@pytest.fixture(scope="module")
def three_periods(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("three"))
    day = dt.timedelta(days=1)
    periods = [("train", dt.datetime(2014, 11, 18), END, END.date(), dt.date(2014, 12, 12), 60, 15),
               ("test", dt.datetime(2014, 11, 19), END + day, (END + day).date(),
                dt.date(2014, 12, 12), 50, 15),
               ("live", dt.datetime(2014, 11, 20), END + 2 * day, None, dt.date(2014, 12, 12), 50, 15)]
    catalog = [(i, None, i % 5) for i in range(1, 41)]
    return write_tables(spark, folder, _planted_log(), catalog, periods)


def test_daily_run_resumes_and_delivers_lines(spark, three_periods, tmp_path):
    work = str(tmp_path / "work")
    run = jobs.Run(spark, three_periods, work=work)
    metrics = jobs.daily_run(run).collect()
    assert [r.period for r in metrics] == ["train", "test"]
    assert not os.path.exists(run.scratch.replace("file:", ""))
    marker = os.path.join(work, "models", "random_forest_saved")
    stamp = os.path.getmtime(marker)
    again = jobs.daily_run(jobs.Run(spark, three_periods, work=work)).collect()
    assert again == metrics
    assert os.path.getmtime(marker) == stamp
    ranked = jobs.recommend_next_day(jobs.Run(spark, three_periods, work=work)).collect()
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(a.score >= b.score for a, b in zip(ranked, ranked[1:]))
    lines = [r.value for r in spark.read.text(os.path.join(work, "recommendations",
                                                           "live_lines")).collect()]
    assert lines == [r.line for r in ranked]


def test_a_fit_of_many_rows_gets_larger_tasks_instead_of_many_more(spark):
    keys = spark.range(20).selectExpr("id AS user_id", "id AS item_id", "id AS category")
    parts = [models.fit_input(keys, rows).rdd.getNumPartitions() for rows in (6_000, 200_000, 600_000, 3_600_000)]
    assert parts == [8, 10, 24, 36]
