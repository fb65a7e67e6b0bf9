"""Plan shape: the feature matrix stays JVM-side, has no row-copying Expand
and no Cartesian product, and window filters reach the Parquet scan."""

from __future__ import annotations

import os
import re

from conftest import data_root
from propensity import queries as q
from propensity.operators import activity, labels
from propensity.plans import matrix
from propensity.plans.context import PeriodData
from propensity.sources.tables import load_inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_matrix_plan_shape(spark):
    data = PeriodData(load_inputs(spark, os.path.join(data_root(), "sf0.001")), "train")
    plan = _plan(matrix.feature_matrix(data))
    for bad in ("Expand", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_window_filters_are_pushed_to_the_scan(spark):
    plan = _plan(q.observation_window(spark, os.path.join(data_root(), "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "GreaterThanOrEqual(ts" in scan and "LessThan(ts" in scan


def test_candidates_are_summarised_after_one_shuffle_of_the_log(spark):
    folder = os.path.join(data_root(), "sf0.001")
    assert _plan(q.pair_features(spark, folder)).count("Exchange hashpartitioning") == 1
    # Nothing is joined to the candidates by their whole key.
    data = PeriodData(load_inputs(spark, folder), "train", materialize=True)
    assert "hashpartitioning(user_id, item_id, category" not in re.sub(
        r"#\d+L?", "", _plan(matrix.feature_matrix(data)))


def test_training_rows_are_drawn_from_the_stored_summary(spark):
    data = PeriodData(load_inputs(spark, os.path.join(data_root(), "sf0.001")), "train", materialize=True)
    assert "hashpartitioning(user_id, item_id, category" not in re.sub(r"#\d+L?", "", _plan(matrix.training_set(data)))
    # The stored labels are those that a join by the whole key gives.
    expected = labels.attach_labels(data.candidates, data.purchases)
    assert data.labelled.exceptAll(expected).count() == expected.exceptAll(data.labelled).count() == 0
    assert data.labelled.where("label = 1").count() > 0


def test_places_are_worked_out_after_equal_geohashes_are_counted(spark):
    plan = _plan(q.nearest_item_distance(spark, os.path.join(data_root(), "sf0.001")))
    assert not [line for line in plan.splitlines() if "Filter " in line and "aggregate(" in line]


def test_tasks_that_summarise_the_log_have_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(activity, "ROWS_PER_TASK", 10)
    rows = spark.range(1000).selectExpr("id AS user_id", "id AS item_id")
    assert activity.deal(rows).rdd.getNumPartitions() == 100


def test_no_task_sorts_the_candidates_of_a_hot_item_to_find_it_in_the_catalog(spark):
    plan = _plan(q.candidates_in_catalog(spark, os.path.join(data_root(), "sf0.001")))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
