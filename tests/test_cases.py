"""Edge cases the generated tables do not reach."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import write_tables
from propensity import queries as q
from propensity.functions.affinity import prefix_affinity
from propensity.functions.columns import sampling_draw
from propensity.operators import prepare, ranking, sampling
from propensity.periods import Period
from propensity.plans import models

T0 = dt.datetime(2014, 11, 18)
TRAIN = ("train", T0, dt.datetime(2014, 12, 17), dt.date(2014, 12, 17), dt.date(2014, 12, 12), 5, 15)


def _row(u, i, b, g, c, ts):
    return (u, i, b, g, c, ts, ts + dt.timedelta(hours=2))


def test_latest_location_ties_take_greatest_geohash(spark, scratch):
    at = dt.datetime(2014, 12, 16, 20)
    actions = [_row(1, 10, 1, "9q8aaaa", 100, at), _row(1, 10, 1, "9q8zzzz", 100, at),
               _row(1, 10, 1, "zzzzzzz", 100, at - dt.timedelta(hours=1))]
    folder = write_tables(spark, scratch, actions, [(10, "9q8a", 100)], [TRAIN])
    assert q.user_latest_geohash(spark, folder).first().geohash == "9q8zzzz"
    assert q.pair_latest_region(spark, folder).first().region == "9q8zz"


def test_pair_under_two_categories_is_two_candidates(spark, scratch):
    at = dt.datetime(2014, 12, 10)
    actions = [_row(1, 10, 1, None, 100, at), _row(1, 10, 1, None, 200, at)]
    folder = write_tables(spark, scratch, actions, [(10, "abcde", 100)], [TRAIN])
    assert q.candidate_pairs(spark, folder).count() == 2
    assert q.feature_matrix(spark, folder).count() == 2
    user = q.user_features(spark, folder).first()
    assert (user.u_items_all, user.u_categories_all) == (1, 2)
    assert q.item_features(spark, folder).first().i_users_all == 1


def test_hours_follow_the_calendar_across_month_and_year_ends(spark):
    rows = [(dt.datetime(2014, 11, 30, 23),), (dt.datetime(2014, 12, 1, 0),),
            (dt.datetime(2015, 1, 1, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    hours = [r.hour for r in prepare.hour_index(df).orderBy("ts").collect()]
    assert hours == [311, 312, 312 + 31 * 24]
    period = Period("p", dt.datetime(2014, 12, 31), dt.datetime(2015, 1, 2), None, None)
    w = prepare.observation_window(df.select(F.lit(1).alias("user_id"), F.lit(1).alias("item_id"),
                                             F.lit(1).alias("behavior"), F.lit("").alias("geohash"),
                                             F.lit(1).alias("category"), "ts"), period)
    assert [(r.offset, r.age) for r in w.collect()] == [(24, 24)]


def test_prefix_affinity_handles_short_strings(spark):
    probes = spark.createDataFrame([(1, "9q8"), (1, "9q8yyk8"), (1, None), (2, "x")],
                                   "item_id bigint, probe string")
    targets = spark.createDataFrame([(1, "9q8yyk8"), (1, "9q8"), (2, "X")],
                                    "item_id bigint, target string")
    got = {(r.item_id, r.probe): r.affinity
           for r in prefix_affinity(probes, targets).collect()}
    assert got == {(1, "9q8"): 3, (1, "9q8yyk8"): 7}


def test_metrics_with_empty_inputs_are_zero(spark):
    empty = spark.createDataFrame([], "user_id bigint, item_id bigint, category bigint, label double")
    m = ranking.precision_recall_f1(empty, empty.select("user_id")).first()
    assert (m.ranked, m.hits, m.purchases, m.precision, m.recall, m.f1) == (0, 0, 0, 0.0, 0.0, 0.0)
    one = spark.createDataFrame([(1, 1, 1, 0.0)], empty.schema)
    m = ranking.precision_recall_f1(one, one.select("user_id")).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)


def test_sampling_without_positives_or_negatives(spark):
    schema = "user_id bigint, item_id bigint, category bigint, label double"
    negatives = spark.createDataFrame([(i, 1, 1, 0.0) for i in range(20)], schema)
    assert sampling.downsample_negatives(negatives, 15).count() == 0
    assert sampling.class_balance(negatives, 15).first().fraction == 0.0
    positives = spark.createDataFrame([(i, 1, 1, 1.0) for i in range(5)], schema)
    assert sampling.downsample_negatives(positives, 15).count() == 5
    assert sampling.class_balance(positives, 15).first().fraction is None
    with pytest.raises(ValueError, match="both classes"):
        models.fit_pipeline(negatives, "random_forest")


def test_sampling_draw_matches_known_value(spark):
    df = spark.createDataFrame([(1, 10, 100)], "user_id bigint, item_id bigint, category bigint")
    assert df.select(sampling_draw().alias("u")).first().u == pytest.approx(3778859347 / 2 ** 32)


def test_ranking_ties_break_on_key_text(spark):
    scored = spark.createDataFrame([(10, 10, 100, 5, 0.0), (1, 10, 100, 5, 0.0), (2, 1, 1, 9, 1.0)],
                                   "user_id bigint, item_id bigint, category bigint, "
                                   "score bigint, label double")
    top = ranking.top_k(scored, 3).orderBy("rank").collect()
    assert [(r.rank, r.user_id) for r in top] == [(1, 2), (2, 1), (3, 10)]
    lines = ranking.format_recommendations(ranking.top_k(scored, 2)).orderBy("rank").collect()
    assert [r.line for r in lines] == ["2,1", "1,10"]


def test_windows_do_not_depend_on_the_session_time_zone(spark):
    import os

    from conftest import data_root
    folder = os.path.join(data_root(), "sf0.001")
    before = q.pair_features(spark, folder).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = q.pair_features(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(before) == sorted(after)
