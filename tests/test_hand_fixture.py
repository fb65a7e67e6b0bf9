"""A small hand-made log with values worked out by hand: window edges, the
excluded day, horizon boundaries, repeated actions, a buy in the first hour,
unknown locations, an item outside the catalog and a buyer with no window
activity."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import write_tables
from propensity import queries as q

LOG = """1,10,1,9q8yyk8,100,2014-11-18 00
1,10,4,,100,2014-12-12 10
1,10,2,9q8yyk9,100,2014-12-14 00
1,10,1,,100,2014-12-16 17
1,10,1,,100,2014-12-16 18
1,10,1,,100,2014-12-16 18
1,10,3,9q8yzzz,100,2014-12-16 20
1,20,4,dr5regw,200,2014-12-16 23
2,10,1,,100,2014-12-15 09
2,30,4,,100,2014-11-18 00
3,10,1,,100,2014-12-16 06
3,30,1,9q8yyk0,100,2014-12-16 07
1,10,4,,100,2014-12-17 00
1,10,4,,100,2014-12-17 05
2,30,4,,100,2014-12-17 08
4,10,4,,100,2014-12-17 09"""

CATALOG = [(10, "9q8yyk8", 100), (10, "9q8yyk8", 100), (10, "dr5xxxx", 100), (20, "", 200),
           (40, "u4pruyd", 300)]


def _actions():
    rows = []
    for line in LOG.splitlines():
        u, i, b, g, c, t = line.split(",")
        ts = dt.datetime.strptime(t, "%Y-%m-%d %H")
        rows.append((int(u), int(i), int(b), g, int(c), ts, ts + dt.timedelta(hours=1)))
    return rows


@pytest.fixture(scope="module")
def hand(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand"))
    periods = [("train", dt.datetime(2014, 11, 18), dt.datetime(2014, 12, 17),
                dt.date(2014, 12, 17), dt.date(2014, 12, 12), 3, 15)]
    return write_tables(spark, folder, _actions(), CATALOG, periods)


def _by_key(df, *cols):
    return {(r["user_id"], r["item_id"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_pair_values(spark, hand):
    got = _by_key(q.pair_features(spark, hand), "ui_events", "ui_buys", "ui_first_event",
                  "ui_last_event", "ui_last_buy", "ui_active_hours_all")
    assert got == {(1, 10): (6, 0, 0, 692, 0, 5), (1, 20): (1, 1, 695, 695, 695, 1),
                   (2, 10): (1, 0, 657, 657, 0, 1), (2, 30): (1, 1, 0, 0, 0, 1),
                   (3, 10): (1, 0, 678, 678, 0, 1), (3, 30): (1, 0, 679, 679, 0, 1)}
    row = q.pair_features(spark, hand).filter("user_id = 1 AND item_id = 10").first()
    assert (row.ui_clicks_6h, row.ui_clicks_12h, row.ui_favorites_3d, row.ui_last_cart) == \
        (2, 3, 1, 692)
    assert row.ui_favorite_share == pytest.approx(1 / 6)


def test_geo_values(spark, hand):
    geo = _by_key(q.geo_features(spark, hand), "geo_latest_affinity", "geo_modal_affinity",
                  "geo_pair_affinity")
    full = _by_key(q.geohash_affinity(spark, hand), "geo_geohash_affinity")
    assert geo == {(1, 10): (3, 5, 4), (1, 20): (0, 0, 0), (2, 10): (0, 0, 0),
                   (2, 30): (0, 0, 0), (3, 10): (5, 5, 0), (3, 30): (0, 0, 0)}
    assert {k: v[0] for k, v in full.items()} == {(1, 10): 4, (1, 20): 0, (2, 10): 0,
                                                   (2, 30): 0, (3, 10): 6, (3, 30): 0}


def test_item_and_user_values(spark, hand):
    items = {r.item_id: (r.i_events, r.i_users_all, r.i_users_24h, r.i_conversion_all)
             for r in q.item_features(spark, hand).collect()}
    assert items[10][:3] == (8, 3, 2) and items[10][3] == 0
    assert items[20][:3] == (1, 1, 1) and items[20][3] == pytest.approx(1 / 2)
    assert items[30][:3] == (2, 2, 1) and items[30][3] == pytest.approx(1 / 3)
    users = {r.user_id: (r.u_events, r.u_conversion_all, r.u_category_diversity_all)
             for r in q.user_features(spark, hand).collect()}
    assert users[1][0] == 7 and users[2][0] == 2 and users[3][0] == 2
    assert users[1][1] == pytest.approx(1 / 2.1) and users[2][1] == pytest.approx(1 / 2.1)
    assert users[3][1] == 0
    assert users[1][2] == pytest.approx(2 / 2.1) and users[3][2] == pytest.approx(1 / 2.1)


def test_scores_labels_and_metrics(spark, hand):
    top = q.top_k(spark, hand).orderBy("rank").collect()
    assert [(r.user_id, r.item_id, r.score, r.label) for r in top] == [
        (1, 10, 29, 1.0), (1, 20, 16, 0.0), (3, 10, 4, 0.0)]
    labels = {(r.user_id, r.item_id) for r in q.purchase_labels(spark, hand).collect()}
    assert labels == {(1, 10), (2, 30), (4, 10)}
    m = q.precision_recall_f1(spark, hand).first()
    assert (m.ranked, m.hits, m.purchases) == (3, 1, 2)
    assert m.precision == pytest.approx(1 / 3) and m.recall == pytest.approx(1 / 2)
    assert m.f1 == pytest.approx(0.4)


def test_feature_matrix_keeps_every_candidate(spark, hand):
    fm = q.feature_matrix(spark, hand)
    assert fm.count() == 6
    assert len(fm.columns) == 3 + 130
    nulls = fm.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in fm.columns]).first()
    assert sum(nulls) == 0
