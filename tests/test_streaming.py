"""Streaming jobs: files land in two waves with a stop in between; the final
tables equal the batch computation and nothing is counted twice."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from propensity.sources import text_ingest
from propensity.streaming import ingest, totals

ACTIONS_DDL = ("user_id bigint, item_id bigint, behavior int, geohash string, category bigint, "
               "ts timestamp_ntz, loaded_at timestamp_ntz")
T = dt.datetime(2014, 12, 10, 8)
EXCLUDED = dt.date(2014, 12, 12)


def _wave(spark, landing: str, name: str, rows, stamp: float) -> None:
    spark.createDataFrame(rows, ACTIONS_DDL).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(landing, name))
    folder = os.path.join(landing, name)
    for f in os.listdir(folder):
        os.utime(os.path.join(folder, f), (stamp, stamp))


def _run(spark, landing, update, checkpoint):
    totals.start_updates(totals.actions_stream(spark, landing), update, checkpoint).awaitTermination()


def test_running_totals_survive_a_restart(spark, scratch):
    landing, output, ckpt = (os.path.join(scratch, n) for n in ("landing", "output", "ckpt"))
    # Made-up actions for the test; the second wave holds a row landing days late.
    first = [(1, 10, 1, None, 100, T, T), (1, 10, 4, None, 100, T, T),
             (2, 20, 1, "abc", 200, T, T),
             (3, 30, 1, None, 300, dt.datetime(2014, 12, 12, 9), T)]
    second = [(1, 10, 1, None, 100, T + dt.timedelta(hours=5), T + dt.timedelta(days=3)),
              (1, 10, 1, None, 100, T - dt.timedelta(days=2), T + dt.timedelta(days=3))]
    table = totals.pair_totals(spark, output)
    update = totals.update_pair_totals(table, [EXCLUDED])
    _wave(spark, landing, "wave1", first, 1_000_000)
    _run(spark, landing, update, ckpt)
    _wave(spark, landing, "wave2", second, 2_000_000)
    _run(spark, landing, update, ckpt)
    _run(spark, landing, update, ckpt)
    expected = {(1, 10): (4, 1, T + dt.timedelta(hours=5)), (2, 20): (1, 0, T)}
    rows = lambda: {(r.user_id, r.item_id): (r.events, r.buys, r.last_ts) for r in table.read().collect()}
    assert rows() == expected
    # A batch that is replayed after it was published changes nothing.
    update(spark.createDataFrame(second, ACTIONS_DDL), 1)
    assert rows() == expected


def test_hourly_counts_update_late_hours(spark, scratch):
    landing, output, ckpt = (os.path.join(scratch, n) for n in ("landing", "output", "ckpt"))
    first = [(1, 10, 1, None, 100, T, T), (2, 10, 1, None, 100, T, T), (2, 10, 1, None, 100, T, T)]
    late = [(3, 11, 1, None, 100, T, T + dt.timedelta(days=2)), (1, 12, 1, None, 100, T, T)]
    hours, seen = totals.hourly_counts(spark, output)
    for name, rows, stamp in (("wave1", first, 1_000_000), ("wave2", late, 2_000_000)):
        _wave(spark, landing, name, rows, stamp)
        _run(spark, landing, totals.update_hourly_counts(hours, seen), ckpt)
    assert [tuple(r) for r in hours.read().collect()] == [(T, 1, 5, 3)]


def test_file_stream_ingest_matches_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    target, ckpt = os.path.join(scratch, "rows"), os.path.join(scratch, "ckpt")
    os.makedirs(os.path.join(landing, "behavior"))
    header = "user_id,item_id,behavior_type,user_geohash,item_category,time\n"
    # Made-up delivery files for the test, one with a malformed row.
    files = {"a.csv": header + "1,10,1,,100,2014-12-01 7\n1,10,1,,100,2014-12-01 7\n",
             "b.csv": header + "2,20,9,,200,2014-12-01 7\n3,30,4,wx4,300,2014-12-02 23\n"}
    for i, (name, text) in enumerate(sorted(files.items())):
        path = os.path.join(landing, "behavior", name)
        with open(path, "w") as out:
            out.write(text)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        lines = ingest.delivered_lines_stream(spark, landing)
        ingest.start_ingest(lines, "behavior", target, ckpt).awaitTermination()
    streamed = ingest.ingested_rows(spark, target)
    batch, _ = text_ingest.parse_behavior_lines(text_ingest.read_text_lines(spark, landing))
    assert streamed.count() == 3
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    quarantine = spark.read.parquet(os.path.join(target, "quarantine"))
    assert [(r.file, r.line_no) for r in quarantine.collect()] == [("behavior/b.csv", 2)]
    assert streamed.filter(F.col("file") == "behavior/a.csv").count() == 2
