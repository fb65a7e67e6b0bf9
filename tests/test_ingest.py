"""Text ingest: parsing rules, quarantine, and loads that never repeat a file."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import assert_same
from conftest import data_root
from propensity import queries as q
from propensity.session import standing_dir
from propensity.sources import text_ingest, text_ingest_sql

HEADER = "user_id,item_id,behavior_type,user_geohash,item_category,time"

# Made-up delivery files for the test: a byte-order mark, carriage returns,
# a repeated header, blank lines and malformed rows.
FILE_A = ("﻿" + HEADER + "\r\n"
          "1,10,1,9q8yyk8,100,2014-11-18 0\r\n"
          "1,10,1,9q8yyk8,100,2014-11-18 0\r\n"
          "\r\n"
          + HEADER + "\r\n"
          "2,20,4,,200,2014-12-01 17\r\n"
          "3,30,5,,300,2014-12-01 17\r\n"
          "4,40,1,,400,2014-12-01 24\r\n"
          "5,50,1,,500,2014/12/01 10\r\n"
          "6,60,1,,600\r\n"
          "7,70,1,,700,2014-12-01 10,extra\r\n"
          "x,80,1,,800,2014-12-01 10\r\n")
FILE_B = HEADER + "\n8,80,2,wx4g0b,800,2014-02-28 9\n9,90,3,,900,2014-02-30 9\n"


def _deliver(folder: str) -> None:
    os.makedirs(os.path.join(folder, "behavior"), exist_ok=True)
    with open(os.path.join(folder, "behavior", "a.csv"), "w", newline="") as out:
        out.write(FILE_A)


def test_parse_and_quarantine(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _deliver(landing)
    lines = text_ingest.read_text_lines(spark, landing)
    assert lines.count() == 12
    typed, quarantine = text_ingest.parse_behavior_lines(lines)
    rows = sorted((r.user_id, r.line_no, r.geohash, str(r.ts)) for r in typed.collect())
    assert rows == [(1, 2, "9q8yyk8", "2014-11-18 00:00:00"), (1, 3, "9q8yyk8", "2014-11-18 00:00:00"),
                    (2, 6, None, "2014-12-01 17:00:00")]
    assert sorted(r.line_no for r in quarantine.collect()) == [7, 8, 9, 10, 11, 12]
    dropped = 3  # two headers and a blank line
    assert typed.count() + quarantine.count() + dropped == lines.count()


def test_reloads_skip_loaded_files(spark, scratch):
    landing = os.path.join(scratch, "landing")
    target = os.path.join(scratch, "tables")
    _deliver(landing)
    first = text_ingest.load_files(spark, text_ingest.read_text_lines(spark, landing),
                                   "behavior", target)
    assert first.count() == 3
    again = text_ingest.load_files(spark, text_ingest.read_text_lines(spark, landing),
                                   "behavior", target)
    assert again.count() == 3
    with open(os.path.join(landing, "behavior", "b.csv"), "w") as out:
        out.write(FILE_B)
    more = text_ingest.load_files(spark, text_ingest.read_text_lines(spark, landing),
                                  "behavior", target)
    assert more.count() == 4
    assert more.filter(F.col("file").endswith("b.csv")).first().category == 800
    quarantine = spark.read.parquet(os.path.join(target, "quarantine"))
    assert quarantine.count() == 7
    # Loaded files are left alone; one that comes with other content replaces its rows.
    marks = lambda name: sorted(os.listdir(f"{target}/rows/source_file=behavior%2F{name}"))
    before = marks("a.csv")
    with open(os.path.join(landing, "behavior", "b.csv"), "a") as out:
        out.write("9,90,3,,900,2014-03-01 9\n")
    last = text_ingest.load_files(spark, text_ingest.read_text_lines(spark, landing), "behavior", target)
    assert last.count() == 5 and marks("a.csv") == before


def test_ingest_matches_reference_sql(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    assert_same(q.ingest_behavior_log(spark, data_dir), text_ingest_sql.INGEST_BEHAVIOR_LOG_SQL,
                data_dir)
    assert_same(q.ingest_item_catalog(spark, data_dir), text_ingest_sql.INGEST_ITEM_CATALOG_SQL,
                data_dir)
    quarantine = spark.read.parquet(standing_dir(spark, data_dir, "ingest", "behavior", "quarantine"))
    assert_same(quarantine.select("file", "line_no", "text"),
                text_ingest_sql.BEHAVIOR_QUARANTINE_SQL, data_dir)
