"""One large text file read in parts gives the lines and numbers of the whole."""

from __future__ import annotations

import os

from propensity.sources.large_text import load_behavior_file, read_numbered_lines

GOOD = "1,10,1,9q8yyk8,100,2014-11-18 0"
# Made up for the test: headers, damaged lines, foreign line ends and no last line feed.
LINES = ["﻿user_id,item_id,behavior_type,user_geohash,item_category,time", GOOD, GOOD + "\r", "", " ",
         "a\rb c", "é" * 300, GOOD.replace("1,10", "2,20"), "user_id again", "1,2,3"] * 9 + [GOOD]


def test_numbers_do_not_depend_on_how_the_file_is_cut(spark, scratch):
    path = f"{scratch}/log.csv"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(LINES))
    # The reader itself takes away a mark at the very start of the file.
    expected = [(i + 1, line if i else line[1:]) for i, line in enumerate(LINES)]
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    for size in ("100", "1000", before):
        spark.conf.set(setting, size)
        lines = read_numbered_lines(spark, path)
        assert sorted(tuple(r) for r in lines.collect()) == expected
        assert size != "100" or lines.rdd.getNumPartitions() > 8
    rows = load_behavior_file(spark, path, f"{scratch}/loaded").collect()
    assert sorted(r.line_no for r in rows) == [i for i, x in expected if x.startswith(("1,10,", "2,20,"))]
    bad = spark.read.parquet(f"{scratch}/loaded").where("quarantined = 'true'").select("line_no", "text").collect()
    assert sorted(map(tuple, bad)) == [(i, x) for i, x in expected if x in ("1,2,3", "a\rb c", "é" * 300)]
    stamp = os.path.getmtime(f"{scratch}/loaded/_SUCCESS")
    assert load_behavior_file(spark, path, f"{scratch}/loaded").count() == len(rows)
    assert os.path.getmtime(f"{scratch}/loaded/_SUCCESS") == stamp
