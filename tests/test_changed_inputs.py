"""Late, odd and replaced inputs: nothing is lost, and no old state is reused."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from propensity.plans import models
from propensity.session import dataset_tag
from propensity.sources import text_ingest
from propensity.streaming import ingest

GOOD = "1,10,1,9q8yyk8,100,2014-11-18 0"


def _write(folder: str, name: str, text: str, age_days: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as out:
        out.write(text)
    stamp = time.time() - 86400 * age_days
    os.utime(path, (stamp, stamp))


def test_a_stream_loads_a_backfilled_file_with_an_old_date(spark, scratch):
    landing = f"{scratch}/landing"

    def load() -> int:
        lines = ingest.delivered_lines_stream(spark, landing)
        ingest.start_ingest(lines, "behavior", f"{scratch}/out", f"{scratch}/progress").awaitTermination()
        return ingest.ingested_rows(spark, f"{scratch}/out").count()

    _write(landing, "new.csv", GOOD + "\n")
    assert load() == 1
    _write(landing, "old.csv", GOOD + "\n", age_days=30)
    assert load() == 2


def test_ids_with_a_trailing_return_are_malformed(spark):
    # Made up: lines damaged by doubled and misplaced carriage returns.
    lines = spark.createDataFrame(
        [("f", 1, GOOD + "\r"), ("f", 2, GOOD + "\r\r"), ("f", 3, GOOD.replace("1,10", "1\r,10"))],
        "file string, line_no bigint, line string")
    typed, quarantine = text_ingest.parse_behavior_lines(lines)
    assert [r.line_no for r in typed.collect()] == [1]
    assert sorted(r.line_no for r in quarantine.collect()) == [2, 3]


def test_a_first_load_without_a_good_line_is_empty(spark, scratch):
    _write(f"{scratch}/in x", "a +b.csv", "broken\n")
    lines = text_ingest.read_text_lines(spark, f"{scratch}/in x")
    assert lines.first().file == "a +b.csv"
    assert text_ingest.load_files(spark, lines, "behavior", f"{scratch}/out").count() == 0
    _write(f"{scratch}/in x", "c.csv", GOOD)
    lines = text_ingest.read_text_lines(spark, f"{scratch}/in x")
    assert text_ingest.load_files(spark, lines, "behavior", f"{scratch}/out").count() == 1


def test_saved_state_belongs_to_the_content_of_a_folder(spark, scratch):
    table = f"{scratch}/data/actions.parquet"
    spark.range(5).write.parquet(table)
    tag = dataset_tag(spark, f"{scratch}/data")
    assert dataset_tag(spark, f"{scratch}/data") == tag
    spark.range(6).write.mode("overwrite").parquet(table)
    assert dataset_tag(spark, f"{scratch}/data") != tag


def test_a_forest_does_not_depend_on_the_partitions_of_its_input(spark, monkeypatch):
    monkeypatch.setitem(models.FOREST_PARAMS, "numTrees", 10)
    rows = spark.range(600).select(
        F.col("id").alias("user_id"), F.col("id").alias("item_id"), F.lit(1).alias("category"),
        (F.col("id") % 5 == 0).cast("double").alias("label"),
        *[(F.xxhash64("id", F.lit(c)) % 50).cast("double").alias(c) for c in models.FEATURE_COLUMNS])
    found = []
    for parts in (2, 11):
        fitted = models.fit_pipeline(rows.repartition(parts), "random_forest")
        found.append([r.score for r in models.score("random_forest", fitted, rows).orderBy("user_id").collect()])
    assert found[0] == found[1]
