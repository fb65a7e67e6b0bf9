"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` input folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from propensity.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="propensity-tests-")
    session = build_session(
        master="local[8]", app_name="propensity-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


ACTIONS_DDL = ("user_id bigint, item_id bigint, behavior int, geohash string, category bigint, "
               "ts timestamp_ntz, loaded_at timestamp_ntz")
CATALOG_DDL = "item_id bigint, geohash string, category bigint"
PERIODS_DDL = ("period string, begin_ts timestamp_ntz, end_ts timestamp_ntz, label_day date, "
               "excluded_day date, top_k int, neg_per_pos int")


def write_tables(spark, folder: str, actions, catalog, periods) -> str:
    """Write small hand-made tables as the Parquet layout the queries read."""
    spark.createDataFrame(actions, ACTIONS_DDL).write.mode("overwrite").parquet(
        os.path.join(folder, "actions.parquet"))
    spark.createDataFrame(catalog, CATALOG_DDL).write.mode("overwrite").parquet(
        os.path.join(folder, "catalog.parquet"))
    spark.createDataFrame(periods, PERIODS_DDL).write.mode("overwrite").parquet(
        os.path.join(folder, "periods.parquet"))
    return folder


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
