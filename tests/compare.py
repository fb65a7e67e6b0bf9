"""Result comparison against the DuckDB reference statements."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["actions", "catalog", "periods", "raw_lines"]


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same(df, sql: str, data_dir: str, ordered_by: str | None = None):
    """The Spark DataFrame and the SQL give the same multiset of rows with
    the same column names."""
    names, expected = duckdb_result(sql, data_dir)
    assert df.columns == names, (df.columns, names)
    got = df.collect()
    if ordered_by:
        got = sorted(got, key=lambda r: r[ordered_by])
        idx = names.index(ordered_by)
        expected = sorted(expected, key=lambda r: r[idx])
        assert [tuple(_norm(v) for v in r) for r in got] == \
            [tuple(_norm(v) for v in r) for r in expected]
        return
    g, e = normalise(got), normalise(expected)
    assert len(g) == len(e), (len(g), len(e))
    if g != e:
        diff = [(a, b) for a, b in zip(g, e) if a != b][:3]
        raise AssertionError(f"rows differ, first: {diff}")
