"""Shared fixtures: one local Spark session, the test-data folders, and a result comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA = os.environ["TEST_DATA_DIR"]
SMALL = f"{DATA}/sf0.001"
ODD = f"{DATA}/odd"
MEDIUM = f"{DATA}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cdmspark-test-"))
    yield s


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(sql: str, root: str):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    res = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in res), key=_key)


def assert_same(df, sql: str, root: str):
    got = rows_of(df)
    want = duck_rows(sql, root)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
