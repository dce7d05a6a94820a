"""Shared fixtures: one local Spark session and the point-cloud tables in DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("cloud_points", "cloud_files", "clip_boxes", "run_requests")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("pointframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def folder(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def duck(name: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder(name), t)}.parquet')")
    return con


def _same(a, b, rel: float) -> bool:
    if a is None or (isinstance(a, float) and pd.isna(a) and not math.isnan(a)):
        a = None
    if b is None or (isinstance(b, float) and pd.isna(b) and not math.isnan(b)):
        b = None
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    if hasattr(a, "tolist"):
        a = a.tolist()
    if hasattr(b, "tolist"):
        b = b.tolist()
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return list(a) == list(b)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        a, b = a.replace(tzinfo=None), b.replace(tzinfo=None)
    return a == b


def rows_of(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same_rows(actual: list[dict], expected: list[dict], key, rel: float = 1e-9):
    """Compare two row sets keyed by ``key``: same keys, same values."""
    key = [key] if isinstance(key, str) else list(key)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"

    def k(r):
        return tuple((v is None, v) for v in (r[c] for c in key))

    a = sorted(actual, key=k)
    e = sorted(expected, key=k)
    for ra, re_ in zip(a, e):
        assert set(ra) == set(re_), f"columns {sorted(ra)} != {sorted(re_)}"
        for c in ra:
            assert _same(ra[c], re_[c], rel), f"key {[ra[x] for x in key]}: {c} = {ra[c]!r}, expected {re_[c]!r}"


def sql_rows(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]
