"""Shared fixtures: one local Spark session, the table folders and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]

TABLES = (
    "main_data",
    "satellite_a",
    "satellite_b",
    "satellite_c",
    "wire_records",
    "prior_state",
    "schema_versions",
)


def data_dir(name: str) -> str:
    """Folder of one table set: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("keyfold-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyfold-ck-"))
    yield session


def norm(v):
    """Plain comparable form of a collected value."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def duck_rows(folder: str, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in duck(folder).execute(sql).fetchall()), key=repr)


def assert_same_rows(df: DataFrame, folder: str, sql: str, columns: list[str] | None = None):
    """The DataFrame and the SQL give the same multiset of rows."""
    if columns:
        df = df.select(*columns)
    got = spark_rows(df)
    want = duck_rows(folder, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g!r}\n want {w!r}"
