"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("roadsight-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        scratch = tempfile.mkdtemp(prefix="roadsight-tests-")
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root()


def sf(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(source: str, tables=("crashes", "crash_updates", "factor_groups", "vehicle_rules")):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(source, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual_df, expected_rel, ordered: bool = False):
    """Compare a Spark DataFrame with a DuckDB result, as rows of plain Python values."""
    expected_cols = [d[0] for d in expected_rel.description]
    assert actual_df.columns == expected_cols, (actual_df.columns, expected_cols)
    a, e = rows_of(actual_df.collect()), rows_of(expected_rel.fetchall())
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"
