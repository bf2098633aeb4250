"""Shared fixtures: one local Spark session, DuckDB over the same tables, and comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from martflow.session import local_session

TABLES = ("log_lines", "db_changes", "catalog_changes", "rule_changes")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="martflow-test-")
    session = local_session(master="local[4]", partitions=4, checkpoint_dir=shared)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each input table registered as a view under its own name, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(v):
    """A comparable form of one value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(sorted((k, normal(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return f"{v:.6f}"
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return normal(v.asDict())
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(normal(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(normal(r[i]) for i in idx) for r in rel.fetchall()), key=repr)


def assert_same(spark_df, con, sql, columns=None, ignore=()):
    """The Spark result and the DuckDB result hold the same rows (as multisets)."""
    cols = [c for c in (columns or spark_df.columns) if c not in ignore]
    got = rows_of_spark(spark_df, cols)
    want = rows_of_duck(con, sql, cols)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from DuckDB\nonly in Spark: {extra}\nonly in DuckDB: {missing}"
        )
