"""Shared fixtures: one local Spark session, the store tables, a DuckDB connection."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from spantide.schemas import TABLES
from spantide.session import local_session

STORE_TABLES = list(TABLES)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="spantide-test-ckpt-")
    session = local_session(cores=4, checkpoint=ckpt, app="spantide-tests")
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    """The main test tables: sf0.01, or another folder named by TEST_TABLES (e.g. odd)."""
    return os.path.join(data_root(), os.environ.get("TEST_TABLES", "sf0.01"))


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_over(folder: str):
    """A DuckDB connection with one view per store table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf01):
    con = duck_over(sf01)
    yield con
    con.close()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def store_dir(request):
    """The sf0.01 tables and the small copy with NULLs, repeats and repeated keys."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def duck_store(store_dir):
    con = duck_over(store_dir)
    yield con
    con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    """Compare a Spark result with expected rows, order-free, doubles to 9 digits."""
    columns = columns or list(spark_df.columns)
    got = spark_df.select(*columns).toPandas()
    a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
