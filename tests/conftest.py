"""Shared fixtures: one local Spark session and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os

import pytest

from wattsight.session import build_session
from wattsight.sources.tables import TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4,
                      extra={"spark.driver.memory": "4g", "spark.sql.adaptive.enabled": "true"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duckdb_rows(base: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    import datetime
    import decimal
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _close(a, b, rel=1e-6, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(spark_df, cols, rows, rel=1e-6):
    """Order-insensitive comparison of a Spark result with DuckDB rows, floats with tolerance."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in r) for r in rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"{g} != {w}"


def assert_matches_sql(spark_df, base: str, sql: str, rel=1e-6):
    cols, rows = duckdb_rows(base, sql)
    assert list(spark_df.columns) == cols, f"{spark_df.columns} != {cols}"
    assert_same_rows(spark_df, cols, rows, rel)
