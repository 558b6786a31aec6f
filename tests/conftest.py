"""Shared fixtures: one local Spark session and DuckDB views over the shop's tables."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from tidemark.session import build_session

TABLES = ["user_behavior", "behavior_lines", "url_visits", "sensor_readings", "login_events",
          "order_events", "payment_receipts", "log_events", "user_stays", "control_events",
          "order_info", "user_info", "documents"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="tidemark-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g",
                                   "spark.sql.warehouse.dir":
                                       tempfile.mkdtemp(prefix="tidemark-warehouse-")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1; given by TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="tidemark-test-")


def duck_views(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if str(s.dtype).startswith("datetime"):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.dt.strftime("%Y-%m-%d %H:%M:%S.%f").where(s.notna(), "None")
        else:
            df[c] = s.map(_canon)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def _canon(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return "None"
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, _dt.datetime):
        if v.tzinfo:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, _dt.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    if isinstance(v, (bytes, bytearray)):
        return repr(bytes(v))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return str([_canon(x) for x in v])
    if isinstance(v, dict):
        return str(sorted((k, _canon(x)) for k, x in v.items()))
    return str(v)


def _float_columns(df: pd.DataFrame) -> list[str]:
    return [c for c in df.columns if str(df[c].dtype).startswith(("float", "Float"))]


def assert_same_rows(spark_df, expected: pd.DataFrame, rel_tol: float = 1e-9) -> None:
    """Order-insensitive comparison of a Spark result with expected rows.

    Non-float columns must be equal; float columns may differ by ``rel_tol`` (sums of doubles
    depend on the order of addition).
    """
    got = spark_df.toPandas()
    expected = expected[list(got.columns)]
    floats = sorted(set(_float_columns(got)) | set(_float_columns(expected)))
    others = [c for c in got.columns if c not in floats]
    a = _normalise(got.astype({c: "float64" for c in floats}))
    b = _normalise(expected.astype({c: "float64" for c in floats}))
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if others:
        a = a.sort_values(others + floats).reset_index(drop=True)
        b = b.sort_values(others + floats).reset_index(drop=True)
        mismatch = (a[others] != b[others]).any(axis=1)
        assert not mismatch.any(), pd.concat([a[mismatch].head(10), b[mismatch].head(10)]).to_string()
    for c in floats:
        x = pd.to_numeric(a[c].replace("None", None), errors="coerce").astype(float)
        y = pd.to_numeric(b[c].replace("None", None), errors="coerce").astype(float)
        same = (x.isna() & y.isna()) | ((x - y).abs() <= rel_tol * (1 + y.abs()))
        assert same.all(), pd.concat([a[~same].head(10), b[~same].head(10)]).to_string()


def assert_matches_sql(spark_df, base: str, sql: str) -> None:
    assert_same_rows(spark_df, duck_views(base).execute(sql).df())
