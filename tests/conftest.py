"""Shared fixtures: a local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from candlewick.session import build_session

TABLES = ("instruments", "bar_feed", "bar_pages", "bar_csv_lines", "trades", "signal_log", "model_runs")


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        app_name="candlewick-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "as_integer_ratio"):
            out[c] = s.astype("float64")
        elif s.dtype == object and len(s.dropna()) and type(s.dropna().iloc[0]).__name__ == "date":
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def _plain(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_plain(x) for x in v]
    if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT:
        return None
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rtol: float = 1e-9, atol: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalise(actual).sort_values(key).reset_index(drop=True)
    e = _normalise(expected).sort_values(key).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xf, yf = x.astype("float64").to_numpy(), y.astype("float64").to_numpy()
            both_null = np.isnan(xf) & np.isnan(yf)
            close = np.isclose(xf, yf, rtol=rtol, atol=atol) | both_null
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, first rows\n{a.iloc[bad[:5]]}\n{e.iloc[bad[:5]]}"
        else:
            xs = [_plain(v) for v in x.tolist()]
            ys = [_plain(v) for v in y.tolist()]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c}: {len(bad)} mismatches, first {[(xs[i], ys[i]) for i in bad[:5]]}"


def compare_with_sql(df, sql: str, folder: str, key: list[str], **tol):
    actual = df.toPandas()
    expected = duck(folder).execute(sql).df()
    assert_frames_match(actual, expected, key, **tol)
    return actual
