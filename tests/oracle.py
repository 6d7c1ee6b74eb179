"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ["covid_daily", "vaccinations", "new_cases_wide", "total_cases_wide",
                  "vaccination_sources"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for c in pdf.columns:
        s = pdf[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            first = s.dropna()
            first = first.iloc[0] if len(first) else None
            if isinstance(first, (dt.date, dt.datetime, pd.Timestamp)):
                s = pd.to_datetime(s)
                if isinstance(s.dtype, pd.DatetimeTZDtype):
                    s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64")
        out[c] = s
    return pd.DataFrame(out)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                     rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns in the same order, and the same rows after sorting by ``keys``."""
    assert list(actual.columns) == list(expected.columns), (
        f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a = _normalize(actual).sort_values(keys, na_position="last", kind="mergesort")
    e = _normalize(expected).sort_values(keys, na_position="last", kind="mergesort")
    a = a.reset_index(drop=True)
    e = e.reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            xv, yv = x.to_numpy(), y.to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, (
                f"column {c} differs at {len(bad)} rows, e.g.\n"
                f"{a.iloc[bad[:5]]}\nvs\n{e.iloc[bad[:5]]}")
        else:
            xs = x.astype(object).where(x.notna(), None)
            ys = y.astype(object).where(y.notna(), None)
            bad = [i for i, (p, r) in enumerate(zip(xs, ys)) if p != r]
            assert not bad, (
                f"column {c} differs at {len(bad)} rows, e.g.\n"
                f"{a.iloc[bad[:5]]}\nvs\n{e.iloc[bad[:5]]}")


def check_against_sql(spark_df, data_dir: str, sql: str, keys: list[str], **tol) -> None:
    assert_same_rows(spark_df.toPandas(), run_sql(data_dir, sql), keys, **tol)
