"""Helpers for comparing Spark results with DuckDB reference SQL or pandas."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base: str, sql: str) -> pd.DataFrame:
    """Run SQL over every Parquet table in ``base``, each registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif df[c].dtype == bool or str(df[c].dtype) == "boolean":
            df[c] = df[c].astype("object")
    keys = [c for c in df.columns if df[c].dtype == object or "datetime" in str(df[c].dtype)]
    keys += [c for c in df.columns if c not in keys]
    return df.sort_values(keys, kind="stable", na_position="first").reset_index(drop=True)


def assert_same(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-6) -> None:
    """Same columns, same rows in any order, numbers equal within ``tol``; NULL and NaN match each other."""
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    a, b = _norm(got), _norm(want)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and x.dtype != object:
            xv, yv = x.to_numpy(dtype="float64"), y.to_numpy(dtype="float64")
            ok = np.isclose(xv, yv, rtol=tol, atol=tol) | (np.isnan(xv) & np.isnan(yv))
            assert ok.all(), f"{c}: {xv[~ok][:3]} against {yv[~ok][:3]}"
        else:
            xs = x.astype(str).replace({"None": "nan", "NaT": "nan", "<NA>": "nan"}).to_numpy()
            ys = y.astype(str).replace({"None": "nan", "NaT": "nan", "<NA>": "nan"}).to_numpy()
            bad = xs != ys
            assert not bad.any(), f"{c}: {xs[bad][:3]} against {ys[bad][:3]}"
