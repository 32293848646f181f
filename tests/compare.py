"""Comparing a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "readings", "assets", "register_updates", "poll_snapshots", "scrubbed_history",
    "metric_history", "flag_events", "telemetry_export",
]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.datetime64) and np.isnat(v):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if isinstance(v, dt.date):
        return np.datetime64(v, "us")
    if isinstance(v, np.datetime64):
        return v.astype("datetime64[us]")
    if isinstance(v, np.generic):
        return v.item()
    return v


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        out[c] = pd.Series([_norm_value(v) for v in s.tolist()], dtype=object)
    return out


def _sort(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    keys = keys or list(df.columns)
    tmp = df.copy()
    sort_cols = []
    for k in keys:
        tmp[f"__k_{k}"] = [repr(x) if not isinstance(x, float) else f"{x:.6e}" for x in df[k].tolist()]
        sort_cols.append(f"__k_{k}")
    return df.loc[tmp.sort_values(sort_cols, kind="mergesort").index].reset_index(drop=True)


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, keys: list[str], rtol: float = 1e-9, atol: float = 1e-9, unordered_lists: tuple[str, ...] = ()):
    a, b = normalize(spark_pdf), normalize(duck_pdf)
    assert list(a.columns) == list(b.columns), f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for c in unordered_lists:
        a[c] = [None if v is None else tuple(sorted(v)) for v in a[c]]
        b[c] = [None if v is None else tuple(sorted(v)) for v in b[c]]
    a, b = _sort(a, keys), _sort(b, keys)
    for c in a.columns:
        x, y = a[c].tolist(), b[c].tolist()
        for i, (u, v) in enumerate(zip(x, y)):
            if u is None or v is None or (isinstance(u, float) and math.isnan(u)) or (isinstance(v, float) and math.isnan(v)):
                un = u is None or (isinstance(u, float) and math.isnan(u))
                vn = v is None or (isinstance(v, float) and math.isnan(v))
                assert un and vn, f"column {c} row {i}: {u!r} vs {v!r}\n{a.iloc[i].to_dict()}\n{b.iloc[i].to_dict()}"
            elif isinstance(u, float) or isinstance(v, float):
                assert math.isclose(float(u), float(v), rel_tol=rtol, abs_tol=atol), f"column {c} row {i}: {u!r} vs {v!r}\n{a.iloc[i].to_dict()}"
            else:
                assert u == v, f"column {c} row {i}: {u!r} vs {v!r}\n{a.iloc[i].to_dict()}\n{b.iloc[i].to_dict()}"
