"""Frame comparison for tests: same rows, floats equal within tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["quotes", "securities", "portfolios", "holdings", "rebalances", "analyst_views", "factor_defs"]


def duck_connection(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        # DuckDB hands dates over as midnight timestamps; compare both as text.
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, str(v)))
    return out


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in pdf[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol=1e-7, atol=1e-9, name=""):
    assert sorted(got.columns) == sorted(want.columns), f"{name}: columns {list(got.columns)} != {list(want.columns)}"
    cols = list(want.columns)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"{name}: {len(g)} rows, expected {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not _close(x, y, rtol, atol)]
    assert not bad, f"{name}: {len(bad)} rows differ, first: got {bad[0][0]} want {bad[0][1]} (columns {cols})"
