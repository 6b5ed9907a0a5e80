"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["op_history", "envelopes", "op_updates", "work_batches", "work_items", "api_errors", "callback_requests",
          "callback_signals", "invoke_calls", "hook_events", "run_logs", "observations", "error_rules", "callback_levels", "lineitem", "orders", "customer"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con.sql(sql).df()


def _canon(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        r = round(float(v), 6)
        return int(r) if r.is_integer() else r
    if isinstance(v, dict):
        return tuple((k, _canon(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _canon(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(_canon(r[c]) for c in columns) for r in df.to_dict("records"))


def spark_rows(sdf, columns: list[str]) -> Counter:
    return Counter(tuple(_canon(r[c]) for c in columns) for r in sdf.collect())


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, (str, tuple)) or isinstance(b, (str, tuple)):
            return a == b
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_close(missing: Counter, extra: Counter):
    """Drop pairs of rows that differ only by float rounding (for example sums in another order)."""
    for row in list(missing.elements()):
        for cand in list(extra.elements()):
            if _close(row, cand):
                missing[row] -= 1
                extra[cand] -= 1
                break
    return +missing, +extra


def assert_same(sdf, expected: pd.DataFrame, limit: int = 5):
    columns = list(expected.columns)
    got = spark_rows(sdf, columns)
    want = rows(expected, columns)
    missing = want - got
    extra = got - want
    if missing and extra and sum(missing.values()) <= 5000:
        missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; columns {columns}\n"
        f"missing e.g. {list(missing)[:limit]}\nextra e.g. {list(extra)[:limit]}")
