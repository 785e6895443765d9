"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["policy_years", "motor_claims", "model_scores", "injury_claims", "mortality_counts",
          "life_table", "survival_subjects", "accident_reports", "car_specs"]


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return out


def _isnull(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (
        isinstance(v, (float, np.floating)) and math.isnan(v))


def _sort_key(v):
    if _isnull(v):
        return (0, "", 0.0)
    if isinstance(v, (float, np.floating, int, np.integer)) and not isinstance(v, (bool, np.bool_)):
        return (1, "", float(v))
    return (1, str(v), 0.0)


def _close(a, b, rtol, atol) -> bool:
    a_null, b_null = _isnull(a), _isnull(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, tuple) or isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, (bool, np.bool_)) or isinstance(b, (bool, np.bool_)):
        return bool(a) == bool(b)
    if isinstance(a, (int, np.integer)) and isinstance(b, (int, np.integer)):
        return int(a) == int(b)
    return pd.Timestamp(a) == pd.Timestamp(b) if hasattr(a, "year") else a == b


def assert_same(got: pd.DataFrame, want: pd.DataFrame, keys=None, rtol=1e-6, atol=1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows {len(got)} != {len(want)}"
    got, want = _normalise(got), _normalise(want)
    order = [list(got.columns).index(c) for c in (keys or got.columns)]
    g = sorted(got.itertuples(index=False, name=None), key=lambda r: [_sort_key(r[i]) for i in order])
    w = sorted(want.itertuples(index=False, name=None), key=lambda r: [_sort_key(r[i]) for i in order])
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(got.columns, a, b):
            assert _close(x, y, rtol, atol), f"row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"


def check_query(spark, root, fn, sql, keys=None, rtol=1e-6, atol=1e-9):
    got = fn(spark, root).toPandas()
    want = duckdb_frame(root, sql)
    assert_same(got, want, keys, rtol, atol)
    return got
