"""Compare a job's DataFrame with its SQL statement run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from chromaflow.plans import reference_sql

TABLES = ["feature_sheet", "injections", "countries", "events", "campaign_areas", "campaign_injections"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        ta, tb = pd.Timestamp(a), pd.Timestamp(b)
        if ta.tzinfo is None:
            ta = ta.tz_localize("UTC")
        if tb.tzinfo is None:
            tb = tb.tz_localize("UTC")
        return ta == tb
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str] | None, rel=1e-9, abs_=1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if key:
        got = got.sort_values(key, kind="mergesort").reset_index(drop=True)
        want = want.sort_values(key, kind="mergesort").reset_index(drop=True)
    bad = []
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c], want[c])):
            if not same_value(a, b, rel, abs_):
                bad.append((c, i, a, b))
                if len(bad) > 10:
                    break
    assert not bad, bad[:10]


def check_against_sql(spark_df, folder: str, name: str, key: list[str] | None, rel=1e-9, abs_=1e-9):
    got = spark_df.toPandas()
    want = duck(folder, reference_sql(name))
    assert_frames_match(got, want, key, rel, abs_)
    return got
