"""Run reference SQL on DuckDB over the same Parquet tables and compare with Spark."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["item_bank", "calib_responses", "test_sessions", "answer_log", "proctor_frames",
          "face_captures", "learner_records", "skill_profiles", "quiz_questions",
          "quiz_submissions", "similarity_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        if isinstance(out[col].dtype, pd.DatetimeTZDtype):
            out[col] = out[col].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            out[col] = out[col].astype("datetime64[us]")
    return out


def _equal(a, b, tol: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    try:
        a_null = a_null or bool(pd.isna(a))
        b_null = b_null or bool(pd.isna(b))
    except (TypeError, ValueError):
        pass
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "tolist"):
        a = a.tolist()
    if hasattr(b, "tolist"):
        b = b.tolist()
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_equal(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_equal(a[k], b[k], tol) for k in a)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], tol: float = 1e-9,
                max_report: int = 5) -> None:
    """Same columns in the same order, same row multiset (matched on ``keys``)."""
    got = _norm(spark_df.toPandas())
    exp = _norm(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if keys:
        got = got.sort_values(keys, kind="stable").reset_index(drop=True)
        exp = exp.sort_values(keys, kind="stable").reset_index(drop=True)
    bad = []
    for i in range(len(got)):
        for col in got.columns:
            if not _equal(got.at[i, col], exp.at[i, col], tol):
                bad.append((i, col, got.at[i, col], exp.at[i, col],
                            {k: got.at[i, k] for k in keys}))
                break
        if len(bad) >= max_report:
            break
    assert not bad, f"mismatches: {bad}"
