"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["telemetry", "tool_runs", "rul_forecasts", "machine_stops", "plant_scenarios", "model_trees"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((1, v) if not isinstance(v, (dt.date, dt.datetime)) else (1, str(v)))
    return tuple((a, str(b)) if not isinstance(b, (int, float)) else (a, b) for a, b in out)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    got = [c for c in rel.columns]
    idx = [got.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _close(a, b, rel=1e-6, abs_=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def assert_same_rows(spark_df, con, sql, rel=1e-6, abs_=1e-7):
    cols = spark_df.columns
    left = sorted(rows_of_spark(spark_df), key=_key)
    right = sorted(rows_of_duck(con, sql, cols), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel, abs_), f"column {c}: {x!r} != {y!r}\n spark={a}\n duck ={b}"
