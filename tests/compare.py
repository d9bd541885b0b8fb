"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("span_messages", "trace_batches", "span_events", "series_points", "rollup_specs", "events")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    import datetime as dt
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and pd.isna(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in v.tolist())
    return v


def rows_of_pandas(pdf: pd.DataFrame, columns) -> Counter:
    out = Counter()
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out[tuple(_norm_value(v) for v in rec)] += 1
    return out


def spark_rows(df) -> Counter:
    return rows_of_pandas(df.toPandas(), df.columns)


def duck_rows(con, sql: str, columns) -> Counter:
    return rows_of_pandas(con.execute(sql).fetchdf(), columns)


def assert_same_rows(df, con, sql: str):
    cols = df.columns
    got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs duckdb {sum(want.values())}; "
            f"only in spark {extra}; only in duckdb {missing}")
