"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("load_readings", "load_history", "load_cleaned", "load_export", "load_csv_lines")


def duckdb_connection(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if digits is not None and math.isfinite(value):
            return round(value, digits)
        return value
    if isinstance(value, bool):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def spark_rows(df, digits=None):
    return [tuple(_norm(v, digits) for v in row) for row in df.collect()]


def duck_rows(con, sql, digits=None):
    return [tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, digits=None):
    """Same columns (by name) and the same multiset of rows."""
    names = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    duck_cols = [d[0] for d in names]
    assert df.columns == duck_cols, (df.columns, duck_cols)
    left = Counter(spark_rows(df, digits))
    right = Counter(duck_rows(con, sql, digits))
    missing = right - left
    extra = left - right
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in SQL, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}"
    )
