"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "atelier", "plans", "sql")


def norm(value):
    """A comparable form of one cell, the same for Spark and DuckDB results."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
        if not isinstance(value, list):
            return norm(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return int(value) if value == int(value) else round(value, 9)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.strftime("%Y-%m-%d 00:00:00.000000")
    return value


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.collect()], columns)


def duckdb_rows(data_dir: str, sql: str, columns) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    frame = con.execute(sql).df()
    con.close()
    return rows_of(frame.to_dict("records"), columns)


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as handle:
        return handle.read()


def reference_names() -> list[str]:
    return sorted(os.path.basename(p)[: -len(".sql")] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))
