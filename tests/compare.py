"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["endpoints", "fetches", "municipality_records", "state_records", "landing_files",
          "task_runs", "place_mentions", "customer", "nation", "region", "orders", "supplier", "part"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable, comparable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows_of_spark(df, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(norm(v) for v in r) for r in cur.fetchall()), key=repr)


def compare(df, con, sql) -> tuple[bool, str]:
    cols, expected = rows_of_duck(con, sql)
    if sorted(cols) != sorted(df.columns):
        return False, f"columns differ: spark={df.columns} sql={cols}"
    got = rows_of_spark(df, cols)
    if got == expected:
        return True, f"{len(got)} rows match"
    gs, es = set(got), set(expected)
    extra = [r for r in got if r not in es][:3]
    missing = [r for r in expected if r not in gs][:3]
    return False, (f"spark {len(got)} rows, sql {len(expected)} rows; "
                   f"only in spark: {extra}; only in sql: {missing}")
