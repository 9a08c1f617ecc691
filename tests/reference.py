"""Helpers that compare a job's rows with its reference SQL run on DuckDB over the same tables."""

import datetime as dt
import decimal
import math
import os

import duckdb


def normalise(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{round(v, 9):.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def duckdb_rows(table_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(table_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(table_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted(repr(tuple(normalise(x) for x in r)) for r in cur.fetchall())


def spark_rows(df):
    return df.columns, sorted(repr(tuple(normalise(x) for x in r)) for r in df.collect())
