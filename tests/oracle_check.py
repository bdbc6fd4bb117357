"""Compare a job's rows with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

from shelfprice.plans import bot, deals, loading, reports

MODULES = [bot, deals, loading, reports]


def job(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f):
            return f
    raise KeyError(name)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) + 0.0
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def compare(spark, base: str, name: str, sql: str):
    """Returns (spark_rows, duck_rows, only_spark, only_duck) as normalized multisets."""
    df = job(name)(spark, base)
    cols = df.columns
    s_rows = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    d_cols, d_raw = duck(base, sql)
    idx = [d_cols.index(c) for c in cols]
    d_rows = [tuple(_norm(r[i]) for i in idx) for r in d_raw]
    a, b = Counter(s_rows), Counter(d_rows)
    return s_rows, d_rows, list((a - b).elements()), list((b - a).elements())
