"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ["envelopes", "gazetteer", "loader_files", "tweet_export", "people_lines"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_duckdb(sql, data_dir, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out[tuple(_norm(d[c]) for c in columns)] += 1
    return out


def diff(a: Counter, b: Counter, limit=5):
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
