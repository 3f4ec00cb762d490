"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

DONOR_TABLES = ("constituents", "emails", "donations", "tag_mapping", "domain_status")


def norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")), "f")
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in values)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in DONOR_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(a: Counter, b: Counter, limit: int = 5):
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
