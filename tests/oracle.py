"""Comparison of a Spark result with the expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime

import duckdb
import pandas as pd

TABLES = ("trip_records", "batch_files", "pending_trips", "summary_state", "gold_commits", "inbox_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if digits is not None else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits=None):
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql, digits=None):
    out = Counter()
    for r in con.execute(sql).fetchall():
        out[tuple(_norm(v, digits) for v in r)] += 1
    return out


def assert_same(df, folder, sql, digits=None):
    """Same columns and the same multiset of rows (doubles optionally rounded)."""
    con = duck(folder)
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
