"""Shared test helpers: DuckDB over the landed tables and multiset comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

TABLES = ("post_records", "geo_records", "user_records", "stream_records", "topic_messages")


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    return v


def normalise(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, expected_cols, expected_rows):
    got_cols = spark_df.columns
    assert got_cols == list(expected_cols), (got_cols, expected_cols)
    got = normalise(spark_df.collect())
    want = normalise(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}")
