"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "precip_obs",
    "raw_records",
    "api_pages",
    "station_stats",
    "run_state",
    "refresh_log",
    "table_versions",
    "version_files",
    "data_files",
]


def data_dir(scale: str) -> str:
    """Folder of one test-data scale (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def norm(v):
    """A hashable, tolerance-rounded form of one value."""
    if v is None:
        return None
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(norm(x) for x in list(v))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows(records) -> Counter:
    return Counter(repr(tuple(norm(x) for x in r)) for r in records)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_same(spark_df, con, sql: str) -> None:
    """The DataFrame equals the SQL result as a multiset, with the same columns."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = rows(cur.fetchall())
    assert spark_df.columns == cols
    got = rows(spark_df.collect())
    if got != expected:
        extra = list((got - expected).elements())[:5]
        missing = list((expected - got).elements())[:5]
        raise AssertionError(f"rows differ; unexpected {extra}; missing {missing}")
