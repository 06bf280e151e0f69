"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

from pyspark.sql import DataFrame


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df: DataFrame, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in df.collect())


def duck_rows(con, sql: str, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df: DataFrame, con, sql: str, places: int = 9) -> None:
    got = spark_rows(df, places)
    want = duck_rows(con, sql, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )


TABLES = (
    "talks", "talk_details", "talk_tags", "related_videos", "like_toggles",
    "tag_requests", "next_requests", "api_responses", "talk_analysis", "archive_earlier", "archive_later", "archive_likes",
)


def duck_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
