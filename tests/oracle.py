"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb

from hublink.sources.tables import HUB_TABLES


MATCH_TABLES = ("match_party", "match_contact", "match_review")


def duckdb_views(path: str, tables=(*HUB_TABLES, *MATCH_TABLES)) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in tables:
        file = os.path.join(path, f"{name}.parquet")
        if os.path.exists(file):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dict):
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    if got != want:
        missing = want - got
        extra = got - want
        raise AssertionError(
            f"rows differ: {sum(got.values())} got, {sum(want.values())} expected; "
            f"missing {list(missing.items())[:5]}, extra {list(extra.items())[:5]}")
