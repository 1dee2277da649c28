"""Run a job next to its reference SQL in DuckDB and compare the results as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from dailymart.sources.tables import LANDING_TABLES, table_path


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str, columns) -> Counter:
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})")
    return Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def compare(df, con, sql: str) -> tuple[bool, str]:
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql, df.columns)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra = got - want
    missing = want - got
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
                   f"only in spark: {list(extra.items())[:3]}; only in sql: {list(missing.items())[:3]}")
