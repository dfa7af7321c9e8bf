"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

LANDING = ["price_rows", "price_payloads", "company_profiles", "profile_payloads", "index_members", "member_pages"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("n", decimal.Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in values)


def compare(spark_df, con, sql: str):
    """(missing_in_spark, extra_in_spark) as Counters; both empty when equal."""
    rel = con.sql(sql)
    duck_cols = [c.lower() for c in rel.columns]
    spark_cols = [c.lower() for c in spark_df.columns]
    assert duck_cols == spark_cols, f"columns differ: {duck_cols} vs {spark_cols}"
    expected = rows_of(rel.fetchall())
    got = rows_of([tuple(r) for r in spark_df.collect()])
    return expected - got, got - expected
