"""Helpers to compare a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ["raw_policies", "raw_premium_payments", "raw_claims", "landing_csv_lines", "landing_claim_json"]


def duck(base_dir: str, sql: str, tables=RAW_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return str(decimal.Decimal(v).normalize())
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_df, duck_cols, duck_rows, ordered=False):
    assert list(spark_df.columns) == list(duck_cols), (spark_df.columns, duck_cols)
    got = rows_of(spark_df)
    exp = [tuple(norm(x) for x in r) for r in duck_rows]
    if ordered:
        assert got == exp
    else:
        cg, ce = Counter(got), Counter(exp)
        missing = list((ce - cg).items())[:5]
        extra = list((cg - ce).items())[:5]
        assert cg == ce, f"rows differ: {len(got)} vs {len(exp)}; missing {missing}; extra {extra}"
