"""Comparison of Spark results with DuckDB reference SQL over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "data_values",
    "data_elements",
    "option_combos",
    "org_units",
    "catalogue",
    "ndw_items",
    "analytics_responses",
    "load_ledger",
    "analytics_facts",
    "org_unit_tree",
    "ndw_stock",
)


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_duckdb(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def diff(spark_rows, sql_rows, limit=5):
    a, b = Counter(spark_rows), Counter(sql_rows)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return only_spark, only_sql
