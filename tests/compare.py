"""Multiset comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ["churn_landing", "churn_source", "control_table", "dim_location", "dim_service",
                "dim_customer", "fact_churn"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_result, oracle_result, columns_checked: int | None = None):
    a, b = normalise(spark_result), normalise(oracle_result)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"results differ: spark-only {only_a}; sql-only {only_b}; "
                             f"sizes {sum(a.values())} vs {sum(b.values())}")
