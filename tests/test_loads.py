"""Warehouse loads: golden scenario, sequential equivalence, restarts and repeats."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from tests.compare import normalise
from tidemark.operators.watermark import newer_than
from tidemark.plans.warehouse import Warehouse

TABLES = ["staging", "quarantine", "dim_location", "dim_service", "dim_customer", "fact_churn",
          "control_table"]


def new_root() -> str:
    return tempfile.mkdtemp(prefix="wh-")


def snapshot(wh: Warehouse) -> dict:
    keys = [r[0] for r in wh.table("fact_churn").select("churn_key").collect()]
    assert len(set(keys)) == len(keys)
    return {t: normalise([tuple(r) for r in wh.table(t).drop("churn_key").collect()]) for t in TABLES}


def days(feed, *batches):
    return feed.where(F.col("batch_id").isin(*batches))


def test_watermarks_do_not_shift_with_the_clock_zone(spark, monkeypatch):
    mark = dt.datetime(2024, 7, 12, 10)
    rows = spark.sql("select timestamp_ntz '2024-07-12 11:00:00' as at union all select timestamp_ntz '2024-07-12 10:00:00'")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert [r["at"] for r in newer_than(rows, "at", mark).collect()] == [dt.datetime(2024, 7, 12, 11)]
    finally:
        monkeypatch.undo()
        time.tzset()
