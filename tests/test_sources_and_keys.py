"""Landing round trips, dense keys and streaming restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tests.conftest import data_dir
from tidemark.operators.keys import assign_keys
from tidemark.sources.tables import TableSet


def test_keys_do_not_depend_on_partitioning(spark):
    df = TableSet(spark, data_dir("sf0.001")).churn_landing.select("customerid", "batch_id", "record_modified")
    order = [F.col("batch_id"), F.col("customerid").asc_nulls_first(), F.col("record_modified").asc_nulls_first()]
    distinct = df.distinct()
    keyed = {}
    for parts in (1, 3, 8):
        out = assign_keys(distinct.repartition(parts), "k", order, start=100, partitions=parts)
        keyed[parts] = sorted((r["k"], r["customerid"], r["batch_id"], r["record_modified"]) for r in out.collect())
    n = distinct.count()
    assert [k for k, *_ in keyed[1]] == list(range(101, 101 + n))
    assert keyed[1] == keyed[3] == keyed[8]
