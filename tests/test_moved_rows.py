"""Loads of wide rows: what is compared, and what the loads move between tasks."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from tidemark.operators import repeats
from tidemark.operators.dimensions import joined_texts, split_text
from tidemark.operators.repeats import distinct_rows, possible_matches


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_distinct_rows_equal_a_plain_distinct(spark, monkeypatch):
    rows = [(None, "a", 1), (None, "a", 1), ("a", None, 1), ("a", None, 2), ("b", "b", 3), ("b", "b", 3), (None, None, 4)]
    df = spark.createDataFrame(rows, "x string, y string, n int")
    for limit in (repeats.BROADCAST_KEY_LIMIT, 0):
        monkeypatch.setattr(repeats, "BROADCAST_KEY_LIMIT", limit)
        assert sorted(map(str, distinct_rows(df, "x", "y").collect())) == sorted(map(str, df.distinct().collect()))


def test_rows_without_repeats_are_not_shuffled(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("x"), F.lit("wide").alias("y"))
    assert "Exchange" not in plan_text(distinct_rows(df, "x"))


def test_repeats_are_compared_only_after_they_are_moved(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", -0.0), ("b", 1.0)], "x string, y double")
    found = distinct_rows(df, "x")
    moved = [line for line in re.findall(r"Exchange hashpartitioning\(.*", plan_text(found)) if "_key" not in line]
    assert len(moved) == 1 and "REPARTITION_BY_NUM" in moved[0]
    assert sorted((r.x, r.y) for r in found.collect()) == [("a", 0.0), ("b", 1.0)]


def test_only_rows_that_can_match_few_others_are_kept(spark, monkeypatch):
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("", 4)], "x string, n int")
    rows = spark.createDataFrame([("a",), ("a",), (None,)], "x string")
    assert sorted(r.n for r in possible_matches(df, rows, ["x"]).collect()) == [1, 3]
    monkeypatch.setattr(repeats, "BROADCAST_KEY_LIMIT", 0)
    assert possible_matches(df, rows, ["x"]).count() == 4


def test_joined_texts_give_each_value_back(spark):
    # Texts made up for the test, among them the marks that joining itself uses.
    rows = [("a", None, ""), ("", "a", None), ("\x00", "\x01", "\x01n"), ("\x01b", "\x00\x01a", "b|c"), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z string").withColumn("t", joined_texts(["x", "y", "z"]))
    assert [tuple(r) for r in df.select(*[split_text("t", i) for i in range(3)]).collect()] == rows
    assert df.select("t").distinct().count() == len(rows)
