"""Approximate monitoring queries and the churn model, against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from tests.conftest import data_dir
from tidemark.functions.conform import parse_bigint
from tidemark.operators.activity import active_customers, summarise_batches
from tidemark.plans.model import train_and_score
from tidemark.plans.source_jobs import approx_churn_score_quantiles, approx_distinct_customers_per_batch
from tidemark.plans.staged_jobs import staged
from tidemark.sources.tables import TableSet


def test_distinct_customers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    approx = {r[0]: r[1] for r in approx_distinct_customers_per_batch(spark, folder).collect()}
    exact = {r[0]: r[1] for r in TableSet(spark, folder).churn_landing.groupBy("batch_id")
             .agg(F.countDistinct("customerid")).collect()}
    assert set(approx) == set(exact)
    for b, n in exact.items():
        assert abs(approx[b] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    got = {r[0]: (r[1], r[2]) for r in approx_churn_score_quantiles(spark, folder).collect()}
    scores = (TableSet(spark, folder).churn_landing
              .select("batch_id", parse_bigint(F.col("churn_score")).alias("s"))
              .where(F.col("s").isNotNull()).groupBy("batch_id").agg(F.sort_array(F.collect_list("s")).alias("v")))
    for b, values in ((r[0], r[1]) for r in scores.collect()):
        n = len(values)
        tol = math.ceil(0.01 * n)
        for q, est in zip((0.5, 0.9), got[b]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_churn_model_holdout_auc(spark):
    scored, auc = train_and_score(staged(TableSet(spark, data_dir("sf0.01"))))
    assert auc >= 0.65
    probs = scored.agg(F.min("churn_probability"), F.max("churn_probability"), F.count("*")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    assert scored.select("customerid").distinct().count() == probs[2]


def test_rows_to_learn_from_are_converted_only_once(spark, tmp_path):
    tables = TableSet(spark, data_dir("sf0.001"))
    stored = staged(tables, store=str(tmp_path / "rows"))
    assert not any("churn_landing" in file for file in stored.inputFiles())
    assert sorted(map(str, stored.collect())) == sorted(map(str, staged(tables).collect()))


def test_summarised_batches_are_not_read_again(spark):
    rows = spark.createDataFrame([("20240712235959", None), ("20240713235959", "A"), ("20240713235959", "A"),
                                  ("20240801235959", "B")], "batch_id string, customerid string")
    first = summarise_batches(rows.where("batch_id < '202408'"))
    later = summarise_batches(rows, known=first)
    assert [r["batch_id"] for r in later.collect()] == ["20240801235959"]
    active = {str(r["day"]): r["customers"] for r in active_customers(first.unionByName(later), 30).collect()}
    assert active == {"2024-07-12": 0, "2024-07-13": 1, "2024-08-01": 2}
