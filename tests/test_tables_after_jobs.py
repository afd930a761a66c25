"""Properties of jobs whose surrogate keys are open, over the given tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows, normalise
from tests.conftest import data_dir
from tidemark import schema as S
from tidemark.plans import load_jobs, report_jobs, staged_jobs
from tidemark.plans.oracle_sql import STAGED_WITH
from tidemark.sources.tables import TableSet

MEMBERS = ", ".join("CAST(zip_code AS INTEGER) AS zip_code" if c == "zip_code" else c for c in S.LOCATION_COLUMNS)


def rows_of(df):
    return normalise([tuple(r) for r in df.collect()])


def test_rebuilt_locations_are_the_staged_ones(spark):
    folder = data_dir("odd")
    rebuilt = load_jobs.rebuild_dim_location(spark, folder)
    sql = STAGED_WITH.replace("record_modified > wm.w", "record_modified > TIMESTAMP '1900-01-01'")
    assert rows_of(rebuilt.drop("location_key")) == normalise(duckdb_rows(folder, f"{sql} SELECT DISTINCT {MEMBERS} FROM staged"))
    keys = sorted(r[0] for r in rebuilt.select("location_key").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_new_locations_get_the_next_keys(spark):
    folder = data_dir("odd")
    added = load_jobs.assign_surrogate_keys(spark, folder)
    wanted = f"{STAGED_WITH} SELECT DISTINCT {MEMBERS} FROM staged EXCEPT SELECT {', '.join(S.LOCATION_COLUMNS)} FROM dim_location"
    assert rows_of(added.drop("location_key")) == normalise(duckdb_rows(folder, wanted))
    top = TableSet(spark, folder).dim_location.agg(F.max("location_key")).first()[0]
    keys = sorted(r[0] for r in added.select("location_key").collect())
    assert keys == list(range(top + 1, top + 1 + len(keys)))


def test_growth_by_batch_adds_up(spark):
    folder = data_dir("odd")
    growth = load_jobs.dimension_growth_by_batch(spark, folder).toPandas().set_index("batch_id")
    staged = staged_jobs.staged_rows_by_batch(spark, folder)
    per_batch = {r["batch_id"]: r["n"] for r in staged.groupBy("batch_id").agg(F.count("*").alias("n")).collect()}
    assert {b: n for b, n in growth["staged"].items() if n} == per_batch
    with_id = staged.where("customerid is not null").count()
    assert growth["facts"].sum() == with_id and (growth["closed_versions"] <= growth["facts"]).all()
    assert growth["new_versions"].sum() > growth["closed_versions"].sum() > 0


def test_repaired_history_has_no_problem(spark):
    dim = TableSet(spark, data_dir("odd")).dim_customer
    repaired = report_jobs.repair_customer_versions(spark, data_dir("odd"))
    kept = ["customer_key", "customerid", *S.CUSTOMER_ATTRIBUTES, "effectivedate"]
    assert rows_of(repaired.select(*kept)) == rows_of(dim.select(*kept))
    named = repaired.where("customerid is not null").toPandas().sort_values(["customerid", "effectivedate", "customer_key"])
    for _, rows in named.groupby("customerid"):
        assert list(rows["iscurrent"]) == [False] * (len(rows) - 1) + [True]
        assert list(rows["enddate"]) == [*rows["effectivedate"][1:], S.OPEN_END]
