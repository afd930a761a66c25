"""Warehouse load jobs over a folder of input tables.

Each job takes a session and the folder holding the landed feed and the warehouse
tables loaded so far (``churn_landing``, ``control_table``, ``dim_*``,
``fact_churn``), runs its load into a fresh warehouse folder under the session's
workspace (the input tables are read in place as the base state) and returns its
result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.functions.clock import batch_id_for
from tidemark.functions.conform import to_int_or_null
from tidemark.operators.scd2 import version_history
from tidemark.operators.units import unit_maxima
from tidemark.operators.watermark import watermark_of
from tidemark.plans.staging import staged_rows
from tidemark.plans.warehouse import UNIT, VERSION_COLUMNS, Warehouse
from tidemark.session import new_workspace
from tidemark.sources.tables import TableSet

# The run clock of a one-off load of everything landed so far.
RUN_TS = dt.datetime(2024, 10, 10, 0, 5, 0)
RUN_DATE = RUN_TS.date()
RUN_BATCH = batch_id_for(RUN_TS)

WAREHOUSE_TABLES = ["dim_location", "dim_service", "dim_customer", "fact_churn", "control_table"]


def open_warehouse(spark: SparkSession, tables_dir: str, label: str) -> tuple[Warehouse, TableSet]:
    """A new warehouse folder whose base state is the given tables."""
    t = TableSet(spark, tables_dir)
    base = {name: getattr(t, name) for name in WAREHOUSE_TABLES}
    return Warehouse(spark, new_workspace(spark, label), base), t


def _load_once(spark: SparkSession, tables_dir: str, until: str, label: str) -> Warehouse:
    wh, t = open_warehouse(spark, tables_dir, label)
    wh.run(t.churn_landing, as_one_batch=RUN_BATCH, run_date=RUN_DATE, until=until)
    return wh


def stage_new_landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage everything landed: conform, quarantine, drop repeats and rows not newer."""
    wh = _load_once(spark, tables_dir, "staging", "stage")
    return wh.appended("staging", only=[RUN_BATCH]).select(*S.STAGING_COLUMNS)


def load_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension after adding the members of newly staged rows."""
    return _load_once(spark, tables_dir, "dim_location", "location").table("dim_location")


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New location members with keys continuing from the existing maximum."""
    wh = _load_once(spark, tables_dir, "dim_location", "keys")
    return wh.appended("dim_location", only=[RUN_BATCH]).select("location_key", *S.LOCATION_COLUMNS)


def load_dim_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service dimension after adding the bundles of newly staged rows."""
    return _load_once(spark, tables_dir, "dim_service", "service").table("dim_service")


def load_dim_customer_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 customer dimension after one load dated the run date."""
    return _load_once(spark, tables_dir, "dim_customer", "customer").table("dim_customer")


def load_fact_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows appended for newly staged rows, after the dimension loads."""
    wh = _load_once(spark, tables_dir, "fact_churn", "fact")
    return wh.appended("fact_churn", only=[RUN_BATCH]).select(*S.FACT_COLUMNS)


def full_refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every table from all landed rows, ignoring earlier loads and watermarks.

    Returns the pre-joined staging-to-key table: each fact with its customer id.
    """
    wh, t = open_warehouse(spark, tables_dir, "refresh")
    wh.refresh(t.churn_landing, RUN_DATE, RUN_BATCH, prejoined=True)
    return wh.prejoined_table()


def run_incremental_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed batch in order; returns the control table afterwards."""
    wh, t = open_warehouse(spark, tables_dir, "incremental")
    wh.run(t.churn_landing)
    return wh.control()


def backfill_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the rows that the watermarks passed over as too old; returns them as staged.

    Daily loads only take rows newer than those before, so a row that lands late is lost to
    staging, dimensions and fact until this job brings it in.
    """
    wh, t = open_warehouse(spark, tables_dir, "backfill")
    wh.run(t.churn_landing)
    report = wh.backfill(t.churn_landing, RUN_DATE)
    return wh.appended("staging", only=[report.run_id]).select(*S.STAGING_COLUMNS)


def release_quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the rows held back for unreadable values, with those empty; returns them as staged.

    One bad field would otherwise keep a whole churn observation out of the reports.
    """
    wh, t = open_warehouse(spark, tables_dir, "release")
    wh.run(t.churn_landing)
    report = wh.release_quarantined(t.churn_landing, RUN_DATE)
    return wh.appended("staging", only=[report.run_id]).select(*S.STAGING_COLUMNS)


def compact_warehouse_tables(spark: SparkSession, tables_dir: str, before: str = "20240901000000") -> DataFrame:
    """Merge the small files of the batches loaded so far, then go on with the next ones.

    ``before`` is the first batch id to load after the merge. Returns the data files of each
    table on either side of the merge, and its rows at the end.
    """
    tables = ["staging", "dim_location", "dim_service", "dim_customer", "fact_churn"]
    wh, t = open_warehouse(spark, tables_dir, "compact")
    wh.run(t.churn_landing.where(F.col(UNIT) < before))
    files_before = {name: wh.data_files(name) for name in tables}
    wh.compact()
    files_after = {name: wh.data_files(name) for name in tables}
    wh.run(t.churn_landing)
    return spark.createDataFrame(
        [(name, wh.table(name).count(), files_before[name], files_after[name]) for name in tables],
        "table_name string, row_count bigint, files_before bigint, files_after bigint")


def undo_last_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every batch and take the last one back out; returns the customer dimension."""
    wh, t = open_warehouse(spark, tables_dir, "undo")
    wh.run(t.churn_landing)
    wh.undo_last_load()
    return wh.table("dim_customer")


def rebuild_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the customer dimension from all landed batches, with every version.

    A refresh loads all batches as one and so keeps one version per customer. This gives the
    versions that loading the batches one after another would, keys restarting at 1.
    """
    rows = staged_rows(TableSet(spark, tables_dir).churn_landing, S.WATERMARK_FLOOR)
    path = new_workspace(spark, "history") + "/dim_customer"
    version_history(rows).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def rebuild_warehouse_by_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the warehouse by the source's own dates; returns each fact with its version.

    Loading by batch gives a late row the customer's version of the day it was loaded. Here
    it gets the version of its own date, as if it had landed in time.
    """
    wh, t = open_warehouse(spark, tables_dir, "by-stamp")
    wh.refresh(t.churn_landing, prejoined=True, by_stamp=True)
    return (wh.prejoined_table(S.STAMP, *VERSION_COLUMNS).where(F.col("customer_key").isNotNull())
              .select("customerid", S.STAMP, *VERSION_COLUMNS, *S.FACT_MEASURES))


def table_summary(wh: Warehouse) -> DataFrame:
    """Row count per warehouse table and the greatest watermark stored for its name."""
    spark = wh.spark
    names = [("staging", S.STAGING_TARGET), ("dim_location", S.LOCATION_TARGET),
             ("dim_service", S.SERVICE_TARGET), ("dim_customer", S.CUSTOMER_TARGET),
             ("fact_churn", S.FACT_TARGET), ("control_table", None)]
    counts = None
    for table, _ in names:
        part = wh.table(table).select(F.lit(table).alias("table_name"), F.lit(1).alias("_one"))
        counts = part if counts is None else counts.unionByName(part)
    counts = counts.groupBy("table_name").agg(F.count("_one").alias("row_count"))
    targets = spark.createDataFrame([(t, n) for t, n in names], "table_name string, _target string")
    marks = (wh.control().groupBy("table_name").agg(F.max("last_load_timestamp").alias("_wm"))
                         .withColumnRenamed("table_name", "_target"))
    return (targets.join(counts, "table_name", "left").join(marks, "_target", "left")
                   .select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                           F.col("_wm").alias("last_load_timestamp")))


def resume_interrupted_run(spark: SparkSession, tables_dir: str, stop_after: int = 5) -> DataFrame:
    """Stop a full incremental run after a write, restart it, and summarise the tables."""
    wh, t = open_warehouse(spark, tables_dir, "resume")
    wh.run(t.churn_landing, stop_after=stop_after)
    wh.run(t.churn_landing)
    return table_summary(wh)


def repeat_completed_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every batch, run the last batch again, and summarise the tables."""
    wh, t = open_warehouse(spark, tables_dir, "repeat")
    report = wh.run(t.churn_landing)
    last = report.batch_ids[-1] if report.batch_ids else None
    if last:
        wh.run(t.churn_landing, batch_ids=[last])
    return table_summary(wh)


def per_batch_staging(wh: Warehouse, batch_ids: list[str], start: dt.datetime) -> DataFrame:
    """Rows staged per batch and the staging watermark after each batch."""
    spark = wh.spark
    staged = wh.appended("staging", only=batch_ids)
    counts = {r[UNIT]: r["n"] for r in staged.groupBy(UNIT).agg(F.count(F.lit(1)).alias("n")).collect()}
    maxima = unit_maxima(staged)
    rows, current = [], start
    for i, b in enumerate(sorted(batch_ids), start=1):
        m = maxima.get(b)
        if m is not None and m > current:
            current = m
        rows.append((i, b, int(counts.get(b, 0)), current))
    return spark.createDataFrame(rows, "iteration int, batch_id string, staged bigint, watermark timestamp_ntz")


def catch_up_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed batch newer than the last processed one, in order.

    The backlog loads as one run whose batches keep their own order and watermarks;
    one row per batch reports what it staged and the staging watermark after it.
    """
    wh, t = open_warehouse(spark, tables_dir, "catchup")
    start = watermark_of(wh.control(), S.STAGING_TARGET)
    last = wh.last_completed_batch()
    backlog = sorted(r[0] for r in t.churn_landing.select(UNIT).distinct().collect() if r[0] > last)
    wh.run(t.churn_landing, batch_ids=backlog)
    return per_batch_staging(wh, backlog, start)


def dimension_growth_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, versions and facts each batch added to the warehouse tables."""
    wh, t = open_warehouse(spark, tables_dir, "growth")
    report = wh.run(t.churn_landing)
    units = report.batch_ids
    batches = spark.createDataFrame([(b,) for b in units], "batch_id string")

    def per_batch(df: DataFrame, name: str, col: str = UNIT) -> DataFrame:
        return (df.where(F.col(col).isin(units)).groupBy(F.col(col).alias(UNIT))
                  .agg(F.count(F.lit(1)).alias(name)))

    customers = wh.customers()
    out = batches
    for frame, name in [(per_batch(wh.appended("staging", only=units), "staged"), "staged"),
                        (per_batch(wh.appended("dim_location", only=units), "new_locations"), "new_locations"),
                        (per_batch(wh.appended("dim_service", only=units), "new_services"), "new_services"),
                        (per_batch(customers, "new_versions"), "new_versions"),
                        (per_batch(customers, "closed_versions", "closed_batch_id"), "closed_versions"),
                        (per_batch(wh.appended("fact_churn", only=units), "facts"), "facts")]:
        out = out.join(frame, UNIT, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return out


def reconcile_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: landed rows, invalid rows, staged rows and the rest (skipped)."""
    wh, t = open_warehouse(spark, tables_dir, "reconcile")
    report = wh.run(t.churn_landing, until="staging")
    units = report.batch_ids

    def per_batch(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(UNIT).agg(F.count(F.lit(1)).alias(name))

    landed = per_batch(t.churn_landing.where(F.col(UNIT).isin(units)), "landed")
    invalid = per_batch(wh.appended("quarantine", only=units), "invalid")
    staged = per_batch(wh.appended("staging", only=units), "staged")
    out = landed.join(invalid, UNIT, "left").join(staged, UNIT, "left")
    return out.select(
        UNIT, F.col("landed").cast("bigint"),
        F.coalesce("invalid", F.lit(0)).cast("bigint").alias("invalid"),
        F.coalesce("staged", F.lit(0)).cast("bigint").alias("staged"),
        (F.col("landed") - F.coalesce("invalid", F.lit(0)) - F.coalesce("staged", F.lit(0)))
        .cast("bigint").alias("skipped"))


def rebuild_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recreate the location dimension from all staged rows, keys restarting at 1.

    The new table goes to a new folder; the old one is never read and overwritten in
    the same step.
    """
    from tidemark.operators.dimensions import new_members
    t = TableSet(spark, tables_dir)
    rows = staged_rows(t.churn_landing.withColumn(UNIT, F.lit(RUN_BATCH)), S.WATERMARK_FLOOR, [RUN_BATCH])
    members = rows.select(*[to_int_or_null(F.col(c)).alias(c) if c == "zip_code" else F.col(c)
                            for c in S.LOCATION_COLUMNS], UNIT)
    empty = spark.createDataFrame([], S.LOCATION_SCHEMA)
    rebuilt = new_members(members, empty, S.LOCATION_COLUMNS, "location_key", dedupe="batch")
    path = new_workspace(spark, "rebuild") + "/dim_location"
    rebuilt.select("location_key", *S.LOCATION_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
