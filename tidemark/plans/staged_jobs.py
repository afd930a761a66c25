"""Jobs over the rows a staging load would add, checked against the dimensions.

They compute the staged rows (conformed, valid, distinct, newer than the staging
watermark) without writing them, then look them up in the dimensions as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.functions.clock import ntz_literal
from tidemark.functions.conform import conform, landed_stamp
from tidemark.functions.nullsafe import all_equal, any_differs
from tidemark.operators.facts import star_join
from tidemark.operators.repeats import distinct_rows
from tidemark.operators.scd2 import latest_state
from tidemark.operators.watermark import newer_than, watermark_of
from tidemark.plans.load_jobs import RUN_DATE
from tidemark.plans.staging import TELLING_COLUMNS, staged_rows, valid_rows
from tidemark.sources.tables import TableSet, spread

ATTRS = S.CUSTOMER_ATTRIBUTES


def staged(t: TableSet, store: str | None = None) -> DataFrame:
    """Rows one staging load of everything landed would add (single batch).

    ``store`` names a new folder to keep the converted rows in. Jobs that go over the rows many
    times then convert the landed text only once.
    """
    wm = watermark_of(t.control_table, S.STAGING_TARGET)
    conformed = conform(spread(t.churn_landing), keep_batch=False)
    if store:
        conformed.write.parquet(store)
        conformed = t.spark.read.schema(conformed.schema).parquet(store)
    return distinct_rows(newer_than(valid_rows(conformed), S.STAMP, wm), *TELLING_COLUMNS)


def rename_landing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows under staging names, values untouched."""
    from tidemark.functions.conform import rename_landing
    return rename_landing(TableSet(spark, tables_dir).churn_landing)


def conform_staging_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows converted to staging types, with the names of unconvertible values."""
    return conform(TableSet(spark, tables_dir).churn_landing)


def filter_newer_than_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows, as text, whose converted stamp is after the staging watermark."""
    t = TableSet(spark, tables_dir)
    wm = watermark_of(t.control_table, S.STAGING_TARGET)
    landing = t.churn_landing
    return landing.where(landed_stamp() > ntz_literal(wm)).select(*landing.columns)


def latest_row_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged customer's latest state: the input of the type-2 load."""
    return latest_state(staged(TableSet(spark, tables_dir)), unit=None)


def _changes(t: TableSet) -> DataFrame:
    latest = latest_state(staged(t), unit=None)
    current = t.dim_customer.where(F.col("iscurrent")).select(
        "customerid", "customer_key", *[F.col(c).alias(f"old_{c}") for c in ATTRS])
    pairs = latest.join(current, "customerid")
    differs = any_differs([(F.col(f"old_{c}"), F.col(c)) for c in ATTRS])
    return pairs.where(differs).select(
        "customerid", "customer_key", *[f"old_{c}" for c in ATTRS],
        *[F.col(c).alias(f"new_{c}") for c in ATTRS])


def detect_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest staged state paired with each differing current version."""
    return _changes(TableSet(spark, tables_dir))


def versions_of_changed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions, history included, of customers with a changed attribute."""
    t = TableSet(spark, tables_dir)
    changed = _changes(t).select("customerid").distinct()
    return t.dim_customer.join(changed, "customerid", "left_semi").select(*S.CUSTOMER_COLUMNS)


def expire_changed_versions(spark: SparkSession, tables_dir: str,
                            run_date: dt.date = RUN_DATE) -> DataFrame:
    """The customer dimension with changed customers' current versions closed."""
    t = TableSet(spark, tables_dir)
    changed = _changes(t).select("customerid").distinct().withColumn("_hit", F.lit(True))
    dim = t.dim_customer.join(changed, "customerid", "left")
    hit = F.col("iscurrent") & F.col("_hit").isNotNull()
    return dim.select(
        "customer_key", "customerid", *ATTRS, "effectivedate",
        F.when(hit, F.lit(run_date)).otherwise(F.col("enddate")).alias("enddate"),
        F.when(hit, F.lit(False)).otherwise(F.col("iscurrent")).alias("iscurrent"))


def lookup_location_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location keys by zip code alone: misses drop, repeated zip codes multiply."""
    t = TableSet(spark, tables_dir)
    rows = staged(t).select("customerid", S.STAMP, "zip_code")
    loc = t.dim_location.select(F.col("zip_code").alias("_zip"), "location_key")
    return (rows.join(loc, rows["zip_code"] == loc["_zip"])
                .select("customerid", S.STAMP, "zip_code", "location_key"))


def lookup_current_customer_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version key for each staged row; two current versions give two rows."""
    t = TableSet(spark, tables_dir)
    rows = staged(t).select("customerid", S.STAMP)
    cur = t.dim_customer.where(F.col("iscurrent")).select("customerid", "customer_key")
    return rows.join(cur, "customerid").select("customerid", S.STAMP, "customer_key")


def star_join_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows inner-joined to the three dimensions as they are."""
    t = TableSet(spark, tables_dir)
    return star_join(staged(t), t.dim_location, t.dim_service, t.dim_customer)


def unresolved_staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows that would find no customer version, location or service member.

    Each dimension is reduced to its distinct members first, so lookups never
    multiply rows.
    """
    t = TableSet(spark, tables_dir)
    rows = staged(t)
    cust = (t.dim_customer.where(F.col("iscurrent")).select("customerid").distinct()
             .withColumn("_c", F.lit(True)))
    loc = (t.dim_location.select(*[F.col(c).alias(f"_l_{c}") for c in S.LOCATION_COLUMNS])
             .distinct().withColumn("_l", F.lit(True)))
    svc = (t.dim_service.select(*[F.col(c).alias(f"_s_{c}") for c in S.SERVICE_COLUMNS])
             .distinct().withColumn("_s", F.lit(True)))
    joined = (rows.join(cust, "customerid", "left")
                  .join(loc, all_equal(rows, loc, S.LOCATION_COLUMNS,
                                       [f"_l_{c}" for c in S.LOCATION_COLUMNS]), "left")
                  .join(svc, all_equal(rows, svc, S.SERVICE_COLUMNS,
                                       [f"_s_{c}" for c in S.SERVICE_COLUMNS]), "left"))
    missing = F.array_compact(F.array(
        F.when(F.col("_c").isNull(), F.lit("customer")),
        F.when(F.col("_l").isNull(), F.lit("location")),
        F.when(F.col("_s").isNull(), F.lit("service"))))
    return (joined.select("customerid", S.STAMP, missing.alias("missing"))
                  .where(F.size("missing") > 0))


def churn_rate_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate and mean monthly charge of staged rows per contract type."""
    rows = staged(TableSet(spark, tables_dir))
    return (rows.groupBy("contract")
                .agg(F.count(F.lit(1)).alias("observations"),
                     F.count(F.when(F.col("churn_value") == 1, 1)).alias("churned"),
                     F.avg("monthlycharges").alias("avg_monthlycharges"))
                .select("contract", "observations", "churned",
                        (F.col("churned") / F.col("observations")).alias("churn_rate"),
                        "avg_monthlycharges"))


def staged_rows_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each landed batch would stage when batches load in order."""
    t = TableSet(spark, tables_dir)
    wm = watermark_of(t.control_table, S.STAGING_TARGET)
    return staged_rows(t.churn_landing, wm)
