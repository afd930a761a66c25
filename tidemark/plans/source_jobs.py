"""Jobs on the source table, the landing zone and the control table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.functions.clock import ntz_literal
from tidemark.functions.clock import batch_id_for
from tidemark.functions.conform import landed_stamp
from tidemark.operators.keys import assign_keys
from tidemark.operators.quality import profile_columns, repeated_rows
from tidemark.operators.units import unit_frame
from tidemark.operators.watermark import delete_where, lookup_watermarks, upsert_watermark
from tidemark.plans.load_jobs import RUN_BATCH, RUN_DATE, RUN_TS, open_warehouse
from tidemark.session import new_workspace
from tidemark.sources.landing import (inferred_types, land_csv, read_landing, register_landing_table,
                                      source_schema_with_batch)
from tidemark.sources.source import SourceTable, extract_full, stamp_rows
from tidemark.sources.tables import TableSet

SOURCE_COLUMNS = [f.name for f in S.SOURCE_SCHEMA.fields]


# ------------------------------------------------------------------ source
def extract_full_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row and column as stored."""
    return extract_full(TableSet(spark, tables_dir).churn_source)


def preview_order(columns: list[str]) -> list:
    """Stamp first, then customer id by code point, then the remaining columns; nulls first."""
    rest = [c for c in columns if c not in (S.STAMP, "customerid")]
    return [F.col(S.STAMP).asc_nulls_first(), F.col("customerid").asc_nulls_first(),
            *[F.col(c).asc_nulls_first() for c in rest]]


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` source rows in a stated total order, numbered from 1."""
    source = TableSet(spark, tables_dir).churn_source
    top = source.orderBy(*preview_order(source.columns)).limit(n)
    w = Window.orderBy(*preview_order(source.columns))
    return top.select(F.row_number().over(w).cast("int").alias("position"), *source.columns)


def fraction_slice_of(df: DataFrame, order: list, lo: float, hi: float) -> DataFrame:
    """Rows at positions floor(n*lo) up to but excluding floor(n*hi), numbered from 0."""
    n = df.count()
    first, end = int(n * lo), int(n * hi)
    numbered = assign_keys(df, "position", order, start=-1)
    return numbered.where((F.col("position") >= first) & (F.col("position") < end))


def fraction_slice(spark: SparkSession, tables_dir: str, lo: float = 0.0,
                   hi: float = 0.05) -> DataFrame:
    """A positional slice of the source in preview order; not random."""
    source = TableSet(spark, tables_dir).churn_source
    sliced = fraction_slice_of(source, preview_order(source.columns), lo, hi)
    return sliced.select("position", *source.columns)


def append_stamped_slice_to_source(spark: SparkSession, tables_dir: str,
                                   run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Append the first 5% of the source, re-stamped with the run time, to the source."""
    source = TableSet(spark, tables_dir).churn_source
    table = SourceTable(spark, new_workspace(spark, "source") + "/churn_source", base=source)
    sliced = fraction_slice_of(source, preview_order(source.columns), 0.0, 0.05).drop("position")
    table.append(stamp_rows(sliced, run_ts))
    return table.read()


def fill_column_defaults(spark: SparkSession, tables_dir: str,
                         run_date: dt.date = RUN_DATE) -> DataFrame:
    """Distinct customer tuples of the source with the omitted columns at their defaults."""
    source = TableSet(spark, tables_dir).churn_source
    tuples = source.select("customerid", "gender", F.col("senior_citizen").alias("seniorcitizen"),
                           "partner", "dependents").distinct()
    defaults = {"effectivedate": F.lit(run_date), "enddate": F.lit(S.OPEN_END),
                "iscurrent": F.lit(True)}
    return tuples.withColumns({k: v for k, v in defaults.items() if k not in tuples.columns})


def repeated_source_appends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows stored more than once, with their number of copies."""
    return repeated_rows(TableSet(spark, tables_dir).churn_source, ["customerid", S.STAMP])


# ----------------------------------------------------------------- landing
def land_csv_batches(spark: SparkSession, tables_dir: str,
                     run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Land the source as one CSV batch under its batch-id folder and read it back."""
    source = TableSet(spark, tables_dir).churn_source
    root = new_workspace(spark, "landing")
    land_csv(source, root, batch_id_for(run_ts))
    register_landing_table(spark, "landing_" + root.rsplit("-", 1)[-1], root,
                           source_schema_with_batch())
    return read_landing(spark, root, source_schema_with_batch())


def schema_drift_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the columns whose inferred type differs from the pinned staging type."""
    landing = TableSet(spark, tables_dir).churn_landing
    inferred = inferred_types(landing, S.LANDING_COLUMNS, by=[S.BATCH_ID])
    pinned = spark.createDataFrame(list(S.PINNED_LANDING_TYPES.items()),
                                   "column_name string, pinned_type string")
    return (inferred.join(F.broadcast(pinned), "column_name")
                    .where(F.col("inferred_type") != F.col("pinned_type"))
                    .select(S.BATCH_ID, "column_name", "inferred_type", "pinned_type"))


def distinct_landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed rows over all columns but the batch id, with their counts."""
    landing = TableSet(spark, tables_dir).churn_landing
    cols = [F.col(f"`{c}`") for c in S.LANDING_COLUMNS]
    return landing.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def count_rows_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows per batch, repeats included."""
    landing = TableSet(spark, tables_dir).churn_landing
    return landing.groupBy(S.BATCH_ID).agg(F.count(F.lit(1)).alias("rows"))


def create_staging_as_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a new table of the distinct landed rows, renamed by position."""
    landing = TableSet(spark, tables_dir).churn_landing
    distinct = landing.select(*[F.col(f"`{c}`") for c in S.LANDING_COLUMNS]).distinct()
    path = new_workspace(spark, "ctas") + "/staging"
    distinct.toDF(*S.STAGING_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that cannot be staged, written beside staging and read back."""
    wh, t = open_warehouse(spark, tables_dir, "quarantine")
    wh.run(t.churn_landing, as_one_batch=RUN_BATCH, run_date=RUN_DATE, until="staging")
    return wh.appended("quarantine").select(S.BATCH_ID, "customerid", S.STAMP, "invalid_columns")


def profile_landing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null, null and distinct counts and value lengths of every landed column."""
    landing = TableSet(spark, tables_dir).churn_landing
    return profile_columns(landing, [*S.LANDING_COLUMNS, S.BATCH_ID])


def approx_distinct_customers_per_batch(spark: SparkSession, tables_dir: str,
                                        rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customer ids per landed batch."""
    landing = TableSet(spark, tables_dir).churn_landing
    return landing.groupBy(S.BATCH_ID).agg(
        F.approx_count_distinct("customerid", rsd).cast("double").alias("approx_customers"))


def approx_churn_score_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of valid churn scores per landed batch."""
    from tidemark.functions.conform import parse_bigint
    landing = TableSet(spark, tables_dir).churn_landing
    score = parse_bigint(F.col("churn_score"))
    q = F.percentile_approx(score, [0.5, 0.9], accuracy)
    return (landing.groupBy(S.BATCH_ID).agg(q.alias("_q"))
                   .select(S.BATCH_ID, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows stamped at or before a stamp landed in an earlier batch.

    The greatest stamp of each earlier batch comes from one small per-batch aggregate;
    its running maximum is joined back by batch id.
    """
    landing = TableSet(spark, tables_dir).churn_landing
    stamped = landing.select(S.BATCH_ID, "customerid", landed_stamp().alias(S.STAMP)) \
                     .where(F.col(S.STAMP).isNotNull())
    maxima = {r[S.BATCH_ID]: r["_m"] for r in
              stamped.groupBy(S.BATCH_ID).agg(F.max(S.STAMP).alias("_m")).collect()}
    prior, running = [], None
    for b in sorted(maxima):
        if running is not None:
            prior.append((b, running))
        running = maxima[b] if running is None else max(running, maxima[b])
    if not prior:
        return stamped.limit(0).withColumn("prior_max", F.col(S.STAMP))
    priors = unit_frame(spark, prior, S.BATCH_ID, "prior_max")
    return (stamped.join(priors, S.BATCH_ID)
                   .where(F.col(S.STAMP) <= F.col("prior_max"))
                   .select(S.BATCH_ID, "customerid", S.STAMP, "prior_max"))


# ----------------------------------------------------------------- control
WATERMARK_NAMES = [*S.LOAD_TARGETS, S.EXTRACT_CURSOR, "dw.unknown"]


def lookup_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One watermark per requested target, with the floor for unknown targets."""
    return lookup_watermarks(TableSet(spark, tables_dir).control_table, WATERMARK_NAMES)


def upsert_watermark_job(spark: SparkSession, tables_dir: str, name: str = S.LOCATION_TARGET,
                         value: dt.datetime = dt.datetime(2024, 10, 9, 23, 59, 59, 999999)) -> DataFrame:
    """Replace one target's control rows by a single row, written as a new table version."""
    control = TableSet(spark, tables_dir).control_table
    path = new_workspace(spark, "control") + "/control_table/v=1"
    upsert_watermark(control, name, value).coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.schema(S.CONTROL_SCHEMA).parquet(path)


def delete_control_rows(spark: SparkSession, tables_dir: str,
                        name: str = S.LOCATION_TARGET) -> DataFrame:
    """The control table without the rows of one target (unknown predicates keep rows)."""
    control = TableSet(spark, tables_dir).control_table
    return delete_where(control, F.col("table_name") == F.lit(name))


def watermark_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each load target's watermark lags the newest valid landed stamp."""
    t = TableSet(spark, tables_dir)
    newest = t.churn_landing.select(landed_stamp().alias("s")).agg(F.max("s")).first()[0]
    marks = lookup_watermarks(t.control_table, S.LOAD_TARGETS)
    lag = (F.unix_micros(ntz_literal(newest).cast("timestamp"))
           - F.unix_micros(F.col("watermark").cast("timestamp")))
    return marks.select(
        "table_name", "watermark",
        ntz_literal(newest).alias("newest_landed"),
        F.greatest(F.floor(lag / 1_000_000), F.lit(0)).cast("bigint").alias("lag_seconds"))
