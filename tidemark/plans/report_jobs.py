"""Reports and checks over the warehouse tables as loaded.

Roll-ups aggregate the fact by its foreign key first (combined on the map side), so
the join to a dimension sees one row per key instead of one per fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.operators.quality import check_key_integrity as integrity_findings
from tidemark.operators.quality import scd2_history_problems
from tidemark.session import new_workspace
from tidemark.sources.tables import TableSet

ATTRS = S.CUSTOMER_ATTRIBUTES


def _fact_by(fact: DataFrame, key: str) -> DataFrame:
    return fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum(F.coalesce(F.col("churn_value"), F.lit(0))).alias("churn_events"),
        F.sum("cltv").alias("total_cltv"))


def churn_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations, churn events and lifetime value of the fact per location state."""
    t = TableSet(spark, tables_dir)
    per_key = _fact_by(t.fact_churn, "location_key")
    loc = t.dim_location.select("location_key", "state")
    return (per_key.join(loc, "location_key", "left").groupBy("state")
                   .agg(F.sum("observations").cast("bigint").alias("observations"),
                        F.sum("churn_events").cast("bigint").alias("churn_events"),
                        F.coalesce(F.sum("total_cltv"), F.lit(0)).cast("bigint").alias("total_cltv")))


def _rate(grouped: DataFrame, keys: list[str]) -> DataFrame:
    return grouped.select(*keys, F.col("observations").cast("bigint"),
                          F.col("churn_events").cast("bigint"),
                          (F.col("churn_events") / F.col("observations")).alias("churn_rate"))


def churn_by_internet_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate of observations per internet service of their service bundle."""
    t = TableSet(spark, tables_dir)
    per_key = t.fact_churn.groupBy("service_key").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(F.col("churn_value") == 1, 1)).alias("churn_events"))
    svc = t.dim_service.select("service_key", "internetservice")
    grouped = (per_key.join(svc, "service_key", "left").groupBy("internetservice")
                      .agg(F.sum("observations").alias("observations"),
                           F.sum("churn_events").alias("churn_events")))
    return _rate(grouped, ["internetservice"])


def churn_by_customer_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate per demographic combination of the customer version each fact points to."""
    t = TableSet(spark, tables_dir)
    per_key = t.fact_churn.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(F.col("churn_value") == 1, 1)).alias("churn_events"))
    cust = t.dim_customer.select("customer_key", "seniorcitizen", "partner", "dependents")
    keys = ["seniorcitizen", "partner", "dependents"]
    grouped = (per_key.join(cust, "customer_key", "left").groupBy(*keys)
                      .agg(F.sum("observations").alias("observations"),
                           F.sum("churn_events").alias("churn_events")))
    return _rate(grouped, keys)


def top_churn_reasons(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent stated churn reasons of churned facts, ties included.

    The k-th largest count is found with a distributed top-k; every reason with at
    least that count has rank k or better, and only those few rows are ranked.
    """
    fact = TableSet(spark, tables_dir).fact_churn
    counts = (fact.where((F.col("churn_value") == 1) & F.col("churn_reason").isNotNull())
                  .groupBy("churn_reason").agg(F.count(F.lit(1)).alias("facts")))
    top = counts.orderBy(F.col("facts").desc()).limit(k).agg(F.min("facts")).first()[0]
    if top is None:
        return counts.withColumn("rank", F.lit(1)).limit(0)
    kept = counts.where(F.col("facts") >= top)
    return kept.withColumn("rank", F.rank().over(Window.orderBy(F.col("facts").desc())).cast("int"))


def current_customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the customer dimension flagged current."""
    return TableSet(spark, tables_dir).dim_customer.where(F.col("iscurrent"))


def customer_versions_as_of(spark: SparkSession, tables_dir: str,
                            as_of: dt.date = dt.date(2024, 5, 1)) -> DataFrame:
    """Customer versions valid on a date: effective on or before it, ending after it."""
    dim = TableSet(spark, tables_dir).dim_customer
    day = F.lit(as_of)
    return dim.where((F.col("effectivedate") <= day) & (F.col("enddate") > day))


def current_customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known customer: current attributes, versions, service bundles and facts."""
    t = TableSet(spark, tables_dir)
    dim = t.dim_customer.where(F.col("customerid").isNotNull())
    cur = (dim.where(F.col("iscurrent")).groupBy("customerid")
              .agg(F.max(F.struct("customer_key", *ATTRS)).alias("_c"))
              .select("customerid", "_c.customer_key", *[f"_c.{c}" for c in ATTRS]))
    versions = dim.groupBy("customerid").agg(F.count(F.lit(1)).alias("versions"))
    bundles = t.dim_service.groupBy("customerid").agg(F.count(F.lit(1)).alias("bundles"))
    facts_per_key = t.fact_churn.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_f"))
    facts = (dim.select("customerid", "customer_key").join(facts_per_key, "customer_key")
                .groupBy("customerid").agg(F.sum("_f").alias("facts")))
    return (cur.join(versions, "customerid").join(bundles, "customerid", "left")
               .join(facts, "customerid", "left")
               .select("customerid", "customer_key", *ATTRS, F.col("versions").cast("bigint"),
                       F.coalesce("bundles", F.lit(0)).cast("bigint").alias("bundles"),
                       F.coalesce("facts", F.lit(0)).cast("bigint").alias("facts")))


def scd2_history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose version history breaks the type-2 rules."""
    return scd2_history_problems(TableSet(spark, tables_dir).dim_customer)


def check_key_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate or null primary keys and dangling fact references."""
    t = TableSet(spark, tables_dir)
    return integrity_findings(t.dim_location, t.dim_service, t.dim_customer, t.fact_churn,
                              t.control_table)


def duplicate_location_map(dim_location: DataFrame) -> DataFrame:
    """Each non-surviving location key with the smallest key of its identical members."""
    group = [F.col(c) for c in S.LOCATION_COLUMNS]
    survivors = dim_location.groupBy(*group).agg(F.min("location_key").alias("new_location_key"))
    from tidemark.functions.nullsafe import all_equal
    s = survivors.select(*[F.col(c).alias(f"_s_{c}") for c in S.LOCATION_COLUMNS], "new_location_key")
    joined = dim_location.join(s, all_equal(dim_location, s, S.LOCATION_COLUMNS,
                                            [f"_s_{c}" for c in S.LOCATION_COLUMNS]))
    return (joined.where(F.col("location_key") != F.col("new_location_key"))
                  .select(F.col("location_key").alias("old_location_key"), "new_location_key"))


def merge_duplicate_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repoint facts from duplicate location members to the surviving key.

    Writes the deduplicated dimension and the repointed fact to a new folder and
    returns the facts whose key changed.
    """
    t = TableSet(spark, tables_dir)
    mapping = duplicate_location_map(t.dim_location)
    moved = (t.fact_churn.select("churn_key", F.col("location_key").alias("old_location_key"))
              .join(mapping, "old_location_key")
              .select("churn_key", "old_location_key", "new_location_key"))
    out = new_workspace(spark, "merge-locations")
    survivors = t.dim_location.join(mapping.select(F.col("old_location_key").alias("location_key")),
                                    "location_key", "left_anti")
    survivors.write.parquet(out + "/dim_location")
    repointed = (t.fact_churn.join(mapping.withColumnRenamed("old_location_key", "location_key"),
                                   "location_key", "left")
                 .withColumn("location_key", F.coalesce("new_location_key", "location_key"))
                 .select(*S.FACT_COLUMNS))
    repointed.write.parquet(out + "/fact_churn")
    return moved


def repair_customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild consistent type-2 history: one current version per customer.

    Per customer, versions are ordered by effective date (then key); each version
    ends where the next one starts, the last one is open and the only current one.
    Keys and attributes are kept, so facts stay attached.
    """
    dim = TableSet(spark, tables_dir).dim_customer
    w = Window.partitionBy("customerid").orderBy("effectivedate", "customer_key")
    nxt = F.lead("effectivedate").over(w)
    keyed = dim.where(F.col("customerid").isNotNull())
    repaired = keyed.select(
        "customer_key", "customerid", *ATTRS, "effectivedate",
        F.coalesce(nxt, F.lit(S.OPEN_END)).alias("enddate"),
        nxt.isNull().alias("iscurrent"))
    return repaired.unionByName(dim.where(F.col("customerid").isNull()))
