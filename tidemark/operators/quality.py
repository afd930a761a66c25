"""Data-quality checks over warehouse and landing tables.

All checks are aggregations or anti-joins on distinct keys; none collects rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schema as S

INTEGRITY_SCHEMA = "table_name string, column_name string, problem string, key_value string, rows bigint"


def key_problems(df: DataFrame, table: str, key: str) -> DataFrame:
    """Duplicate primary-key values and, once per table, null keys."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    dup = (counts.where(F.col(key).isNotNull() & (F.col("rows") > 1))
                 .select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                         F.lit("duplicate_key").alias("problem"),
                         F.col(key).cast("string").alias("key_value"), "rows"))
    nulls = (counts.where(F.col(key).isNull())
                   .select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                           F.lit("null_key").alias("problem"),
                           F.lit(None).cast("string").alias("key_value"), "rows"))
    return dup.unionByName(nulls)


def reference_problems(fact: DataFrame, table: str, column: str,
                       dim: DataFrame, dim_key: str) -> DataFrame:
    """Foreign-key values with no dimension row, and, once per column, null references.

    The fact is first reduced to distinct values with counts (a partial aggregate), so
    the anti-join shuffles one row per value, not per fact.
    """
    counts = fact.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    keys = dim.select(F.col(dim_key).alias(column)).where(F.col(column).isNotNull()).distinct()
    orphans = (counts.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             F.lit("orphan").alias("problem"),
                             F.col(column).cast("string").alias("key_value"), "rows"))
    nulls = (counts.where(F.col(column).isNull())
                   .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                           F.lit("null_reference").alias("problem"),
                           F.lit(None).cast("string").alias("key_value"), "rows"))
    return orphans.unionByName(nulls)


def check_key_integrity(dim_location: DataFrame, dim_service: DataFrame,
                        dim_customer: DataFrame, fact_churn: DataFrame,
                        control_table: DataFrame) -> DataFrame:
    """Duplicate or null primary keys and dangling fact references, one row per finding."""
    parts = [
        key_problems(dim_location, "dim_location", "location_key"),
        key_problems(dim_service, "dim_service", "service_key"),
        key_problems(dim_customer, "dim_customer", "customer_key"),
        key_problems(fact_churn, "fact_churn", "churn_key"),
        key_problems(control_table, "control_table", "table_name"),
        reference_problems(fact_churn, "fact_churn", "customer_key", dim_customer, "customer_key"),
        reference_problems(fact_churn, "fact_churn", "location_key", dim_location, "location_key"),
        reference_problems(fact_churn, "fact_churn", "service_key", dim_service, "service_key"),
    ]
    return reduce(DataFrame.unionByName, parts)


def scd2_history_problems(dim: DataFrame) -> DataFrame:
    """Customers whose version history breaks the type-2 rules, one row per problem.

    Overlap is found with a running maximum of earlier end dates in effective-date
    order, per customer; a customer's versions are few, so each window is small.
    """
    rows = dim.where(F.col("customerid").isNotNull())
    nonempty = F.col("effectivedate") < F.col("enddate")
    w = (Window.partitionBy("customerid").orderBy("effectivedate", "enddate", "customer_key")
               .rowsBetween(Window.unboundedPreceding, -1))
    prior_end = F.max(F.when(nonempty, F.col("enddate"))).over(w)
    flagged = rows.select(
        "customerid",
        F.col("iscurrent"),
        (nonempty & (prior_end > F.col("effectivedate"))).alias("_overlap"),
        ((F.col("iscurrent") & (F.col("enddate") != F.lit(S.OPEN_END)))
         | (~F.col("iscurrent") & (F.col("enddate") == F.lit(S.OPEN_END)))).alias("_mismatch"))
    per_customer = flagged.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("iscurrent"), 1)).alias("_current"),
        F.bool_or(F.coalesce("_overlap", F.lit(False))).alias("_overlap"),
        F.bool_or(F.coalesce("_mismatch", F.lit(False))).alias("_mismatch"))
    problems = F.array_compact(F.array(
        F.when(F.col("_current") == 0, F.lit("no_current")),
        F.when(F.col("_current") > 1, F.lit("several_current")),
        F.when(F.col("_overlap"), F.lit("overlap")),
        F.when(F.col("_mismatch"), F.lit("flag_mismatch"))))
    return (per_customer.select("customerid", F.explode(problems).alias("problem"), "versions"))


def profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: non-null and null counts, distinct values, shortest and longest value.

    The table is unpivoted to (column, value) and reduced to one row per distinct
    value first (combined on the map side), so frequent values cost one row each.
    Nulls form one group per column, which gives the null count.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in columns])).alias("_kv")).select("_kv.column_name", "_kv.value")
    values = long.groupBy("column_name", "value").count()
    present = F.col("value").isNotNull()
    per_col = values.groupBy("column_name").agg(
        F.sum(F.when(present, F.col("count")).otherwise(0)).alias("non_null"),
        F.sum(F.when(~present, F.col("count")).otherwise(0)).alias("nulls"),
        F.count(F.when(present, 1)).alias("distinct_values"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(per_col, "column_name", "left")
                 .select("column_name",
                         F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
                         F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
                         F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                         F.col("min_length").cast("int"), F.col("max_length").cast("int")))


def repeated_rows(df: DataFrame, report: list[str], count_name: str = "copies") -> DataFrame:
    """Rows stored two or more times (all columns equal, nulls equal) with their count."""
    counts = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) > 1).select(*report, count_name)
