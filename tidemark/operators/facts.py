"""Churn facts: one row per staged observation with its three surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.functions.conform import to_int_or_null
from tidemark.operators.dimensions import resolve_member_key
from tidemark.operators.scd2 import closed_column


def bundle_print() -> Column:
    """A hash that tells the service bundles of one customer apart; nulls are equal."""
    return F.xxhash64(*[part for c in S.SERVICE_COLUMNS[1:] for part in (F.col(c).isNull(), F.col(c))])


def customer_lookup(dim: DataFrame, services: DataFrame, units: list[str], unit: str = S.BATCH_ID,
                    of_version: Sequence[str] = ()) -> DataFrame:
    """One row per customer: the keys that its facts can get in a run over ``units``.

    * ``_opened``: versions that the run opened, with the units that opened and closed them;
    * ``_before``: of the versions current before the run, the one with the greatest key;
    * ``_bundles``: its service members, with the unit that added them if the run did.

    Versions also hold their columns ``of_version``.
    """
    closed = closed_column(unit)
    by_run = F.coalesce(F.col(unit).isin(units), F.lit(False))
    opened = F.when(by_run, F.struct(F.col(unit).alias("since"), F.col(closed).alias("until"), F.col("customer_key").alias("key"), *of_version))
    before = F.when(~by_run, F.struct(F.col("customer_key").alias("key"), F.col(closed).alias("until"), *of_version))
    bundle = F.struct(bundle_print().alias("print"), F.when(by_run, F.col(unit)).alias("since"), F.col("service_key").alias("key"))
    versions = (dim.where(by_run | F.col("iscurrent") | F.col(closed).isin(units))
                   .select("customerid", opened.alias("_opened"), before.alias("_before")))
    both = versions.unionByName(services.select("customerid", bundle.alias("_bundle")), allowMissingColumns=True)
    return (both.where(F.col("customerid").isNotNull()).groupBy("customerid")
                .agg(F.collect_list("_opened").alias("_opened"), F.max("_before").alias("_before"),
                     F.collect_list("_bundle").alias("_bundles")))


def fact_rows(rows: DataFrame, dim_customer: DataFrame, location_lookup: DataFrame,
              dim_service: DataFrame, units: list[str], unit: str = S.BATCH_ID,
              of_version: Sequence[str] = ()) -> DataFrame:
    """Staged rows with resolved keys and int measures; rows never multiply.

    Location and service keys are the smallest key of the member equal on every
    column (nulls equal) that exists when the row's unit loads. The customer key is the
    version that the run opened for the customer and had not closed by then, else the one
    with the greatest key of those current before the run. ``dim_customer`` is the dimension
    after the run, with the units that opened and closed each version.

    Locations come first: they are few. Both other keys are then found by customer, so that
    rows are moved once, without the columns of their members. ``of_version`` names columns of
    the customer version to add to each row, which spares a join by ``customer_key`` later.
    """
    with_location = resolve_member_key(rows, location_lookup, S.LOCATION_COLUMNS, "location_key", unit)
    narrow = (with_location.withColumn("_print", bundle_print())
                           .drop(*S.LOCATION_COLUMNS, *S.SERVICE_COLUMNS[1:], *S.CUSTOMER_ATTRIBUTES))
    joined = narrow.join(customer_lookup(dim_customer, dim_service, units, unit, of_version), "customerid", "left")
    at = F.col(unit)

    def kept(version: Column) -> Column:
        return F.struct(*[version[c].alias(c) for c in ("key", *of_version)])

    opened = F.filter("_opened", lambda v: (v.since <= at) & (v.until.isNull() | (v.until > at)))
    before = F.when(F.col("_before.until").isNull() | (F.col("_before.until") > at), kept(F.col("_before")))
    bundles = F.filter("_bundles", lambda b: (b.print == F.col("_print")) & (b.since.isNull() | (b.since <= at)))
    return (joined.withColumn("_version", F.coalesce(F.array_max(F.transform(opened, kept)), before))
                  .withColumn("service_key", F.array_min(F.transform(bundles, lambda b: b.key)))
                  .select("*", F.col("_version.key").alias("customer_key"), *[F.col(f"_version.{c}") for c in of_version])
                  .drop("_print", "_opened", "_before", "_bundles", "_version"))


def keyed_facts(resolved: DataFrame, start: int, unit: str = S.BATCH_ID, more: Sequence[str] = ()) -> DataFrame:
    """Assign distinct churn keys above ``start`` and narrow measures.

    Keys have gaps, which spares facts the sort that dense keys need. They are made by the
    tasks that write the rows, so ``resolved`` must be laid out for writing. ``more`` names
    further columns to keep.
    """
    keyed = resolved.withColumn("churn_key", F.monotonically_increasing_id() + F.lit(start + 1))
    return keyed.select(
        "churn_key", "customer_key", "location_key", "service_key", "churn_label",
        to_int_or_null(F.col("churn_value")).alias("churn_value"),
        to_int_or_null(F.col("churn_score")).alias("churn_score"),
        to_int_or_null(F.col("cltv")).alias("cltv"),
        "churn_reason", "customerid", S.STAMP, *S.BILLING_COLUMNS, *more, unit)


def star_join(rows: DataFrame, dim_location: DataFrame, dim_service: DataFrame,
              dim_customer: DataFrame) -> DataFrame:
    """Inner-join staged rows to the dimensions as they are; duplicates multiply.

    Customers match current versions by id; locations and services match null-safely
    on every member column.
    """
    cust = (dim_customer.where(F.col("iscurrent"))
                        .select("customerid", F.col("customer_key")))
    loc = dim_location.select(*[F.col(c).alias(f"_l_{c}") for c in S.LOCATION_COLUMNS], "location_key")
    svc = dim_service.select(*[F.col(c).alias(f"_s_{c}") for c in S.SERVICE_COLUMNS], "service_key")
    from tidemark.functions.nullsafe import all_equal
    joined = (rows.join(cust, "customerid")
                  .join(loc, all_equal(rows, loc, S.LOCATION_COLUMNS,
                                       [f"_l_{c}" for c in S.LOCATION_COLUMNS]))
                  .join(svc, all_equal(rows, svc, S.SERVICE_COLUMNS,
                                       [f"_s_{c}" for c in S.SERVICE_COLUMNS])))
    return joined.select(
        "customerid", "churn_label",
        to_int_or_null(F.col("churn_value")).alias("churn_value"),
        to_int_or_null(F.col("churn_score")).alias("churn_score"),
        to_int_or_null(F.col("cltv")).alias("cltv"),
        "churn_reason", "customer_key", "location_key", "service_key")
