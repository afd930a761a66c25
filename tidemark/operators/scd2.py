"""Type-2 customer dimension: versions with validity dates and a current flag.

Per customer and unit only the latest staged state matters. After a unit the
customer's current attributes always equal that unit's latest state (either a new
version was opened with them, or they were already equal), so a change at a unit is
a null-safe difference from the previous unit's state, or, at the first unit, from
the current version held before the run. That turns a sequence of loads into one
window over at most one row per customer and unit: hot customers are first reduced
by a partial aggregate, so no task receives their raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.functions.clock import run_date_expr
from tidemark.functions.nullsafe import any_differs
from tidemark.operators.keys import assign_keys, max_key

ATTRS = S.CUSTOMER_ATTRIBUTES


def current_versions(dim: DataFrame) -> DataFrame:
    """Rows flagged current."""
    return dim.where(F.col("iscurrent"))


def latest_state(rows: DataFrame, unit: str | None = S.BATCH_ID) -> DataFrame:
    """Latest staged state per customer (and unit): greatest stamp, then attributes.

    Ties on the stamp go to the greatest attributes compared as text, nulls lowest.
    Rows without customer id are left out. ``max`` over a struct is combined on the
    map side, so a customer holding a large share of rows is reduced before the shuffle.
    """
    keys = ["customerid"] + ([unit] if unit else [])
    best = F.max(F.struct(S.STAMP, *ATTRS)).alias("_s")
    return (rows.where(F.col("customerid").isNotNull())
                .groupBy(*keys).agg(best)
                .select(*keys, *[F.col(f"_s.{c}").alias(c) for c in ATTRS],
                        F.col(f"_s.{S.STAMP}").alias(S.STAMP)))


def newest_current_versions(dim: DataFrame) -> DataFrame:
    """Per customer, its current version with the greatest key."""
    best = F.max(F.struct("customer_key", *ATTRS)).alias("_r")
    return (current_versions(dim).groupBy("customerid").agg(best)
            .select("customerid", F.col("_r.customer_key").alias("ref_key"),
                    *[F.col(f"_r.{c}").alias(f"ref_{c}") for c in ATTRS]))


def attribute_changes(states: DataFrame, dim: DataFrame, unit: str = S.BATCH_ID) -> DataFrame:
    """Customer-units whose latest state opens a new version.

    A unit opens a version when the customer has no current version before the run
    (first unit) or when any tracked attribute differs, null-safely, from the
    customer's attributes after the previous unit.
    """
    ref = newest_current_versions(dim)
    w = Window.partitionBy("customerid").orderBy(unit)
    seq = states.join(ref, "customerid", "left")
    first = F.lag(unit).over(w).isNull()
    vs_prev = any_differs([(F.col(c), F.lag(c).over(w)) for c in ATTRS])
    vs_ref = F.col("ref_key").isNull() | any_differs([(F.col(c), F.col(f"ref_{c}")) for c in ATTRS])
    return (seq.withColumn("_changed", F.when(first, vs_ref).otherwise(vs_prev))
               .where("_changed").drop("_changed"))


def new_versions(changes: DataFrame, start: int, run_date: dt.date | None = None,
                 unit: str = S.BATCH_ID) -> DataFrame:
    """Versions opened by the changes, each ended by the customer's next change."""
    w = Window.partitionBy("customerid").orderBy(unit)
    closed_by = F.lead(unit).over(w)
    opened = (changes.withColumn("effectivedate", run_date_expr(unit, run_date))
                     .withColumn("enddate", F.coalesce(F.lead("effectivedate").over(w),
                                                       F.lit(S.OPEN_END)))
                     .withColumn(closed_column(unit), closed_by)
                     .withColumn("iscurrent", closed_by.isNull()))
    return assign_keys(opened, "customer_key", [unit, "customerid"], start=start)


def closed_column(unit: str) -> str:
    return "closed_" + unit


def expire_versions(dim: DataFrame, changes: DataFrame, run_date: dt.date | None = None,
                    unit: str = S.BATCH_ID) -> DataFrame:
    """Close the current versions of customers at their first change in the run.

    Matching rows get the run date of that unit as end date and lose the current
    flag; every other row is returned unchanged. ``closed_<unit>`` records the unit.
    """
    first = (changes.groupBy("customerid").agg(F.min(unit).alias("_first"))
                    .withColumn("_end", run_date_expr("_first", run_date)))
    joined = dim.join(first, "customerid", "left")
    hit = F.col("iscurrent") & F.col("_first").isNotNull()
    closed = closed_column(unit)
    prior = F.col(closed) if closed in dim.columns else F.lit(None).cast("string")
    return (joined.withColumn("enddate", F.when(hit, F.col("_end")).otherwise(F.col("enddate")))
                  .withColumn(closed, F.when(hit, F.col("_first")).otherwise(prior))
                  .withColumn("iscurrent", F.when(hit, F.lit(False)).otherwise(F.col("iscurrent")))
                  .drop("_first", "_end"))


def scd2_load(dim: DataFrame, rows: DataFrame, run_date: dt.date | None = None,
              unit: str = S.BATCH_ID, start: int | None = None,
              known: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply one run of staged rows to the customer dimension, or to its current versions.

    Returns the given rows after the run (closed where needed, plus new versions), the
    new versions alone, and the changes, which are cached until the caller releases
    them. Rows carry ``<unit>`` (the unit that opened the version, null before) and
    ``closed_<unit>``. New keys are above ``start``, by default the greatest given key.
    ``known`` can hold the given versions of the customers in ``rows`` alone, if they are few.
    """
    states = latest_state(rows, unit)
    changes = attribute_changes(states, dim if known is None else known, unit).select("customerid", unit, *ATTRS).persist()
    start = max_key(dim, "customer_key") if start is None else start
    opened = new_versions(changes, start, run_date, unit)
    base = dim if unit in dim.columns else dim.withColumn(unit, F.lit(None).cast("string"))
    expired = expire_versions(base, changes, run_date, unit)
    cols = S.CUSTOMER_COLUMNS + [unit, closed_column(unit)]
    return (expired.select(*cols).unionByName(opened.select(*cols)), opened.select(*cols),
            changes)


def reopened_versions(dim: DataFrame, before: DataFrame, unit_id: str, unit: str = S.BATCH_ID) -> DataFrame:
    """The current versions as if the last unit had never been loaded.

    Versions that it opened are left out. Those that it closed are current again, with the
    end date they have in ``before``, the dimension before the run, or an open one if the
    same run opened them. ``dim`` holds the units that opened and closed each version.
    """
    closed = closed_column(unit)
    kept = dim.where(F.coalesce(F.col(unit) != unit_id, F.lit(True)))
    old = before.select("customer_key", F.col("enddate").alias("_old_end"))
    reopened = (kept.where(F.col(closed) == unit_id).join(old, "customer_key", "left")
                    .withColumn("enddate", F.coalesce("_old_end", F.lit(S.OPEN_END)))
                    .withColumn("iscurrent", F.lit(True)).withColumn(closed, F.lit(None).cast("string")))
    return kept.where("iscurrent").unionByName(reopened.select(*kept.columns))


def version_history(rows: DataFrame, unit: str = S.BATCH_ID) -> DataFrame:
    """The whole dimension from the staged rows of all units, with keys from 1.

    Each run of units in which a customer's latest state stays the same is one version.
    """
    none = rows.sparkSession.createDataFrame([], S.CUSTOMER_SCHEMA)
    return new_versions(attribute_changes(latest_state(rows, unit), none, unit), 0, unit=unit).select(*S.CUSTOMER_COLUMNS)
