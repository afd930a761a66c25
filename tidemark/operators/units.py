"""Watermarks that advance unit by unit inside one set-based run.

A run carries an ordered list of landed batches ("units"). Loading them one after
another would move each target's watermark after every unit; here the watermark in
force before each unit is derived from per-unit maxima, so all units load in one pass
with exactly the sequential result. The per-unit table has one row per batch, so it
is small and its size is checked before it is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.functions.clock import ntz_literal

# Largest per-unit lookup that is broadcast; beyond it the join shuffles.
BROADCAST_UNIT_LIMIT = 100_000


def unit_maxima(df: DataFrame, stamp: str = S.STAMP, unit: str = S.BATCH_ID) -> dict[str, dt.datetime]:
    """Greatest non-null stamp per unit (one aggregated row per unit)."""
    rows = (df.where(F.col(stamp).isNotNull())
              .groupBy(unit).agg(F.max(stamp).alias("_m")).collect())
    return {r[unit]: r["_m"] for r in rows}


def watermarks_before(units: list[str], maxima: dict[str, dt.datetime],
                      start: dt.datetime) -> tuple[list[tuple[str, dt.datetime]], dt.datetime]:
    """Watermark in force before each unit, and the one after the last unit.

    A target's watermark after a unit is the greatest stamp it has consumed; it only
    consumes stamps above the current watermark, so the value before unit ``b`` is the
    greatest of ``start`` and every stamp offered in earlier units.
    """
    current, before = start, []
    for u in sorted(units):
        before.append((u, current))
        m = maxima.get(u)
        if m is not None and m > current:
            current = m
    return before, current


def unit_frame(spark: SparkSession, before: list[tuple[str, dt.datetime]],
               unit: str = S.BATCH_ID, name: str = "_wm") -> DataFrame:
    df = spark.createDataFrame(before, f"{unit} string, {name} timestamp_ntz")
    return F.broadcast(df) if len(before) <= BROADCAST_UNIT_LIMIT else df


def select_newer(df: DataFrame, before: list[tuple[str, dt.datetime]],
                 stamp: str = S.STAMP, unit: str = S.BATCH_ID) -> DataFrame:
    """Rows whose stamp is strictly above the watermark in force before their unit."""
    spark = df.sparkSession
    if len(before) == 1:
        u, wm = before[0]
        return df.where((F.col(unit) == F.lit(u)) & (F.col(stamp) > ntz_literal(wm)))
    lower = min(wm for _, wm in before)
    pruned = df.where(F.col(stamp) > ntz_literal(lower))
    return (pruned.join(unit_frame(spark, before, unit), unit)
                  .where(F.col(stamp) > F.col("_wm")).drop("_wm"))
