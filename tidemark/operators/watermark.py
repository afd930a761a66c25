"""Per-target load watermarks kept in the control table.

A watermark is the greatest source stamp a target has consumed. Lookups return one
value per requested name, with a floor when the target was never loaded; names
compare exactly, so a name stored with a trailing space serves no target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.functions.clock import ntz_literal


def lookup_watermarks(control: DataFrame, names: list[str],
                      floor: dt.datetime = S.WATERMARK_FLOOR) -> DataFrame:
    """One row per requested name: the greatest non-null stamp stored for it, else floor."""
    spark = control.sparkSession
    wanted = spark.createDataFrame([(n,) for n in names], "table_name string")
    stored = (control.where(F.col("last_load_timestamp").isNotNull())
                     .groupBy("table_name")
                     .agg(F.max("last_load_timestamp").alias("_stored")))
    return (wanted.join(stored, "table_name", "left")
                  .select("table_name",
                          F.coalesce("_stored", ntz_literal(floor))
                           .alias("watermark")))


def watermark_of(control: DataFrame, name: str,
                 floor: dt.datetime = S.WATERMARK_FLOOR) -> dt.datetime:
    """The watermark of one target as a value, to push into scan filters as a literal."""
    value = (control.where(F.col("table_name") == F.lit(name))
                    .agg(F.max("last_load_timestamp")).first()[0])
    return value if value is not None else floor


def newer_than(df: DataFrame, stamp: Column | str, watermark: dt.datetime) -> DataFrame:
    """Rows stamped strictly after the watermark; equal and null stamps are dropped."""
    col = F.col(stamp) if isinstance(stamp, str) else stamp
    return df.where(col > ntz_literal(watermark))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; false and unknown rows stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def upsert_watermark(control: DataFrame, name: str, value: dt.datetime) -> DataFrame:
    """Replace every row of ``name`` by a single row holding ``value``."""
    spark = control.sparkSession
    new_row = spark.createDataFrame([(name, value)], S.CONTROL_SCHEMA)
    kept = delete_where(control, F.col("table_name") == F.lit(name))
    return kept.select("table_name", "last_load_timestamp").unionByName(new_row)
