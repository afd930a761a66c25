"""Distinct customers of any period, from one small summary per landed batch.

A summary is a HyperLogLog sketch of the batch's customer ids. Sketches merge without loss,
so a period's distinct customers come from its batches' summaries, and landed rows are read
once, when their batch is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.functions.clock import run_date_column

SKETCH_BITS = 14        # 16,384 registers: a standard error below 1%


def summarise_batches(landing: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(batch_id, customers): a sketch of each landed batch that ``known`` does not hold."""
    if known is not None:
        done = [r[0] for r in known.select(S.BATCH_ID).distinct().collect()]
        landing = landing.where(~F.col(S.BATCH_ID).isin(done)) if done else landing
    return landing.groupBy(S.BATCH_ID).agg(F.hll_sketch_agg("customerid", SKETCH_BITS).alias("customers"))


def active_customers(summaries: DataFrame, days: int) -> DataFrame:
    """(day, customers): distinct customers of the ``days`` days up to each day with a batch."""
    dated = summaries.select(run_date_column(F.col(S.BATCH_ID)).alias("day"), "customers")
    # Each summary counts towards its own day and the days after it.
    reach = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    merged = dated.select(reach, "customers").groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))
    return (merged.join(dated.select("day").distinct(), "day", "left_semi")
                  .select("day", F.hll_sketch_estimate("customers").cast("double").alias("customers")))
