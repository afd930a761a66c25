"""Dense surrogate keys that continue from an existing maximum.

A global ``row_number()`` runs in a single task, and ``monotonically_increasing_id``
is sparse and depends on partitioning. Instead rows are range-partitioned on a total
order, sorted within partitions and checkpointed; per-partition counts (one small row
per partition) give each partition its offset. The key of a row is then its rank in
the total order, whatever the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def max_key(df: DataFrame, key: str) -> int:
    """Greatest existing key, 0 for an empty table (one aggregated value)."""
    value = df.agg(F.max(F.col(key))).first()[0]
    return int(value) if value is not None else 0


def assign_keys(df: DataFrame, key: str, order_by: list[Column | str], start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``key`` = start + 1, start + 2, ... following the total order ``order_by``.

    The order must be total over ``df`` (rows equal on every order column must be
    interchangeable) for the numbering to be repeatable.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranked = (df.repartitionByRange(n, *cols)
                .sortWithinPartitions(*cols)
                .withColumn("_row_id", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    counts = ranked.groupBy(part.alias("_part")).count().collect()
    offsets, running = [], start
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), running))
        running += int(row["count"])
    if not offsets:
        return ranked.drop("_row_id").withColumn(key, F.lit(None).cast("bigint"))
    offset_df = spark.createDataFrame(offsets, "_part long, _offset long")
    within = F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (ranked.withColumn("_part", part)
                  .join(F.broadcast(offset_df), "_part")
                  .withColumn(key, (F.col("_offset") + within + 1).cast("bigint"))
                  .drop("_part", "_offset", "_row_id"))
