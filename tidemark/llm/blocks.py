"""Groups of rows that may be too large for one task: dealing them out, and joining them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


PARTS = 1000        # no task of a join gets much more than this part of all rows


def join_groups(rows: DataFrame, facts: DataFrame, key: list[str], count: str, total: int, spread_by: list[str]) -> DataFrame:
    """``rows`` with the columns of their group from ``facts``, which has one row per group.

    ``count`` is the column of ``facts`` with the group's number of rows, and ``total`` the
    number of all rows. Groups of more than a thousandth of them are joined in parts. There
    are at most a thousand such groups, so their keys are broadcast.
    """
    parts = F.greatest(F.ceil(F.col(count) * PARTS / max(1, total)), F.lit(1)).cast("int")
    large = facts.select(*key, parts.alias("_parts")).where("_parts > 1")
    split = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return (rows.join(F.broadcast(large), key, "left")
                .withColumn("_part", F.pmod(F.xxhash64(*spread_by), F.coalesce("_parts", F.lit(1))).cast("int"))
                .drop("_parts").join(split, [*key, "_part"]).drop("_part"))


def deal_groups(rows: DataFrame, key: list[str], spread_by: Column, block_rows: int) -> DataFrame:
    """Deal groups to tasks so that every two rows of a group meet in some task.

    Returns ``rows`` partitioned and sorted by a new column ``task``.

    Groups of up to ``block_rows`` rows are one task. Larger ones are cut into blocks by a
    hash of ``spread_by``, and every pair of blocks is a task.
    """
    large = (rows.groupBy(*key).count().where(F.col("count") > block_rows)
                 .select(*key, F.ceil(F.col("count") / block_rows).cast("int").alias("_blocks")))
    blocks = F.coalesce("_blocks", F.lit(1))
    dealt = (rows.join(large, key, "left")
                 .withColumn("_blocks", blocks)
                 .withColumn("_block", F.pmod(F.xxhash64(spread_by), F.col("_blocks")).cast("int"))
                 .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
                 .where("_blocks = 1 or _block <> _other")
                 .withColumn("task", F.xxhash64(*key, F.least("_block", "_other"), F.greatest("_block", "_other"))))
    return dealt.drop("_blocks", "_block", "_other").repartition("task").sortWithinPartitions("task")


def whole_tasks(batches: Iterator[pd.DataFrame], least_rows: int) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``task`` into frames that never split a task."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < least_rows:
            continue
        rows = pd.concat(held, ignore_index=True)
        last = rows["task"].to_numpy() == rows["task"].iat[-1]
        if not last.all():
            yield rows[~last]
            rows = rows[last]
        held = [rows]
    if sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)
