"""Finding repeated and missing rows of wide tables without moving every row.

Only short fingerprints are shuffled to find the rows that matter. The rows themselves
follow only where needed, which is seldom more than a small share of a feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most keys that are sent to every task; beyond it the join shuffles.
BROADCAST_KEY_LIMIT = 8_000_000
# The repeated keys whose rows one task compares.
KEYS_PER_TASK = 50_000


def row_prints(cols: list[str]) -> list[Column]:
    """Two 64-bit hashes over all columns, ``_print_a`` and ``_print_b``; nulls are equal.

    Hashing skips nulls, so each column also says whether it is null.
    """
    parts = [part for c in cols for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*parts).alias("_print_a"), F.xxhash64(F.lit("b"), *reversed(parts)).alias("_print_b")]


def rows_with(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose key is among ``keys``, without the key columns."""
    keys = keys.persist()
    few = keys.count() <= BROADCAST_KEY_LIMIT
    return df.join(F.broadcast(keys) if few else keys, on, "left_semi").drop(*on)


def possible_matches(df: DataFrame, rows: DataFrame, cols: list[str]) -> DataFrame:
    """The rows of ``df`` that can equal one of ``rows`` in ``cols``; nulls are equal.

    With few ``rows``, their hashes are sent to every task and nearly all others are left out
    before anything is moved. With many, ``df`` is returned as it is.
    """
    if rows.count() > BROADCAST_KEY_LIMIT:
        return df
    key = F.xxhash64(*[part for c in cols for part in (F.col(c).isNull(), F.col(c))]).alias("_key")
    return df.select("*", key).join(F.broadcast(rows.select(key)), "_key", "left_semi").drop("_key")


def distinct_rows(df: DataFrame, *by: str) -> DataFrame:
    """Distinct rows. Rows that differ in the columns ``by`` are never compared.

    ``by`` should tell most rows apart: the others are the only ones that are shuffled.
    """
    key = F.xxhash64(*[part for c in by for part in (F.col(c).isNull(), F.col(c))]).alias("_key")
    # Nearly all keys differ, so counting them before they are moved would only take memory.
    shared = df.select(key).repartition("_key").groupBy("_key").count().where("count > 1").select("_key").persist()
    n = shared.count()
    if n == 0:
        return df
    if n > BROADCAST_KEY_LIMIT:
        return df.distinct()
    keyed = df.select("*", key)
    alone = keyed.join(F.broadcast(shared), "_key", "left_anti").drop("_key")
    repeated = keyed.join(F.broadcast(shared), "_key", "left_semi").drop("_key")
    # Equal rows seldom meet before they are moved. Comparing them only afterwards, in as many
    # tasks as there are keys for, keeps the memory of a task the same however large the feed.
    # Fractional columns are left out, as equal ones can be stored differently (0.0 and -0.0).
    exact = [f.name for f in df.schema if f.dataType.typeName() not in ("double", "float")]
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, n // KEYS_PER_TASK + 1)
    return alone.unionByName(repeated.repartition(tasks, *exact).distinct())
