"""Exact nearest vectors by inner product with vector-approximation files.

Every component is reduced to the number of a small cell. A query first scans the cells:
the cell centres give each vector's score within a known error, so the k-th best lower
bound rules out most vectors. The rest are read exactly, best bound first, until the
k-th score is above every bound left.

Vectors and queries are dealt in blocks, and each pair of blocks is one task of bounded
size. A task returns k rows per query; the best k of those are the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SCALE = 256
CELL_BITS = 6
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 32_768
SCORES_AT_ONCE = 1 << 22
READ_AT_ONCE = 64


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, row, score) of each query's best ``k`` rows of integer ``vectors``.

    Vectors with the query's own id take no part; ties go to the smaller id.
    """
    low = vectors.min(axis=0)
    width = np.maximum(1, (vectors.max(axis=0) - low) // (1 << CELL_BITS) + 1)
    cells = ((vectors - low) // width).astype(np.uint8)
    centres = (low + cells * width + (width - 1) / 2).T
    out: list[tuple[int, int, int]] = []
    step = max(1, SCORES_AT_ONCE // len(ids))
    for at in range(0, len(queries), step):
        block = queries[at:at + step]
        about = block @ centres
        error = np.abs(block) @ ((width - 1) / 2) + 1e-6 * np.abs(about).max(axis=1, initial=1) + 0.5
        for own, query, rough, slack in zip(query_ids[at:at + step], block, about, error):
            rough[ids == own] = -np.inf
            bound = -np.inf if len(ids) <= k else np.partition(rough, -k)[-k] - 2 * slack
            left = np.flatnonzero((rough >= bound) & (rough > -np.inf))
            left = left[np.argsort(-rough[left], kind="stable")]
            best_row, best = np.empty(0, np.int64), np.empty(0, np.int64)
            for i in range(0, len(left), READ_AT_ONCE):
                if len(best) == k and best[-1] > rough[left[i]] + slack:
                    break
                near = left[i:i + READ_AT_ONCE]
                best_row = np.concatenate([best_row, near])
                best = np.concatenate([best, vectors[near] @ query])
                first = np.lexsort((ids[best_row], -best))[:k]
                best_row, best = best_row[first], best[first]
            out += zip([own] * len(best), best_row, best)
    found = np.array(out, np.int64).reshape(-1, 3)
    return found[:, 0], found[:, 1], found[:, 2]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best rows of ``vectors`` (vec_id, embedding) for each row under ``is_query``.

    Components are scaled to integers, floor(256 * x); the score is their inner product.
    Returns query_id, rank (from 1), vec_id and score. Ties go to the smaller vec_id.
    Vectors that are null, empty or hold a null or non-finite component take no part, nor
    do rows without a vec_id; queries are compared with vectors of their own length. Rows
    with the query's vec_id are not its results; other repeated rows count as often as
    they come. A repeated query row asks once. If one vec_id has several query vectors, each
    row counts once, with its best score against any of them. Extra columns are ignored, and an empty table gives an empty result.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))

    usable = (vectors.withColumn("_query", is_query).select("vec_id", "embedding", "_query")
              .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite))
              .select(F.col("vec_id").cast("long"), F.size("embedding").alias("dims"), "_query",
                      F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("v")))
    total, asked = usable.agg(F.count(F.lit(1)), F.count_if("_query")).first()
    blocks, query_blocks = -(-total // VECTOR_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1

    def dealt(own: str, n: int, other: str, m: int) -> list[Column]:
        return [F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n)).cast("int").alias(own),
                F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)]

    data = usable.select("dims", "vec_id", "v", *dealt("block", blocks, "query_block", query_blocks))
    asked_once = usable.where("_query").select("dims", "vec_id", "v").distinct()
    asks = asked_once.select("dims", "vec_id", "v", *dealt("query_block", query_blocks, "block", blocks))
    key = ["dims", "block", "query_block"]

    def run(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(wanted):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids = rows["vec_id"].to_numpy()
        found = nearest_in_block(ids, np.stack(rows["v"]), wanted["vec_id"].to_numpy(), np.stack(wanted["v"]), k)
        best = pd.DataFrame(dict(zip(("query_id", "row", "score"), found)))
        best = best.groupby(["query_id", "row"], as_index=False)["score"].max()
        return best.assign(vec_id=ids[best["row"]])[["query_id", "vec_id", "score"]]

    near = data.groupBy(*key).cogroup(asks.groupBy(*key)).applyInPandas(
        run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))
