"""k-means over integer vectors, with zone maps along a space-filling curve.

Vectors are put in the order of a Hilbert curve through their most spread components and cut
into blocks, so that a block holds vectors that lie close together. Each block keeps the
smallest and greatest value of every component. These bound the distance from any centroid
to any vector of the block: a centroid whose least distance is above another's greatest one
cannot be nearest to any of them. Only the centroids left are compared with the vectors.

Blocks are stored once. A round reads them, adds up each cluster within its task, and
brings one row per cluster and component to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

SCALE = 256
CURVE_COMPONENTS, CURVE_BITS = 8, 7     # 56 bits of curve position
BLOCK_ROWS = 256
EXACT_FLOAT = 1 << 22                   # squares of smaller components add up exactly as floats


def hilbert_position(points: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points (rows) with ``bits`` bits per component.

    Each level reflects and swaps axes for the levels below it, and the Gray code of what
    remains is the position.
    """
    x = [column.astype(np.int64) for column in points.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] >> level & 1) == 1
            swapped = (x[0] ^ x[i]) & low
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swapped)
            x[i] = np.where(high, x[i], x[i] ^ swapped) if i else x[0]
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    position = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for column in x:
            position = position << 1 | (column ^ flip) >> level & 1
    return position


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that may be nearest to some vector between ``low`` and ``high``, ascending."""
    low, high, centroids = low.astype(float), high.astype(float), centroids.astype(float)
    least = (np.maximum(0, np.maximum(low - centroids, centroids - high)) ** 2).sum(axis=1)
    greatest = (np.maximum(np.abs(centroids - low), np.abs(centroids - high)) ** 2).sum(axis=1)
    return np.flatnonzero(least <= greatest.min() * (1 + 1e-9))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cluster, squared distance) of each vector; ties go to the smaller number."""
    chosen = candidates(vectors.min(axis=0), vectors.max(axis=0), centroids)
    near = centroids[chosen]
    if max(np.abs(vectors).max(), np.abs(near).max()) < EXACT_FLOAT:
        v, c = vectors.astype(float), near.astype(float)
        apart = (v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)
    else:
        apart = np.stack([((vectors - c) ** 2).sum(axis=1) for c in near], axis=1)
    best = apart.argmin(axis=1)
    return chosen[best], apart[np.arange(len(best)), best].astype(np.int64)


def _blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """Stored blocks: the ids and components of neighbouring vectors, as bytes."""
    spread = vectors.agg(*[F.stddev_pop(F.col("v")[i]).alias(str(i)) for i in range(dims)],
                         *[F.min(F.col("v")[i]).alias(f"low{i}") for i in range(dims)],
                         *[F.max(F.col("v")[i]).alias(f"high{i}") for i in range(dims)]).first().asDict()
    chosen = sorted(range(dims), key=lambda i: (-(spread[str(i)] or 0), i))[:CURVE_COMPONENTS]
    low = np.array([spread[f"low{i}"] or 0 for i in chosen], float)
    width = np.array([(spread[f"high{i}"] or 0) + 1 for i in chosen], float) - low

    @F.pandas_udf("long")
    def position(v: pd.Series) -> pd.Series:
        cells = (np.stack(v)[:, chosen] - low) / width * (1 << CURVE_BITS)
        return pd.Series(hilbert_position(cells.astype(np.int64).clip(0, (1 << CURVE_BITS) - 1), CURVE_BITS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            starts = range(0, len(rows), BLOCK_ROWS)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i:i + BLOCK_ROWS].to_pylist() for i in starts], pa.list_(pa.int64())),
                 pa.array([rows[i:i + BLOCK_ROWS].tobytes() for i in starts], pa.binary())], ["ids", "body"])

    # A random part of the key spreads equal vectors, however many there are.
    return (vectors.withColumn("_place", position("v")).repartitionByRange("_place", F.xxhash64("vec_id"))
                   .sortWithinPartitions("_place").select("vec_id", "v")
                   .mapInArrow(pack, "ids array<long>, body binary").checkpoint(eager=True))


def _round(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the floored mean of their vectors; empty ones stay."""
    count, dims = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, dims), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            for body in batch.column(0):
                vectors = np.frombuffer(body.as_py(), np.int64).reshape(-1, dims)
                cluster, _ = nearest(vectors, centroids)
                order = np.argsort(cluster, kind="stable")
                found, starts = np.unique(cluster[order], return_index=True)
                sums[found] += np.add.reduceat(vectors[order], starts)
                sizes += np.bincount(cluster, minlength=count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(count), dims)), pa.array(np.tile(np.arange(dims), count)),
             pa.array(sums.ravel()), pa.array(np.repeat(sizes, dims))], ["cluster", "component", "total", "size"])

    found = (blocks.select("body").mapInArrow(add_up, "cluster long, component long, total long, size long")
                   .groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("size").alias("size"))
                   .where("size > 0").collect())
    moved = centroids.copy()
    for r in found:
        moved[r["cluster"], r["component"]] = r["total"] // r["size"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, seed: int = 2) -> DataFrame:
    """k-means clusters of ``vectors`` (vec_id, embedding), one row per vector.

    Components are scaled to integers, floor(256 * x), and all distances are exact while
    they fit 64 bits. The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``. Each round assigns every vector to the nearest centroid (ties: the
    smaller number) and moves every centroid to the floored mean of its vectors; an empty
    one stays. Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (the
    distances summed over the cluster and over all) and centroid_sha256, the digest of the
    final centroid's components joined by commas.

    Vectors of another length than ``dims``, null ones and those with null or non-finite
    components take no part. Repeated rows count as often as they come. A null vec_id is
    clustered but is no first centroid. With fewer vectors than ``clusters`` there are fewer
    centroids. Extra columns are ignored, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)

    def finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))

    kept = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
                   .where((F.size("embedding") == dims) & F.forall("embedding", finite))
                   .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("v")))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.where(F.col("vec_id").isNotNull()).orderBy(drawn, "v").select("v").limit(clusters).collect()
    schema = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    if not first:
        return spark.createDataFrame([], schema)
    centroids, blocks = np.array([r["v"] for r in first], np.int64), _blocks(kept, dims)
    for _ in range(rounds):
        centroids = _round(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, body in zip(batch.column(0), batch.column(1)):
                cluster, distance = nearest(np.frombuffer(body.as_py(), np.int64).reshape(-1, dims), centroids)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    assigned = blocks.mapInArrow(assign, "vec_id long, cluster int, distance long")
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
