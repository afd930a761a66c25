"""Clusters of vectors against plain loops."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tests.conftest import data_dir
from tidemark.llm.clustering import candidates, cluster_vectors, hilbert_position, nearest


def plain_clusters(rows, clusters, rounds, dims, seed):
    kept = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in named[:clusters]]

    def assign():
        out = []
        for _, v in kept:
            apart = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((apart.index(min(apart)), min(apart)))
        return out

    for _ in range(rounds):
        found = [c for c, _ in assign()]
        for n in range(len(centroids)):
            own = [v for (_, v), c in zip(kept, found) if c == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    last = assign()
    total = sum(d for _, d in last)
    return [(i, c, d, sum(e for b, e in last if b == c), total,
             hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
            for (i, _), (c, d) in zip(kept, last)]


@pytest.mark.parametrize("count, clusters", [(700, 12), (5, 12)])
def test_clusters_equal_plain_loops(spark, count, clusters):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (9, 6))
    rows = [(i, (centres[i % 9] + rng.normal(0, 0.2, 6)).tolist()) for i in range(count)]
    rows += [(1, rows[1][1])] * 3 + [(None, rows[2][1]), (900, None), (901, []), (902, [0.5] * 5), (903, [None] + [0.1] * 5),
                                     (904, [float("nan")] * 6), (905, [float("inf")] * 6), (906, [5000.0, -5000.0] * 3)]
    frame = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, cluster int")
    got = cluster_vectors(frame, clusters, 4, 6, 2).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_clusters(rows, clusters, 4, 6, 2), key=str)


def test_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_embeddings_table(spark):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    got = sorted(map(tuple, cluster_vectors(table).collect()))
    assert got == sorted(plain_clusters(rows, 40, 5, 64, 2))


@pytest.mark.parametrize("dims, bits", [(2, 5), (3, 3), (4, 2)])
def test_curve_visits_neighbours(dims, bits):
    points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
    place = hilbert_position(points, bits)
    assert sorted(place) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_keep_the_nearest_and_rule_out_far_ones():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-4000, 4000, (30, 8))
    vectors = centroids[3] + rng.integers(-200, 200, (100, 8))
    assert len(candidates(vectors.min(axis=0), vectors.max(axis=0), centroids)) < 10
    apart = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    cluster, distance = nearest(vectors, centroids)
    assert (cluster == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
