"""Centroid clustering against plain distances in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from grantflow.llm.centroids import Tournament, clustered


def plain_clusters(rows, k, rounds, dimensions, scale=64):
    rows = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and v is not None
            and len(v) == dimensions and all(x is not None and math.isfinite(x) and abs(x) < 1 << 20 for x in v)]
    start = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in rows:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, own in groups.items():
            centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *nearest(v)[::-1]) for i, v in rows]
    inertia = {}
    for _, n, away in found:
        inertia[n] = inertia.get(n, 0) + away
    return sorted((i, n, away, inertia[n], sum(inertia.values()), centroids[n]) for i, n, away in found)


def test_tournament_keeps_the_smaller_number_of_equals():
    grid = np.array([[x, y] for x in range(-6, 7) for y in range(-6, 7)])
    centroids = np.array([[2, 2], [-2, 2], [2, 2], [0, 0], [-2, -2], [2, -2]])
    winner, away = Tournament(centroids).nearest(grid)
    plain = ((grid[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (winner == plain.argmin(axis=1)).all() and (away == plain.min(axis=1)).all()


def test_clusters_equal_plain_version(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(8)]) for i in range(700)]
    rows += [(5, rows[5][1])] * 3 + [(900 + i, rows[9][1]) for i in range(200)]
    rows += [(1, None), (2, []), (3, [0.5] * 7), (4, [0.5] * 9), (6, [None] + [0.5] * 7), (7, [float("nan")] * 8),
             (8, [float("inf")] * 8), (None, [0.5] * 8), (10, [1e300] * 8)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    for k, rounds in ((16, 3), (5, 0)):
        got = clustered(frame.repartition(6), k=k, rounds=rounds, dimensions=8).collect()
        assert sorted(tuple(r) for r in got) == plain_clusters(rows, k, rounds, 8)


def test_few_and_no_vectors(spark):
    schema = "vec_id int, embedding array<float>"
    assert clustered(spark.createDataFrame([], schema)).count() == 0
    rows = clustered(spark.createDataFrame([(1, [0.5, 1.0]), (2, [3.0, -1.0])], schema), dimensions=2).collect()
    assert sorted(r["distance"] for r in rows) == [0, 0] and {r["cluster"] for r in rows} == {0, 1}
