"""Nearest neighbours against a brute-force search: recall, exact scores, ties and odd vectors."""

from __future__ import annotations

import numpy as np

from grantflow.llm import neighbours
from grantflow.llm.neighbours import nearest_neighbours


def brute_force(vectors, query, k):
    away = sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)
    return [(i, d) for d, i in away[:k]]


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = {i: (centres[i % 12] + rng.normal(size=16) * 0.5).astype(np.float32).astype(float) for i in range(6000)}
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in vectors.items()], "vec_id long, embedding array<float>, list int")
    rows = nearest_neighbours(frame, frame.where("vec_id % 50 = 0")).collect()
    hits = 0
    for query in range(0, 6000, 50):
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == query)
        want = dict(brute_force(vectors, query, 10))
        assert [m[0] for m in mine] == list(range(1, 11))
        assert [m[2] for m in mine] == sorted(m[2] for m in mine)
        hits += len(want.keys() & {m[1] for m in mine})
        assert all(abs(want[i] - s) < 1e-12 for _, i, s in mine if i in want)
    assert hits / 1200 >= 0.9


def test_ties_copies_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(40)] + [(100, [1.0, 2.5]), (101, None), (102, [0.0, 0.0]), (103, [float("nan"), 1.0]),
                                                  (104, [None, 1.0]), (105, [float("inf"), 1.0]), (106, []), (None, [1.0, 1.0]), (100, [1.0, 2.5])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(frame, frame.where("vec_id in (3, 39, 100, 101, 102)"), k=5).collect()
    found = {q: [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] for q in {r["query_id"] for r in got}}
    assert found == {3: [0, 1, 2, 4, 5], 39: [0, 1, 2, 3, 4], 100: [0, 1, 2, 3, 4]}
    few = nearest_neighbours(frame.where("vec_id in (1, 100)"), frame.where("vec_id = 1")).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in few] == [(1, 100, 0.5)]
    assert nearest_neighbours(frame.limit(0), frame).count() == 0


def test_recall_over_many_lists_without_structure(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 10)
    vectors = np.random.default_rng(5).normal(size=(8000, 32))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(frame, frame.where("vec_id % 100 = 0")).collect()}
    hits = 0
    for query in range(0, 8000, 100):
        away = ((vectors - vectors[query]) ** 2).sum(axis=1)
        hits += sum((query, int(i)) in found for i in np.argsort(away)[1:11])
    assert hits / 800 >= 0.9


def test_outlying_queries_find_k_neighbours(spark):
    rng = np.random.default_rng(6)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(1000, 8)))} | {5000: np.full(8, 1e6)}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(frame, frame.where("vec_id = 5000"), probes=1).collect()
    assert [r["vec_id"] for r in sorted(rows, key=lambda r: r["rank"])][:1] == [brute_force(vectors, 5000, 1)[0][0]]
    assert len(rows) == 10
