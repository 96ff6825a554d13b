"""Similarity join against all pairs, and the signatures' guarantee on random sets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from grantflow.llm.similarity import first_of_similar, signatures, similar_documents, sketch_distance, wide_sketches


def shingles(text, n):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(docs, n, percent):
    sets = {i: shingles(t, n) for i, t in docs}
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 150, 400, 1500]:
        for _ in range(6):
            a = rng.integers(0, 1 << 62, size).astype(np.uint64)
            b, changed = a.copy(), 0
            while True:  # replace or drop elements while the sets stay similar
                c = b.copy()
                c[changed % size] = rng.integers(0, 1 << 62)
                c = c if rng.random() < 0.7 else np.delete(c, changed % len(c))
                if not len(c) or 100 * len(np.intersect1d(a, c)) < percent * len(np.union1d(a, c)):
                    break
                b, changed = c, changed + 1
                if changed >= min(size, len(b)):
                    break
            row, signature = signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), percent)
            assert set(signature[row == 0]) & set(signature[row == 1])


def test_sketches_never_overstate_the_difference():
    rng = np.random.default_rng(5)
    for n, m, both in [(1, 1, 0), (3, 9, 2), (100, 100, 95), (100, 130, 60), (1000, 700, 650), (50, 50, 50)]:
        pool = rng.integers(0, 1 << 62, n + m).astype(np.uint64)
        a, b = pool[:n], pool[n - both:n - both + m]
        sketches = wide_sketches(np.concatenate([a, b]), np.array([0, n, n + m]))
        assert len(set(a) ^ set(b)) / 3 <= sketch_distance(*sketches) <= len(set(a) ^ set(b))


def edited(text, share, rng):
    return " ".join(f"x{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split(" "))


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_matches_all_pairs(spark, prose, n, percent):
    rng = random.Random(n)
    docs = [(0, None), (1, ""), (2, " \n\t "), (3, "one two"), (4, "ONE  two"), (5, "one two three"), (6, "é É"), (7, "É é")]
    for base in range(12):
        text = prose(rng.choice([5, 9, 20, 60, 200, 900]), base)
        for share in (0, 0, 0.005, 0.01, 0.02, 0.04, 0.1):
            docs.append((len(docs) * 7 % 1009 + 10, edited(text, share, rng) + rng.choice(["", " tail", " a b c d e"])))
    chain = prose(120, 99).split()
    docs += [(2000 + i, " ".join(chain[i * 3:i * 3 + 70])) for i in range(12)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, node int").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(frame, n, percent).collect()}
    assert got == brute_force(docs, n, percent)


def test_filter_and_odd_rows(spark, prose):
    text = prose(40, 1)
    docs = spark.createDataFrame([(4, text, "a"), (2, text + " end", "b"), (None, text, "c"), (3, None, "d"), (3, None, "d"), (9, "x", "e")],
                                 "doc_id long, text string, least string")
    assert sorted(r["least"] for r in first_of_similar(docs).collect()) == ["b", "c", "d", "d", "e"]
    assert similar_documents(docs.limit(0)).count() == 0


def test_every_text_of_a_repeated_id_is_linked(spark, prose):
    docs = []
    for i in range(0, 60, 2):
        text = prose(60, i)
        docs += [(i, prose(60, 1000 + i)), (i, text), (i + 1, text + " end")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["component_id"] for r in similar_documents(frame).collect()}
    assert got == {i: i - i % 2 for i in range(60)}


def test_passage_common_to_all_documents(spark, prose):
    """Most of every text is one long passage; some texts are near copies, the others just too different."""
    rng, passage = random.Random(8), prose(150, 7)
    docs = [(i, edited(passage, 0.005 * (i % 5), rng) + " " + prose(rng.choice([5, 20, 40, 60]), i)) for i in range(150)]
    docs += [(200 + i, edited(docs[i][1], 0.01, rng)) for i in range(40)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(frame, 5, 80).collect()}
    assert got == brute_force(docs, 5, 80)
