"""Removal of repeated strings against a brute-force search."""

from __future__ import annotations

import hashlib
import random

import pytest

from grantflow.llm import substrings
from grantflow.llm.substrings import remove_repeated_strings


def brute_force(docs, length):
    first = {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        for a in range(len(data) - length + 1):
            first.setdefault(data[a:a + length], i)
    out = {}
    for i, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for a in range(len(data) - length + 1):
            if first[data[a:a + length]] < i:
                gone[a:a + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (a and gone[a - 1]) for a, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept)
    return out


@pytest.mark.parametrize(("seed", "at_once"), [(0, 40_000), (1, 30), (2, 500)])
def test_matches_brute_force(spark, prose, seed, at_once, monkeypatch):
    monkeypatch.setattr(substrings, "SNIPPETS_AT_ONCE", at_once)
    rng = random.Random(seed)
    base = [prose(60, n) + "é" * rng.randrange(3) for n in range(8)]
    docs = [(900, None), (901, ""), (902, "a" * 400), (903, "a" * 70), (904, "ab" * 100), (905, "x" + "ab" * 30), (906, "a" * 49)]
    for i in range(60):
        parts = [rng.choice(base)[a:a + rng.randrange(20, 300)] for a in rng.sample(range(200), 3)]
        docs.append((i * 37 % 800, prose(rng.randrange(20), 100 + i).join(parts)))
    docs.append((950, base[0] + base[1] * 3))
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, first int").repartition(4)
    got = {r["doc_id"]: (*tuple(r)[1:-1], bytes(r["kept"])) for r in remove_repeated_strings(frame).collect()}
    assert got == brute_force(docs, 50)


def test_strings_across_slices(spark, prose, monkeypatch):
    monkeypatch.setattr(substrings, "STARTS", 128)
    docs = [(1, prose(300, 1)), (2, prose(20, 2) + prose(300, 1)[100:900] + prose(9, 3)), (3, prose(300, 1)[850:])]
    got = {r["doc_id"]: r["kept_sha256"] for r in remove_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {i: v[3] for i, v in brute_force(docs, 50).items()}


def test_odd_rows(spark, prose):
    text = prose(40, 1)
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (3, text), (4, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeated_strings(docs, keep_text=False).collect())
    assert got == [(0, 0), (2, 0), (2, 0), (3, len(text)), (4, 0)]
    assert remove_repeated_strings(docs.limit(0)).count() == 0


@pytest.mark.parametrize("frequent", [16, 10**9])
def test_copies_are_not_compared_one_by_one(spark, prose, frequent, monkeypatch):
    compare = substrings.repeated_starts

    def few_at_once(doc, *rest):
        assert len(doc) <= 400
        return compare(doc, *rest)

    monkeypatch.setattr(substrings, "repeated_starts", few_at_once)
    monkeypatch.setattr(substrings, "SNIPPETS_AT_ONCE", 100)
    monkeypatch.setattr(substrings, "FREQUENT", frequent, raising=False)
    passage = prose(40, 1)
    docs = [(i, passage if i % 30 else f"{prose(5, i)} {passage} {prose(5, i + 1)}") for i in range(1500)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: (*tuple(r)[1:-1], bytes(r["kept"])) for r in remove_repeated_strings(frame).collect()}
    assert got == brute_force(docs, 50)
