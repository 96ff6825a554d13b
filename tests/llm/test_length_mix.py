"""Packing by length mixes: the fit, the plan, and every token in its place."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from grantflow.llm.length_mix import Places, Plan, length_mixes, mixed_plan, mixed_sequences, repeat_counts
from grantflow.llm.tokens import TokenEncoder, tokenizer_file


def test_mixes_are_all_that_fill_the_window():
    lengths = [1, 2, 3, 5, 8, 9, 12, 16, 20]
    plain = {(a, b, c) for a in lengths for b in lengths for c in [0, *lengths] if a >= b >= c and a + b + c == 24}
    assert set(map(tuple, length_mixes(np.array(lengths), 24).tolist())) == plain


def active_set(matrix, target):
    """Non-negative least squares by solving for a growing set of columns and dropping negative ones."""
    counts, active = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    for _ in range(500):
        gradient = matrix.T @ (target - matrix @ counts)
        gradient[active] = 0
        if gradient.max() < 1e-7:
            return counts
        active[gradient.argmax()] = True
        while True:
            solved = np.zeros_like(counts)
            solved[active] = np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
            low = active & (solved <= 1e-12)
            if not low.any():
                break
            step = (counts[low] / (counts[low] - solved[low] + 1e-300)).min()
            counts = np.maximum(counts + step * (solved - counts), 0)
            active &= counts > 1e-12
        counts = solved
    return counts


@pytest.mark.parametrize("seed", range(3))
def test_repeat_counts_fit_like_an_exact_solver(seed):
    rng = np.random.default_rng(seed)
    histogram = np.append(0, rng.integers(0, 90, 32)).astype(float)
    histogram[32] = 0
    mixes = length_mixes(np.flatnonzero(histogram), 32)
    weights = np.arange(33) / 33
    matrix = np.zeros((33, len(mixes)))
    for j, mix in enumerate(mixes):
        for length in mix[mix > 0]:
            matrix[length, j] += weights[length]
    target = histogram * weights

    def misfit(counts):
        return ((matrix @ counts - target) ** 2).sum()

    counts = repeat_counts(mixes, histogram, 3000)
    assert (counts >= 0).all()
    assert misfit(counts) <= misfit(active_set(matrix, target)) + 2e-3 * (target ** 2).sum()


@pytest.mark.parametrize("seed", range(8))
def test_plan_places_every_token_once_without_padding(seed):
    rng = random.Random(seed)
    window = rng.choice([16, 64, 256])
    histogram = Counter(min(window, int(rng.lognormvariate(3, 1)) + 1) for _ in range(rng.choice([0, 1, 7, 400, 5000])))
    if seed == 7:
        histogram = Counter({window - 1: 10 ** 9, 3: 5})
        assert len(mixed_plan(histogram, window)) < 10_000
        return
    places, sequences, covered = Places(mixed_plan(histogram, window), window), defaultdict(list), Counter()
    pieces = [(length, rank) for length, count in histogram.items() for rank in range(count)]
    length, rank = np.array(pieces, np.int64).reshape(-1, 2).T
    for row, start, size, sequence, offset in places.parts(length, rank):
        for r, a, n, s, o in zip(*(x.tolist() for x in (row, start, size, sequence, offset))):
            assert a == covered[r]
            covered[r] += n
            sequences[s].append((o, n))
    assert [covered[r] for r in range(len(pieces))] == length.tolist()
    totals = []
    for found in sequences.values():
        end = 0
        for offset, n in sorted(found):
            assert offset == end
            end += n
        totals.append(end)
    assert all(t & (t - 1) == 0 and t <= window for t in totals)
    assert len(totals) - Counter(totals)[window] <= window.bit_length()


def test_mixes_leave_most_documents_whole():
    rng = random.Random(1)
    histogram = Counter(min(2048, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(20_000))
    plan = Plan(histogram, 2048)
    tokens = sum(n * c for n, c in histogram.items())
    plan.fill_with_mixes()
    assert sum(n * c for n, c in plan.left.items()) < 0.5 * tokens
    plan.fill_greedily()
    assert sum(row[3] for row in plan.rows if row[1]) < 0.03 * 20_000


def test_documents_can_be_put_together_again(spark, prose):
    docs = [(1, prose(900, 1)), (2, ""), (3, None), (4, "a b c"), (4, "a b c"), (5, prose(90, 2) + "\n\n été 日本 "), (None, "odd one")]
    docs += [(10 + i, "same words " * (i % 7)) for i in range(60)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, length int").repartition(3)
    rows = mixed_sequences(frame, window=256, keep_ids=True).collect()
    encode = TokenEncoder(tokenizer_file("byte_bpe_50k.json"))._tokenizer.encode
    want = defaultdict(list)
    for i, t in docs:
        want[i].append(encode(t or "", add_special_tokens=False).ids + [1])
    sequences, found = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        found[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
    for i, texts in want.items():
        pieces = sorted(found[i])
        if len(texts) == 1:
            assert [x for _, ids, _ in pieces for x in ids] == texts[0]
            assert all(start == sum(len(p[1]) for p in pieces[:k]) for k, (start, _, _) in enumerate(pieces))
        assert {p[2] for p in pieces} == {len(texts[0])}
        assert sum(len(p[1]) for p in pieces) == sum(map(len, texts))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] in (1, 2, 4, 8, 16, 32, 64, 128, 256)


def test_empty_table_and_odd_window(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert mixed_sequences(docs).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        mixed_sequences(docs, window=100)
