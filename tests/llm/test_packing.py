"""Packing: best-fit decreasing against a plain version, and the places of all pieces."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from grantflow.llm.packing import OpenCapacities, pack, packed_documents, packing_plan, token_pieces
from grantflow.llm.tokens import TokenEncoder, tokenizer_file


def plain_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(rooms) if r >= length]
        best = min(fits, key=lambda i: rooms[i], default=None)
        if best is None:
            rooms.append(capacity - length)
        else:
            rooms[best] -= length
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_best_fit_decreasing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 16, 100])
    lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 400))]
    used, next_rank = defaultdict(int), Counter()
    for length, a, z, first, offset, per in packing_plan(Counter(lengths), capacity):
        assert a == next_rank[length]
        next_rank[length] = z + 1
        for i in range(z - a + 1):
            assert used[first + i // per] == offset + i % per * length
            used[first + i // per] += length
    assert next_rank == Counter(lengths)
    assert sorted(capacity - u for u in used.values()) == plain_best_fit(lengths, capacity)
    assert set(used) == set(range(len(used)))


def test_tightest_capacity():
    tree = OpenCapacities(20)
    for c in (3, 9, 20):
        tree.set(c, True)
    assert [tree.tightest(n) for n in (1, 3, 4, 9, 10, 20)] == [3, 3, 9, 9, 20, 20]
    tree.set(20, False)
    assert tree.tightest(10) is None


def test_documents_are_packed_whole(spark, prose):
    docs = [(1, prose(900, 1)), (2, ""), (3, None), (4, "a b c"), (4, "a b c"), (5, prose(90, 2)), (None, "odd one")]
    docs += [(10 + i, "same words") for i in range(40)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, length int").repartition(3)
    rows = packed_documents(frame, capacity=256).collect()
    encode = TokenEncoder(tokenizer_file("word_bpe_49k.json"))._tokenizer.encode
    want = Counter()
    for i, t in docs:
        ids = encode(t or "", add_special_tokens=False).ids + [0]
        for k in range(0, len(ids), 256):
            part = ids[k:k + 256]
            want[i, k // 256, k, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) == -(-sum(r["length"] for r in rows) // 256)


def test_empty_table_and_wrong_lengths(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packed_documents(docs).columns[-2:] == ["sequence_id", "offset"]
    assert packed_documents(docs).count() == 0
    assert "ids" in token_pieces(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True).columns
    with pytest.raises(ValueError, match="between 1 and 5"):
        pack(spark.createDataFrame([(6,)], "length int"), 5)
