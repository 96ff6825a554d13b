"""Conversation repair against an exhaustive search, on invented chats."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from grantflow.llm.conversations import (EditTrail, audit_conversations, cheapest_edits, repaired_digests,
                                         repaired_messages)

SPACE = " \t\n\x0b\x0c\r"


def plain_edits(marks):
    """Every way to go on from every message, the cheapest and then alphabetically first kept."""
    n = len(marks) // 2

    @lru_cache(None)
    def best(i, last, inserted):
        fits = "a" if last == "u" else "u"
        ways = [(0, "")] if i == n and last in ("", "a") else []
        if inserted < 3:
            ways.append(add(5, "I", best(i, fits, inserted + 1)))
        if i < n:
            fault, initial = marks[2 * i:2 * i + 2]
            ways.append(add(2, "D", best(i + 1, last, 0)))
            if fault not in "bd":
                dear = 5 * (fault == "t")
                ways.append(add(dear + (initial != fits), "K" if initial == fits else "R", best(i + 1, fits, 0)))
                if not last and initial == "s":
                    ways.append(add(dear, "K", best(i + 1, "s", 0)))
        return min(ways, default=(10 ** 9, ""))

    def add(cost, letter, rest):
        return cost + rest[0], letter + rest[1]

    return best(0, "", 0)


def plain_repair(rows):
    """Audit and repaired text of the ordered (turn, role, text) rows of one conversation."""
    marks, seen = "", set()
    for _, role, text in rows:
        words = text.rstrip(SPACE)
        fault = "b" if not words else "d" if (role, text) in seen else "t" if words[-1] not in ".!?" else "-"
        seen.add((role, text))
        marks += fault + (role[:1] or " ")
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit = plain_edits(marks)
    initials = marks[1::2]
    out, left, expected = [], iter(rows), "user"
    for edit in audit:
        _, role, text = (None, expected, "") if edit == "I" else next(left)
        if edit != "D":
            out.append(f"{role if edit == 'K' else expected}:{text}")
            expected = "assistant" if out[-1][0] == "u" else "user"
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(marks[::2].count(f) for f in "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("seed", range(4))
def test_cheapest_edits_equal_exhaustive_search(seed):
    rng = random.Random(seed)
    for _ in range(1500):
        marks = "".join(rng.choice("---btd") + rng.choice("suuaao ") for _ in range(rng.randint(0, 9)))
        assert cheapest_edits(marks) == plain_edits(marks), marks


def test_lists_compare_like_their_letters_even_when_hashes_collide():
    rng = random.Random(5)
    for collide in (False, True):
        trail, nodes = EditTrail(), {"": 0}
        for _ in range(300):
            start = rng.choice(list(nodes))
            text = start + rng.choice("DIKR")
            if text not in nodes:
                nodes[text] = trail.add(nodes[start], text[-1])
                if collide:
                    trail.hash[nodes[text]] = 7
        for a, b in (rng.sample(list(nodes), 2) for _ in range(3000)):
            assert trail.precedes(nodes[a], nodes[b]) == (a < b)
        assert all(trail.text(node) == text for text, node in nodes.items())


def made_up_chats(rng):
    """Invented messages with missing values, repeated rows and faults."""
    rows = []
    for conversation in range(60):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = rng.choice(["Yes.", "Why?", "no end", " \n", "", None, f"Turn {turn} é.\t", "No! "])
            rows += [(conversation, rng.choice([turn, turn, turn + 3, None]), role, text)] * rng.choice([1, 1, 1, 2])
    return rows


def test_repair_equals_plain_version(spark):
    rows = [(*r, i, "x") for i, r in enumerate(made_up_chats(random.Random(2)))]
    rows += [(None, 1, "user", "No conversation.", len(rows), "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int, audit string").repartition(5)
    ids = spark.createDataFrame([(1000,), (3,), (None,)], "conv_id int")
    got = {r["conv_id"]: tuple(r)[1:] for r in repaired_digests(frame, ids, ["place"]).collect()}
    want = {}
    for conversation in {r[0] for r in rows if r[0] is not None} | {1000}:
        own = sorted((r for r in rows if r[0] == conversation), key=lambda r: (r[1] is not None, r[1] or 0, r[4]))
        want[conversation] = plain_repair([(t, " " if role is None else role, " " if text is None else text)
                                           for _, t, role, text, _, _ in own])
    assert got == want
    assert want[1000] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    by_conversation = {}
    for r in repaired_messages(frame, ["place"]).orderBy("conv_id", "position").collect():
        by_conversation.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert {c: hashlib.sha256("\n".join(by_conversation.get(c, [])).encode()).hexdigest() for c in want} == {
        c: w[-1] for c, w in want.items()}


def test_empty_table_and_long_conversation(spark):
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert audit_conversations(empty).count() == repaired_digests(empty).count() == repaired_messages(empty).count() == 0
    long = spark.range(30_000).selectExpr("'made up' conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                          "concat('Line ', id, '.') text")
    row = repaired_digests(long.repartition(7)).first()
    lines = "\n".join(f"{('user', 'assistant')[i % 2]}:Line {i}." for i in range(30_000))
    assert row["audit"] == "K" * 30_000 and row["cost"] == 0
    assert row["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
