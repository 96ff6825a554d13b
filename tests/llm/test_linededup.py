"""Removal of repeated passages against a brute-force search over words."""

from __future__ import annotations

import random

import pytest

from grantflow.llm.linededup import remove_repeated_passages


def brute_force(docs, least):
    """The words of each text outside any run of ``least`` words that occurs at an earlier place."""
    seen, kept = set(), []
    for _, text in docs:
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - least + 1):
            run = tuple(w.lower() for w in words[at:at + least])
            if run in seen:
                gone.update(range(at, at + least))
            seen.add(run)
        kept.append([w for i, w in enumerate(words) if i not in gone])
    return kept


@pytest.mark.parametrize("least", [12, 50])
def test_matches_brute_force(spark, prose, least):
    rng = random.Random(least)
    pool = [prose(rng.choice([least // 3, rng.randint(least, 3 * least)]), n) for n in range(9)]
    docs = []
    for i in range(60):  # passages begin and end within lines, between words that no other text has
        parts = []
        for j in range(rng.randint(1, 9)):
            parts += [rng.choice(pool)] * (rng.random() < 0.6) + [f"own{i}x{j}x{n}" for n in range(rng.randint(1, 20))]
        docs.append((i, "".join((w.title() if rng.random() < 0.1 else w) + rng.choice([" ", " ", "\n", " \n\n"]) for w in " ".join(parts).split())))
    docs += [(70, None), (71, ""), (72, " \n")]
    got = remove_repeated_passages(spark.createDataFrame(docs, "doc_id int, text string").repartition(3), least).orderBy("doc_id").collect()
    assert [(r["text"] or "").split() for r in got] == brute_force(docs, least)
    assert all(len((t or "").split()) - len((r["text"] or "").split()) == r["n_removed"] for (_, t), r in zip(docs, got))
    assert all(r["text"] == t for (_, t), r in zip(docs, got) if not r["n_removed"])


def test_odd_rows_and_columns(spark, prose):
    passage = prose(60, 1)
    docs = spark.createDataFrame(
        [(1, passage, 7), (None, f"a\n{passage}\nb", 7), (2, f"x\n{passage}\ny", 7), (3, "a\n" * 3000 + passage, 7), (2, f"x\n{passage}\ny", 7)],
        "doc_id long, text string, first int")
    got = remove_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "first", "n_removed"]
    texts = {r["doc_id"]: (r["text"], r["n_removed"]) for r in got.collect()}
    assert texts[None] == (f"a\n{passage}\nb", 0) and texts[1] == ("", 60) and texts[2] == ("x\ny", 60)
    assert passage not in texts[3][0] and texts[3][1] > 2900
    assert got.count() == 5 and remove_repeated_passages(docs.limit(0)).count() == 0


def test_short_passages_in_a_new_order_stay(spark, prose):
    first, second = prose(40, 3), prose(40, 4)
    docs = spark.createDataFrame([(1, f"{first} {second}"), (2, f"{second} {first}"), (3, f"{first} {second}")], "doc_id long, text string")
    assert [r["n_removed"] for r in remove_repeated_passages(docs).orderBy("doc_id").collect()] == [0, 0, 80]


def test_runs_without_python(spark, prose):
    plan = remove_repeated_passages(spark.createDataFrame([(1, prose(60, 5))], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "MapInArrow" not in plan and "Python" not in plan
