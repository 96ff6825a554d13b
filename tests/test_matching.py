"""Title matching against all pairs, with invented titles."""

from __future__ import annotations

import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from grantflow.plans import matching
from grantflow.plans.matching import related_projects


def words(title):
    return frozenset(w.lower() for w in re.findall(r"[^\W_]+", title or ""))


@pytest.mark.parametrize(("vocabulary", "k"), [(6, 2), (40, 5), (400, 3)])
def test_most_similar_titles_equal_all_pairs(spark, vocabulary, k):
    rng = random.Random(vocabulary)
    known = ["the", "of", "Énergie", "3D", "Öl"] + [f"word{i}" for i in range(vocabulary)]

    def title():
        chosen = [known[min(int(rng.expovariate(4 / len(known))), len(known) - 1)] for _ in range(rng.randint(1, 9))]
        return rng.choice([" ", ", ", " - "]).join(w.upper() if rng.random() < 0.2 else w for w in ["the", *chosen])

    projects = [(i, "FP7", i, rng.choice([title(), title(), title(), "The same title", None, " - "])) for i in range(500)]
    projects += [(7, "FP7", 900, "a later row of a project")]
    calls = [(rng.choice([None, i]), title()) for i in range(60)] + [(998, None), (999, "?!"), (1000, "nothing alike"), (1001, "the")]
    frame = spark.createDataFrame([(*p, 1) for p in projects], "projectID long, frameworkProgramme string, src_row long, title string, prog_rank int")
    got = related_projects(spark.createDataFrame(calls, "ccm2Id long, topicTitle string"), frame, k).collect()
    first = {i: t for i, _, _, t in reversed(projects)}
    want = []
    for topic, text in calls:
        ours = words(text)
        near = sorted((-len(ours & words(t)) / len(ours | words(t)), i) for i, t in first.items() if ours & words(t))
        want += [(topic, rank + 1, text, i, first[i], -s) for rank, (s, i) in enumerate(near[:k])]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_nothing_to_match(spark):
    projects = spark.createDataFrame([], "projectID long, title string, prog_rank int, src_row long")
    calls = spark.createDataFrame([(1, "a title")], "ccm2Id long, topicTitle string")
    assert related_projects(calls, projects).count() == 0
    assert related_projects(calls.limit(0), projects).count() == 0


def test_titles_of_few_words_are_matched_in_time(spark):
    """Each of 60 words is in every sixth title, so most titles share words with most others."""
    def titles(n, seed):
        some = F.slice(F.shuffle(F.array(*[F.lit(f"word{i}") for i in range(60)]), seed), 1, F.lit(10))
        return spark.range(n).select("id", F.concat_ws(" ", some).alias("title")).localCheckpoint()

    calls, projects = titles(3000, 1), titles(60_000, 2)
    began = time.monotonic()
    got = related_projects(calls.toDF("ccm2Id", "topicTitle"),
                           projects.toDF("projectID", "title").withColumns({"prog_rank": F.lit(1), "src_row": F.lit(1)})).collect()
    assert time.monotonic() - began < 60
    assert len(got) == 15_000
    plain = {r["id"]: words(r["title"]) for r in projects.collect()}
    for call in calls.limit(5).collect():
        ours = words(call["title"])
        near = sorted((-len(ours & t) / len(ours | t), i) for i, t in plain.items())[:5]
        assert [(-r["similarity"], r["projectID"]) for r in sorted(got, key=lambda r: r["rank"]) if r["ccm2Id"] == call["id"]] == near


def test_bitmaps_for_some_of_the_words_at_a_time(monkeypatch):
    monkeypatch.setattr(matching, "BITMAPS", 7)
    rng = random.Random(5)
    ours, theirs = ([sorted(rng.sample([f"w{i}" for i in range(30)], rng.randint(1, 12))) for _ in range(n)] for n in (40, 300))
    got = matching.most_similar(pa.table({"number": range(40), "words": ours}), pa.table({"projectID": range(300), "found": theirs}), 4)
    want = []
    for number, some in enumerate(map(set, ours)):
        near = sorted((-len(some & set(t)) / len(some | set(t)), i) for i, t in enumerate(theirs) if some & set(t))
        want += [(number, i, -s) for s, i in near[:4]]
    assert sorted(zip(*got.to_pydict().values())) == sorted(want)
