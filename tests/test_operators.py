"""Operators against brute-force versions on small inputs built here."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from grantflow.operators import connected_components, keep_first, ordered_distinct, positions


def _components_brute(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    members = {}
    for m, g in pairs:
        if m is None:
            continue
        parent.setdefault(m, m)
        if g is not None:
            members.setdefault(g, []).append(m)
    for ms in members.values():
        for m in ms[1:]:
            a, b = find(ms[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {m: find(m) for m in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {m: (c, sizes[c]) for m, c in comp.items()}


def test_connected_components_matches_union_find(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(1, 60), rng.randint(1, 40)) for _ in range(120)]
    pairs += [(None, 3), (61, None), (62, 999), (63, 999), (64, 1000)]
    # a long chain so that several propagation rounds are needed
    pairs += [(100 + i, 500 + i) for i in range(10)] + [(101 + i, 500 + i) for i in range(10)]
    df = spark.createDataFrame(pairs, "m long, g long")
    got = {r["m"]: (r["component"], r["component_size"]) for r in connected_components(df, "m", "g").collect()}
    assert got == _components_brute(pairs)


def test_positions_match_a_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice([2021, 2022, None]), rng.choice(["a", "b", None]), f"id{i}") for i in range(300)]
    rows += [(2023, "x", f"hot{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "y int, c string, k string")
    order = [F.desc_nulls_first("c"), F.desc_nulls_first("k")]
    got = {r["k"]: r["p"] for r in positions(df, ["y"], order, "p").collect()}
    want = {r["k"]: r["p"] for r in df.withColumn(
        "p", F.row_number().over(Window.partitionBy("y").orderBy(*order)) - 1).collect()}
    assert got == want


def test_keep_first_and_ordered_distinct(spark):
    df = spark.createDataFrame([
        (None, 3, "c"), (None, 1, "a"), (1, 5, None), (1, 2, "x"), (1, 4, "x"), (1, 9, "y"), (2, 1, None)],
        "k long, o int, v string")
    firsts = {r["k"]: r["v"] for r in keep_first(df, ["k"], ["o"]).collect()}
    assert firsts == {None: "a", 1: "x", 2: None}
    lists = {r["k"]: r["vs"] for r in ordered_distinct(df, ["k"], "v", "o", "vs").collect()}
    assert lists == {None: ["a", "c"], 1: ["x", None, "y"], 2: [None]}
