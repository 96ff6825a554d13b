"""Partners over shared groups against plain sets, with a group of several thousand members."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from grantflow.operators import reach
from grantflow.operators.reach import reached_partners
from grantflow.plans.network import partner_counts, potential_partners


def test_reached_partners_equal_plain_sets(spark):
    rng = random.Random(1)
    members = [(rng.choice([None, *range(40)]), rng.choice([None, *range(9)])) for _ in range(150)]
    partners = [(rng.choice([None, *range(30, 90)]), rng.choice([None, *range(9)])) for _ in range(250)]
    ours = spark.createDataFrame(members, "member int, group int")
    theirs = spark.createDataFrame(partners, "partner int, group int")
    plain = {}
    for m, g in members:
        found = {p for p, other in partners if None not in (m, g, p) and other == g}
        if found:
            plain.setdefault(m, set()).update(found)
    for listed in (0, 5, 12, 1000):
        got = {r["member"]: r["n_partners"] for r in reached_partners(ours, theirs, listed).collect()}
        assert got == {m: len(p) for m, p in plain.items()}, listed
    assert reached_partners(ours.limit(0), theirs).count() == 0


def test_potential_partners_of_a_very_large_project(spark):
    """Project 0 joins 4,000 organisations, half of them partners of the home country's through projects of their own."""
    rows = spark.range(4000).select(F.col("id").alias("organisationID"), F.lit(0).cast("long").alias("projectID"), F.lit("DE").alias("country"))
    small = spark.range(2000).select(F.col("id").alias("organisationID"), (F.col("id") % 50 + 1).alias("projectID"), F.lit("FR").alias("country"))
    home = spark.range(1, 51).select(F.lit(9999).cast("long"), "id", F.lit("NZ"))
    extra = spark.createDataFrame([(3999, 77, "DE"), (5000, 77, None), (9998, 50, "nz"), (None, 3, "NZ"), (6000, None, "NZ")], "a long, b long, c string")
    orgs = rows.unionAll(small).unionAll(home).unionAll(extra).withColumn("name", F.concat(F.lit("Org "), "organisationID")).withColumn(
        "_seq", F.when(F.col("projectID") == 0, 1).otherwise(2))
    plan = potential_partners(orgs, "NZ")
    got = {r["organisationID"]: (r["name"], r["country"], r["n_bridges"], r["n_projects"]) for r in plan.collect()}
    assert got == {i: (f"Org {i}", "DE", 2000, 1) for i in range(2000, 4000)}


def test_more_memberships_get_more_tasks(spark, monkeypatch):
    """Partners and their countries are told apart in tasks that each see a bounded number of memberships."""
    monkeypatch.setattr(reach, "TASK_MEMBERSHIPS", 10)
    orgs = spark.range(1000).select(F.col("id").alias("organisationID"), (F.col("id") % 100).alias("projectID"), F.lit("DE").alias("country"))
    counts = partner_counts(orgs)
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression [member#") == 2
    assert ", 101" in counts._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r)[1:] for r in counts.collect()} == {(9, 1, 1)}
