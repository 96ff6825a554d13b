"""Approximate and graph analyses against exact and brute-force answers on landed data."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from landed import data_dir
from grantflow.plans import insights as I
from grantflow.plans import network as N
from grantflow.sources.extracts import combine_programmes
from grantflow.sources.tables import Landing


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    orgs = combine_programmes(Landing(spark, data_dir(folder)).participations)
    approx = {(r["country"], r["frameworkProgramme"]): r for r in I.approx_distinct_orgs(orgs).collect()}
    exact = orgs.where("country IS NOT NULL AND organisationID IS NOT NULL").groupBy(
        "country", "frameworkProgramme").agg(F.count_distinct("organisationID").alias("n"),
                                             F.count(F.lit(1)).alias("rows")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[(r["country"], r["frameworkProgramme"])]
        assert abs(got["approx_orgs"] - r["n"]) <= 0.05 * r["n"]
        assert got["n_rows"] == r["rows"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, folder):
    orgs = combine_programmes(Landing(spark, data_dir(folder)).participations)
    out = {r["frameworkProgramme"]: r for r in I.funding_quantiles_approx(orgs).collect()}
    values = {}
    for r in orgs.where("ecContribution > 0").select("frameworkProgramme", "ecContribution").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    for prog, vals in values.items():
        vals.sort()
        n = len(vals)
        assert out[prog]["n_positive"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = out[prog][col]
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            assert hi >= lo, f"{v} is not a value of {prog}"
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_components_on_landed_rows(spark):
    orgs = combine_programmes(Landing(spark, data_dir("sf0.01")).participations)
    got = {r["organisationID"]: (r["component"], r["component_size"])
           for r in I.org_collaboration_components(orgs).collect()}
    pairs = [(r[0], r[1]) for r in orgs.select("organisationID", "projectID").collect() if r[0] is not None]
    parent = {m: m for m, _ in pairs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for m, g in pairs:
        if g in first:
            a, b = find(first[g]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[g] = m
    comp = {m: find(m) for m in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {m: (c, sizes[c]) for m, c in comp.items()}


def _partners_brute(rows):
    members, countries = {}, {}
    for p, o, c in rows:
        if o is None:
            continue
        members.setdefault(p, set()).add(o)
        if c is not None:
            countries.setdefault(p, set()).add((o, c))
    out = {}
    for o in {o for _, o, _ in rows if o is not None}:
        projs = {p for p, ms in members.items() if o in ms}
        partners = set().union(*(members[p] for p in projs)) - {o}
        cs = {c for p in projs for (x, c) in countries.get(p, ()) if x != o}
        out[o] = (len(partners), len(projs), len(cs))
    return out


def test_partner_counts_match_brute_force(spark):
    import random
    rng = random.Random(11)
    rows = [(rng.randint(1, 12), rng.choice([None] + list(range(1, 30))), rng.choice([None, "NZ", "DE", "FR", "nz"]))
            for _ in range(150)]
    rows += [(99, o, "UK") for o in range(1, 20)] + [(98, 5, "UK"), (98, 6, "US"), (97, 31, None)]
    df = spark.createDataFrame([(p, o, c, "FP7", i, "1") for i, (p, o, c) in enumerate(rows)],
                               "projectID long, organisationID long, country string, frameworkProgramme string, "
                               "src_row long, ecContribution string")
    got = {r["organisationID"]: (r["n_partners"], r["n_projects"], r["n_countries"])
           for r in N.partner_counts(df).collect()}
    assert got == _partners_brute(rows)


def test_partner_counts_on_landed_rows(spark):
    orgs = combine_programmes(Landing(spark, data_dir("odd")).participations)
    rows = [(r[0], r[1], r[2]) for r in orgs.select("projectID", "organisationID", "country").collect()]
    got = {r["organisationID"]: (r["n_partners"], r["n_projects"], r["n_countries"])
           for r in N.partner_counts(orgs).collect()}
    assert got == _partners_brute(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_selected_countries_agree_with_all_countries(spark, folder):
    from compare import spark_rows
    from grantflow.plans import reports
    selected = reports.country_summary_at(spark, data_dir(folder))
    everyone = reports.all_countries_summary_at(spark, data_dir(folder))
    codes = [r["country"] for r in selected.select("country").collect()]
    assert codes
    cols = selected.columns
    assert sorted(spark_rows(selected, cols)) == sorted(spark_rows(everyone.where(F.col("country").isin(codes)), cols))


def test_levels_are_counted_without_copies_of_every_id(spark):
    """Only the totals are repeated for each level; repeating IDs would fill the tasks' memory."""
    orgs = spark.createDataFrame([("FP7", "DE", 1, 7, 5), ("FP7", None, 1, 7, None), ("H2020", "DE", 2, None, -1), ("H2020", "DE", 2, 7, 3)],
                                 "frameworkProgramme string, country string, projectID long, organisationID long, ecContribution int")
    projects = spark.createDataFrame([(1, "2015-03-01", 1, 1)], "projectID long, startDate string, prog_rank int, src_row long")
    levels = I.funding_by_level(orgs.withColumn("ecContribution", F.col("ecContribution").cast("decimal(20,2)")), projects.withColumn("startDate", F.to_date("startDate")))
    assert levels._jdf.queryExecution().optimizedPlan().toString().count("Expand [") == 1
    got = {tuple(r)[:6]: tuple(r)[6:10] for r in levels.select(
        "by_programme", "by_country", "by_year", "frameworkProgramme", "country", "start_year", "n_rows", "n_projects", "n_orgs", "funded_rows").collect()}
    assert got[False, False, False, None, None, None] == (4, 2, 1, 2)
    assert got[False, True, False, None, None, None] == (1, 1, 1, 0)
    assert got[False, False, True, None, None, None] == (2, 1, 1, 1)
    assert got[True, True, True, "FP7", "DE", 2015] == (1, 1, 1, 1)
