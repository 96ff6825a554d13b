"""Analyses of participation and calls beyond the country reports.

Collaboration measures never enumerate all member pairs of a project: country
pairs are formed after reducing each project to its distinct countries (a set
bounded by the country dimension), partner countries of a selection join
against the selection only, and organisation components use label
propagation over the organisation-project graph.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.operators.graph import connected_components
from grantflow.operators.ordering import keep_first, top_per_group
from grantflow.plans.feeds import ordered_calls_at
from grantflow.plans.reports import report_rows
from grantflow.plans.selectors import selected_codes
from grantflow.sources.extracts import combine_programmes, curated_projects, money_sum, money_total
from grantflow.sources.tables import Landing


def selected_country_partners(orgs: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Countries the selected countries' organisations share projects with.

    Each partner row is joined to the selected countries present on its
    project, so the fan-out is bounded by the size of the selection.
    """
    selected = (orgs.where(F.col("country").isin(list(dict.fromkeys(codes))))
                .select("projectID", F.col("country").alias("selected")).distinct())
    partners = orgs.where(F.col("country").isNotNull()).select(
        F.col("projectID").alias("_pid"), F.col("country").alias("partner"), "organisationID")
    pairs = selected.join(partners, selected["projectID"] == partners["_pid"]).where(
        F.col("partner") != F.col("selected"))
    return pairs.groupBy("selected", "partner").agg(
        F.count_distinct("projectID").alias("n_projects"), F.count_distinct("organisationID").alias("n_partner_orgs"))


def coordinator_countries(orgs: DataFrame) -> DataFrame:
    """Projects coordinated from each country per programme, with their funding."""
    coord = orgs.where((F.col("role") == "coordinator") & F.col("country").isNotNull())
    return coord.groupBy("frameworkProgramme", "country").agg(
        F.count_distinct("projectID").alias("n_coordinated"), money_sum("ecContribution").alias("coordinator_funding"))


def sme_participation(orgs: DataFrame) -> DataFrame:
    """Small-business rows and funding per programme and country."""
    rows = orgs.where(F.col("country").isNotNull())
    return rows.groupBy("frameworkProgramme", "country").agg(
        F.count_if(F.col("SME")).alias("sme_rows"), F.count_if(~F.col("SME")).alias("other_rows"),
        F.count_if(F.col("SME").isNull()).alias("unknown_rows"),
        money_sum(F.when(F.col("SME"), F.col("ecContribution"))).alias("sme_funding"),
        money_sum("ecContribution").alias("total_funding"))


def org_programme_continuity(orgs: DataFrame) -> DataFrame:
    """Organisations by first-row country and the set of programmes they took part in."""
    ided = orgs.where(F.col("organisationID").isNotNull())
    per_org = ided.groupBy("organisationID").agg(
        F.min_by("country", "_seq").alias("country"),
        F.array_join(F.array_sort(F.collect_set("frameworkProgramme")), "+").alias("programmes"),
        money_total("ecContribution").alias("_funding"))
    return per_org.groupBy("country", "programmes").agg(
        F.count(F.lit(1)).alias("n_orgs"), money_total("_funding").alias("funding"))


def top_funded_orgs(orgs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` organisations with most EU funding in each programme."""
    ided = orgs.where(F.col("organisationID").isNotNull())
    per_org = ided.groupBy("frameworkProgramme", "organisationID").agg(
        money_sum("ecContribution").alias("funding"), F.count_distinct("projectID").alias("n_projects"),
        F.min_by("name", "_seq").alias("name"))
    top = top_per_group(per_org, ["frameworkProgramme"], [F.desc("funding"), F.asc("organisationID")], k)
    return top.select("frameworkProgramme", F.col("rank").cast("int").alias("rank"), "organisationID", "name",
                      "funding", "n_projects")


def country_collaboration_pairs(orgs: DataFrame) -> DataFrame:
    """Per programme and country pair, shared projects and each side's funding on them."""
    per = (orgs.where(F.col("country").isNotNull())
           .groupBy("frameworkProgramme", "projectID", "country")
           .agg(F.sum("ecContribution").alias("_f")))
    a = per.select("frameworkProgramme", "projectID", F.col("country").alias("c1"), F.col("_f").alias("f1"))
    b = per.select(F.col("frameworkProgramme").alias("_bf"), F.col("projectID").alias("_bp"),
                   F.col("country").alias("c2"), F.col("_f").alias("f2"))
    pairs = a.join(b, (a["frameworkProgramme"] == b["_bf"]) & (a["projectID"] == b["_bp"])
                   & (a["c1"] < b["c2"]))
    return pairs.groupBy("frameworkProgramme", "c1", "c2").agg(
        F.count(F.lit(1)).alias("n_projects"), money_total("f1").alias("funding_c1"),
        money_total("f2").alias("funding_c2"))


def org_collaboration_components(orgs: DataFrame) -> DataFrame:
    """Connected groups of organisations linked through shared projects."""
    return connected_components(orgs.select("organisationID", "projectID"), "organisationID", "projectID")


def first_project_rows(projects: DataFrame) -> DataFrame:
    """The first project row per projectID in source order."""
    return keep_first(projects, ["projectID"], ["prog_rank", "src_row"])


def programme_year_funding(orgs: DataFrame, projects: DataFrame) -> DataFrame:
    """Funding and participation by programme and the project's start year."""
    starts = first_project_rows(projects).select(F.col("projectID").alias("_sp"),
                                                 F.year("startDate").alias("start_year"))
    rows = orgs.join(starts, orgs["projectID"] == starts["_sp"], "left")
    return rows.groupBy("frameworkProgramme", "start_year").agg(
        F.count_distinct("projectID").alias("n_projects"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("organisationID").alias("n_orgs"), money_total("ecContribution").alias("funding"),
        F.count_if(F.col("ecContribution") > 0).alias("funded_rows"))


def funding_by_level(orgs: DataFrame, projects: DataFrame) -> DataFrame:
    """Projects, organisations and funding by programme, country and start year, at every level of detail.

    ``by_programme``, ``by_country`` and ``by_year`` tell which columns a row is
    for; a NULL in one of those is a value of its own. Rows and money are added
    up once at the finest level. Each project and organisation is brought
    together first and then counts once in every level's rows it belongs to, so
    tasks keep totals only, no sets of IDs.
    """
    levels = ["frameworkProgramme", "country", "start_year"]
    flags = ["by_programme", "by_country", "by_year"]
    starts = first_project_rows(projects).select(F.col("projectID").alias("_sp"), F.year("startDate").alias("start_year"))
    rows = orgs.join(starts, orgs["projectID"] == starts["_sp"], "left")
    finest = rows.groupBy(*levels).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("ecContribution") > 0).alias("f"),
                                       F.sum("ecContribution").alias("s"))

    totals = finest.cube(*levels).agg(*[(F.grouping(c) == 0).alias(flag) for c, flag in zip(levels, flags)],
                                      F.sum("n").alias("n_rows"), F.sum("f").alias("funded_rows"), F.sum("s").alias("funding"))

    def counted_once(key: str, name: str) -> DataFrame:
        """How many different values of ``key`` each row of each level has."""
        def at_level(chosen: tuple[bool, ...]) -> Callable[[Column], Column]:
            return lambda row: F.struct(*[F.lit(c).alias(flag) for c, flag in zip(chosen, flags)],
                                        *[F.when(F.lit(c), row[level]).alias(level) for c, level in zip(chosen, levels)])

        found = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*levels)).alias("found"))
        every = F.flatten(F.array(*[F.array_distinct(F.transform("found", at_level(chosen)))
                                    for chosen in product([True, False], repeat=len(levels))]))
        return found.select(F.explode(every).alias("at")).groupBy("at").agg(F.count(F.lit(1)).alias(name)).select("at.*", name)

    parts = [totals, counted_once("projectID", "n_projects"), counted_once("organisationID", "n_orgs")]
    counts = ["n_rows", "n_projects", "n_orgs", "funded_rows"]
    return (parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
            .groupBy(*flags, *levels).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
                                          money_sum("funding").alias("funding"))
            # A cube over no rows still has a grand total, of nothing.
            .where(F.col("n_rows") > 0))


def selected_country_trend(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Per selected country, programme and project start year: projects, rows and funding.

    ``rows`` are participation report rows; the start year is that of the
    first project row (source order) with the row's project ID, NULL when
    there is none. Funding sums include negative amounts, 0 when none.
    """
    starts = first_project_rows(projects).select(F.col("projectID").alias("_sp"),
                                                 F.year("startDate").alias("start_year"))
    dated = rows.join(starts, rows["projectID"].eqNullSafe(starts["_sp"]), "left")
    return dated.groupBy("country", "frameworkProgramme", "start_year").agg(
        F.count_distinct("projectID").alias("n_projects"), F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ecContribution") > 0).alias("funded_rows"), money_sum("ecContribution").alias("funding"))


def calls_with_funded_projects(calls_ordered: DataFrame, projects: DataFrame) -> DataFrame:
    """Calls of the feed with the funded projects whose sub-call names the call."""
    calls = keep_first(calls_ordered.where(F.col("callId").isNotNull()), ["callId"], ["page_id", "pos"]).select(
        "callId", "clusterCode", "callYear")
    matches = projects.where(F.col("subCall").isNotNull()).select("subCall", "projectID").distinct()
    firsts = first_project_rows(projects).select(F.col("projectID").alias("_fp"), "ecMaxContribution")
    per_call = (matches.join(firsts, matches["projectID"] == firsts["_fp"])
                .groupBy("subCall").agg(F.count_distinct("projectID").alias("n_projects"),
                                        money_sum("ecMaxContribution").alias("ec_max")))
    out = calls.join(per_call, calls["callId"] == per_call["subCall"], "left")
    return out.select("callId", "clusterCode", "callYear",
                      F.coalesce("n_projects", F.lit(0)).cast("bigint").alias("n_projects"),
                      F.coalesce("ec_max", F.lit(0).cast("decimal(30,2)")).alias("ec_max"))


def approx_distinct_orgs(orgs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct organisations per country and programme."""
    rows = orgs.where(F.col("country").isNotNull() & F.col("organisationID").isNotNull())
    return rows.groupBy("country", "frameworkProgramme").agg(
        F.approx_count_distinct("organisationID", rsd).cast("double").alias("approx_orgs"),
        F.count(F.lit(1)).alias("n_rows"))


def funding_quantiles_approx(orgs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and upper quantiles of positive funding per programme."""
    pos = orgs.where(F.col("ecContribution") > 0).withColumn("_v", F.col("ecContribution").cast("double"))
    agg = pos.groupBy("frameworkProgramme").agg(
        F.count(F.lit(1)).alias("n_positive"),
        F.percentile_approx("_v", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("frameworkProgramme", "n_positive", F.get("_q", 0).alias("p50"),
                      F.get("_q", 1).alias("p90"), F.get("_q", 2).alias("p99"))


def _orgs(spark, data_dir):
    return combine_programmes(Landing(spark, data_dir).participations)


def selected_country_partners_at(spark, data_dir, selectors=("NZ", "GB", "pacific")):
    """Partner countries of the selected countries."""
    codes = selected_codes(spark, selectors, Landing(spark, data_dir).country_codes)
    return selected_country_partners(_orgs(spark, data_dir), codes)


def selected_country_trend_at(spark, data_dir, selectors=("NZ", "GB", "pacific")):
    """Selected countries' projects and funding by programme and start year."""
    rows, _ = report_rows(spark, data_dir, selectors)
    return selected_country_trend(rows, curated_projects(Landing(spark, data_dir).projects))


def coordinator_countries_at(spark, data_dir):
    """Coordinated projects per country and programme."""
    return coordinator_countries(_orgs(spark, data_dir))


def sme_participation_at(spark, data_dir):
    """SME share per country and programme."""
    return sme_participation(_orgs(spark, data_dir))


def org_programme_continuity_at(spark, data_dir):
    """Organisations across successive programmes."""
    return org_programme_continuity(_orgs(spark, data_dir))


def top_funded_orgs_at(spark, data_dir):
    """Top twenty funded organisations per programme."""
    return top_funded_orgs(_orgs(spark, data_dir))


def country_collaboration_pairs_at(spark, data_dir):
    """Country pairs sharing projects per programme."""
    return country_collaboration_pairs(_orgs(spark, data_dir))


def org_collaboration_components_at(spark, data_dir):
    """Connected groups of collaborating organisations."""
    return org_collaboration_components(_orgs(spark, data_dir))


def programme_year_funding_at(spark, data_dir):
    """Funding by programme and start year."""
    t = Landing(spark, data_dir)
    return programme_year_funding(combine_programmes(t.participations), curated_projects(t.projects))


def funding_by_level_at(spark, data_dir):
    """Projects, organisations and funding at every level of programme, country and start year."""
    t = Landing(spark, data_dir)
    return funding_by_level(combine_programmes(t.participations), curated_projects(t.projects))


def calls_with_funded_projects_at(spark, data_dir):
    """Calls linked to the projects funded under them."""
    return calls_with_funded_projects(ordered_calls_at(spark, data_dir),
                                      curated_projects(Landing(spark, data_dir).projects))


def approx_distinct_orgs_at(spark, data_dir):
    """Approximate distinct organisations per country and programme."""
    return approx_distinct_orgs(_orgs(spark, data_dir))


def funding_quantiles_approx_at(spark, data_dir):
    """Approximate funding quantiles per programme."""
    return funding_quantiles_approx(_orgs(spark, data_dir))
