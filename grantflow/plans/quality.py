"""Data-quality checks on the programme extracts.

Each check is a grouped aggregation over the curated tables that surfaces
input the reports treat specially: orphans, repeated IDs and rows, unreadable
money, name drift and acronym collisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.functions.money import money_fails
from grantflow.operators.ordering import ordered_distinct, sorted_distinct
from grantflow.sources.extracts import combine_programmes, curated_projects, money_sum, money_total
from grantflow.sources.tables import Landing


def orphan_participations(orgs: DataFrame, projects: DataFrame) -> DataFrame:
    """Project IDs of organisation rows that have no project row in any programme."""
    known = projects.select(F.col("projectID").alias("_known"))
    orphans = orgs.join(known, orgs["projectID"] == known["_known"], "left_anti")
    return orphans.groupBy("projectID").agg(
        F.count(F.lit(1)).alias("n_rows"), sorted_distinct("frameworkProgramme").alias("programmes"),
        money_sum("ecContribution").alias("funding"))


def repeated_project_ids(projects: DataFrame) -> DataFrame:
    """Project IDs on two or more project rows, which multiply joined rows and money."""
    agg = projects.groupBy(F.col("id").alias("projectID")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("title").alias("n_titles"),
        F.min("src_row").alias("first_src_row"), F.max("src_row").alias("last_src_row"),
        sorted_distinct("programme").alias("programmes"))
    return agg.where(F.col("n_rows") >= 2)


def _failures(df: DataFrame, source: str, columns: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("raw"),
                               money_fails(c).alias("bad")) for c in columns])
    exploded = df.select(F.col("src_row").cast("bigint").alias("src_row"),
                         F.explode(F.filter(cells, lambda x: x["bad"])).alias("cell"))
    return exploded.select(F.lit(source).alias("source"), "src_row", F.col("cell.column").alias("column"),
                           F.col("cell.raw").alias("raw"))


def money_parse_failures(participations: DataFrame, projects: DataFrame) -> DataFrame:
    """Money cells that are present and non-blank but cannot be read as amounts."""
    orgs = _failures(participations, "participations", ["ecContribution", "netEcContribution", "totalCost"])
    proj = _failures(projects, "projects", ["totalCost", "ecMaxContribution"])
    return orgs.unionByName(proj).distinct()


def org_name_variants(orgs: DataFrame) -> DataFrame:
    """Organisations recorded under two or more exact names, with the name reports pick."""
    ided = orgs.where(F.col("organisationID").isNotNull())
    per = ided.groupBy("organisationID").agg(
        F.min_by("name", "_seq").alias("chosen"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("name").alias("_n_names"))
    multi = per.where(F.col("_n_names") >= 2)
    names = ordered_distinct(ided.where(F.col("name").isNotNull()).join(
        multi.select("organisationID"), "organisationID", "left_semi"), ["organisationID"], "name", "_seq", "names")
    return multi.join(names, "organisationID").select("organisationID", "names", "chosen", "n_rows")


def org_country_changes(orgs: DataFrame) -> DataFrame:
    """Organisations recorded under two or more countries, with the country the reports use.

    The reports take an organisation's country from its first row in source
    order, so an organisation that moved appears under its earliest country.
    ``countries`` lists the distinct non-NULL values in first-seen order.
    """
    ided = orgs.where(F.col("organisationID").isNotNull())
    per = ided.groupBy("organisationID").agg(
        F.min_by("country", "_seq").alias("reported"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("country").alias("_n"))
    multi = per.where(F.col("_n") >= 2)
    seen = ordered_distinct(ided.where(F.col("country").isNotNull()).join(
        multi.select("organisationID"), "organisationID", "left_semi"), ["organisationID"], "country", "_seq",
        "countries")
    return multi.join(seen, "organisationID").select("organisationID", "countries", "reported", "n_rows")


def repeated_participation_rows(participations: DataFrame) -> DataFrame:
    """Organisation rows delivered more than once (equal in every column)."""
    groups = participations.groupBy(*participations.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    return groups.where(F.col("n_copies") >= 2).select(
        F.col("src_row").cast("bigint").alias("src_row"), "projectID", "organisationID", "n_copies")


def acronym_collisions(projects: DataFrame) -> DataFrame:
    """Acronyms (exact text) shared by two or more distinct project IDs."""
    agg = projects.where(F.col("acronym").isNotNull()).groupBy("acronym").agg(
        F.count_distinct("projectID").alias("n_projects"), sorted_distinct("projectID").alias("project_ids"),
        sorted_distinct("frameworkProgramme").alias("programmes"))
    return agg.where(F.col("n_projects") >= 2)


def programme_overview(orgs: DataFrame, projects: DataFrame) -> DataFrame:
    """One health line per programme of the curated extracts."""
    agg = orgs.groupBy("frameworkProgramme").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("projectID").alias("n_projects"),
        F.count_distinct("organisationID").alias("n_orgs"),
        F.count_if(F.col("organisationID").isNull()).alias("n_unidentified"),
        F.count_if(F.col("country").isNull()).alias("n_no_country"),
        money_total("ecContribution").alias("funding"),
        F.count_if(F.col("ecContribution") > 0).alias("funded_rows"))
    per_prog = projects.groupBy(F.col("frameworkProgramme").alias("_pf")).agg(
        F.count(F.lit(1)).alias("n_project_rows"))
    out = agg.join(per_prog, agg["frameworkProgramme"].eqNullSafe(per_prog["_pf"]), "left")
    return out.select("frameworkProgramme", "n_rows", "n_projects", "n_orgs", "n_unidentified", "n_no_country",
                      "funding", "funded_rows",
                      F.coalesce("n_project_rows", F.lit(0)).cast("bigint").alias("n_project_rows"))


def orphan_participations_at(spark, data_dir):
    """Organisation rows without a project row, per project ID."""
    t = Landing(spark, data_dir)
    return orphan_participations(combine_programmes(t.participations), curated_projects(t.projects))


def repeated_project_ids_at(spark, data_dir):
    """Project IDs occurring on several project rows."""
    return repeated_project_ids(Landing(spark, data_dir).projects)


def money_parse_failures_at(spark, data_dir):
    """Money cells that cannot be read as amounts."""
    t = Landing(spark, data_dir)
    return money_parse_failures(t.participations, t.projects)


def org_name_variants_at(spark, data_dir):
    """Organisations with several recorded names."""
    return org_name_variants(combine_programmes(Landing(spark, data_dir).participations))


def org_country_changes_at(spark, data_dir):
    """Organisations recorded under several countries."""
    return org_country_changes(combine_programmes(Landing(spark, data_dir).participations))


def repeated_participation_rows_at(spark, data_dir):
    """Organisation rows delivered more than once."""
    return repeated_participation_rows(Landing(spark, data_dir).participations)


def acronym_collisions_at(spark, data_dir):
    """Acronyms shared by different projects."""
    return acronym_collisions(curated_projects(Landing(spark, data_dir).projects))


def programme_overview_at(spark, data_dir):
    """Health line per programme."""
    t = Landing(spark, data_dir)
    return programme_overview(combine_programmes(t.participations), curated_projects(t.projects))
