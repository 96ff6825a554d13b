"""Who works with whom: partner counts and possible new partners.

Two organisations are partners when both have a row of the same project.
Partners are counted exactly and without listing all pairs of a large project
(``operators.reach``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.operators.reach import LISTED_PAIRS, reached_partners, tasks_for
from grantflow.sources.extracts import combine_programmes
from grantflow.sources.tables import Landing


def partner_counts(orgs: DataFrame, within: Sequence[str] = (), listed: int = LISTED_PAIRS) -> DataFrame:
    """Per organisation: distinct partners, projects and partner countries.

    With columns in ``within`` (such as the programme), everything is counted
    separately for each combination of their values: partners then share a
    project there. Rows without an organisation ID are left out.
    """
    keys = [*within, "organisationID"]
    project = F.struct(*within, "projectID")
    ided = orgs.where(F.col("organisationID").isNotNull()).select(*keys, "projectID", "country")
    rows = ided.select(F.struct(*keys).alias("member"), project.alias("group"), "country")
    members = rows.select("member", "group").distinct()
    known = members.where(F.col("group.projectID").isNotNull())
    reached = reached_partners(known, known.select(F.col("member").alias("partner"), "group"), listed)

    # A project has few countries; the only organisation of one does not count for itself.
    located = rows.where(F.col("country").isNotNull()).distinct().groupBy("group", "country").agg(
        F.count(F.lit(1)).alias("n"), F.min("member").alias("only"))
    countries = (members.join(located, "group").where((F.col("n") > 1) | (F.col("only") != F.col("member")))
                 .select("member", "country").repartition(tasks_for(members), "member").distinct().groupBy("member").agg(F.count(F.lit(1)).alias("n_countries")))
    projects = members.groupBy("member").agg(F.count("group.projectID").alias("n_projects"))
    counted = projects.join(reached, "member", "left").join(countries, "member", "left")
    return counted.select(*[F.col(f"member.{k}").alias(k) for k in keys],
                          F.coalesce(F.col("n_partners") - 1, F.lit(0)).cast("long").alias("n_partners"), "n_projects",
                          F.coalesce("n_countries", F.lit(0)).cast("long").alias("n_countries"))


def potential_partners(orgs: DataFrame, country: str, listed: int = LISTED_PAIRS) -> DataFrame:
    """Organisations that never worked with a country's, but with partners of theirs.

    Home organisations have a row of exactly that country; bridges are their
    partners elsewhere. Returned are the bridges' other partners, with the
    number of distinct bridges among their partners (``n_bridges``), of projects
    shared with one (``n_projects``), and name and country of their first row.
    """
    rows = orgs.where(F.col("organisationID").isNotNull())
    per_org = rows.groupBy(F.col("organisationID").alias("o")).agg(
        F.coalesce(F.max(F.col("country") == country), F.lit(False)).alias("home"),
        F.min_by(F.struct("name", "country"), "_seq").alias("first"))
    members = rows.select(F.col("organisationID").alias("o"), F.col("projectID").alias("group")).where(
        F.col("group").isNotNull()).distinct().join(per_org.select("o", "home"), "o")

    def projects_of(some: DataFrame) -> DataFrame:
        return some.select("group").distinct()

    elsewhere = members.where(~F.col("home")).select("o", "group")
    bridges = elsewhere.join(projects_of(members.where("home")), "group", "left_semi").select("o").distinct()
    of_bridges = elsewhere.join(bridges, "o", "left_semi")
    others = elsewhere.join(bridges, "o", "left_anti").join(projects_of(of_bridges), "group", "left_semi")
    reached = reached_partners(others.withColumnRenamed("o", "member"), of_bridges.withColumnRenamed("o", "partner"), listed)
    projects = others.groupBy(F.col("o").alias("member")).agg(F.count(F.lit(1)).alias("n_projects"))
    return (reached.join(projects, "member").join(per_org.select(F.col("o").alias("member"), "first"), "member")
            .select(F.col("member").alias("organisationID"), "first.name", "first.country",
                    F.col("n_partners").alias("n_bridges"), "n_projects"))


def _orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine_programmes(Landing(spark, data_dir).participations)


def org_partner_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct partners, projects and partner countries per organisation."""
    return partner_counts(_orgs(spark, data_dir))


def org_partner_counts_by_programme_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct partners, projects and partner countries per organisation and programme."""
    return partner_counts(_orgs(spark, data_dir), ["frameworkProgramme"]).select(
        "frameworkProgramme", "organisationID", "n_partners", "n_projects", "n_countries")


def potential_partners_at(spark: SparkSession, data_dir: str, country: str = "NZ") -> DataFrame:
    """Organisations that share partners with New Zealand's but never worked with them."""
    return potential_partners(_orgs(spark, data_dir), country)
