"""Country reports over a data folder.

Each function takes a session and the folder holding the landed tables
(``participations``, ``projects``, ``country_codes``) and returns the report
as a lazy DataFrame. The default selection is New Zealand, the United Kingdom
and the Pacific countries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.plans import participation as P
from grantflow.plans.selectors import resolve_country_selectors, selected_codes
from grantflow.sources.extracts import ORG_COLUMNS, PROJECT_COLUMNS, combine_programmes, curated_projects
from grantflow.sources.tables import Landing

DEFAULT_SELECTION = ("NZ", "GB", "pacific")


def _inputs(spark: SparkSession, data_dir: str):
    t = Landing(spark, data_dir)
    return combine_programmes(t.participations), curated_projects(t.projects), t.country_codes


def report_rows(spark: SparkSession, data_dir: str, selectors: Sequence[str] | None = DEFAULT_SELECTION):
    """(report rows with source order, curated organisation rows) for a selection."""
    orgs, projects, countries = _inputs(spark, data_dir)
    codes = selected_codes(spark, selectors, countries)
    return P.participation_rows(orgs, projects, countries, codes), orgs


def participation_report_at(spark: SparkSession, data_dir: str,
                            selectors: Sequence[str] | None = DEFAULT_SELECTION) -> DataFrame:
    """Selected countries' participation rows with project details."""
    rows, _ = report_rows(spark, data_dir, selectors)
    return rows.select(*P.REPORT_COLUMNS)


def org_summary_at(spark: SparkSession, data_dir: str,
                   selectors: Sequence[str] | None = DEFAULT_SELECTION) -> DataFrame:
    """Per-organisation summary of the selected countries' participations."""
    rows, _ = report_rows(spark, data_dir, selectors)
    return P.org_summary(rows)


def project_summary_at(spark: SparkSession, data_dir: str,
                       selectors: Sequence[str] | None = DEFAULT_SELECTION) -> DataFrame:
    """Per-acronym project summary of the selected countries' participations."""
    rows, orgs = report_rows(spark, data_dir, selectors)
    return P.project_summary(rows, orgs)


def project_summary_by_id_at(spark: SparkSession, data_dir: str,
                             selectors: Sequence[str] | None = DEFAULT_SELECTION) -> DataFrame:
    """Project summary keyed by project ID, so shared acronyms stay apart."""
    rows, orgs = report_rows(spark, data_dir, selectors)
    return P.project_summary(rows, orgs, key="projectID")


def country_summary_at(spark: SparkSession, data_dir: str,
                       selectors: Sequence[str] | None = DEFAULT_SELECTION) -> DataFrame:
    """Per-country summary of the selected countries' participations."""
    rows, _ = report_rows(spark, data_dir, selectors)
    return P.country_summary(rows)


def all_orgs_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation summary over every participation row, no selection."""
    orgs, projects, countries = _inputs(spark, data_dir)
    return P.org_summary(P.participation_rows(orgs, projects, countries, None))


def all_countries_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country summary over every row with a country, no selection."""
    orgs, projects, countries = _inputs(spark, data_dir)
    rows = P.participation_rows(orgs.where(F.col("country").isNotNull()), projects, countries, None)
    return P.country_summary(rows)


def resolve_country_selectors_at(spark: SparkSession, data_dir: str,
                                 selectors: Sequence[str] | None = ("NZ", "gb", "pacific", "nordics",
                                                                    "EL", "ZZ", "NA")) -> DataFrame:
    """Resolution of user selectors against the country dimension, with validity."""
    return resolve_country_selectors(spark, selectors, Landing(spark, data_dir).country_codes)


def country_names_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name and row count of each country value of the extracts."""
    t = Landing(spark, data_dir)
    return P.country_names(t.participations, t.country_codes)


def attach_projects_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every organisation row with its project's details, missing projects kept."""
    orgs, projects, _ = _inputs(spark, data_dir)
    joined = P.attach_projects(orgs, projects)
    return joined.select(F.col("src_row").alias("org_src_row"), "project_src_row", "projectID",
                         "frameworkProgramme", "title", "fundingScheme", "subCall", "ecSignatureDate",
                         "startDate", "endDate")


def entity_links_at(spark: SparkSession, data_dir: str,
                    selectors: Sequence[str] | None = DEFAULT_SELECTION) -> DataFrame:
    """Organisation and project links of the selected countries' report."""
    rows, _ = report_rows(spark, data_dir, selectors)
    return P.entity_links(rows)


def combine_programmes_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """All programmes' organisation rows, stacked with clean money."""
    return combine_programmes(Landing(spark, data_dir).participations).select(*ORG_COLUMNS)


def curated_projects_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """All programmes' project rows, stacked with clean money."""
    return curated_projects(Landing(spark, data_dir).projects).select(*PROJECT_COLUMNS)
