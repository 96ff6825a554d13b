"""Freshness checks, archive decoding and stored tables over a data folder.

* ``feed_published_at`` / ``latest_loads`` / ``stale_datasets`` decide which
  programme extracts must be reloaded by comparing the announced publication
  time with the load ledger.
* ``unpack_archives`` and the workbook readers decode landed zip archives.
* The writers store snapshots, curated tables and report bundles below the
  shared working folder and return what was stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow import dimensions as D
from grantflow.plans import participation as P
from grantflow.plans.calls import SNAPSHOT_COLUMNS, calls_table
from grantflow.plans.reports import report_rows
from grantflow.functions.dates import utc_date
from grantflow.functions.lookup import project_link
from grantflow.session import checkpoint_root, work_dir
from grantflow.sources import archives as A
from grantflow.sources.bundles import read_bundle, write_bundle
from grantflow.sources.curated import curated_tables, curated_totals
from grantflow.sources.extracts import combine_programmes, curated_projects
from grantflow.sources.feed import read_call_feed
from grantflow.sources.ledger import latest_loads
from grantflow.sources.rss import current_feed, feed_published_at, with_feed_publication
from grantflow.sources.snapshots import read_snapshots, seed_snapshots, write_snapshot
from grantflow.sources.tables import Landing


def registry(spark: SparkSession) -> DataFrame:
    """The programme dataset registry: dataset and rank."""
    return spark.createDataFrame([(name, rank) for name, rank, _, _ in D.PROGRAMMES], "dataset string, rank int")


def stale_datasets(spark: SparkSession, feeds: DataFrame, ledger: DataFrame, force: bool = False) -> DataFrame:
    """Registry datasets with current and stored publication times and ``stale``.

    Stale means never loaded, announced strictly later than stored, or forced.
    A NULL time on either side never makes a dataset stale by comparison.
    """
    current = with_feed_publication(current_feed(feeds)).select(
        F.col("dataset").alias("_cd"), F.col("published_at").alias("current_published_at"))
    stored = latest_loads(ledger).select(F.col("dataset").alias("_sd"), "stored_at", "loaded_at")
    reg = registry(spark)
    out = (reg.join(current, reg["dataset"] == current["_cd"], "left")
           .join(stored, reg["dataset"] == stored["_sd"], "left"))
    newer = F.coalesce(F.col("current_published_at") > F.col("stored_at"), F.lit(False))
    stale = F.col("loaded_at").isNull() | newer | F.lit(bool(force))
    return out.select("dataset", "rank", "current_published_at", "stored_at", stale.alias("stale"))


def feed_published_at_at(spark, data_dir):
    """Announced publication time of each fetched RSS document."""
    return feed_published_at(Landing(spark, data_dir).dataset_feeds)


def latest_loads_at(spark, data_dir):
    """Stored publication time per dataset from the load ledger."""
    return latest_loads(Landing(spark, data_dir).load_ledger).select("dataset", "stored_at", "loaded_at", "n_loads")


def stale_datasets_at(spark, data_dir, force: bool = False):
    """Datasets that must be reloaded."""
    t = Landing(spark, data_dir)
    return stale_datasets(spark, t.dataset_feeds, t.load_ledger, force)


def unpack_archives_at(spark, data_dir):
    """Members of the landed zip archives; unreadable archives as error rows."""
    return A.unpack_archives(Landing(spark, data_dir).extract_archives)


def read_org_workbooks_at(spark, data_dir):
    """Organisation workbook rows of the landed archives, as text."""
    return A.read_org_workbooks(unpack_archives_at(spark, data_dir))


def read_project_workbooks_at(spark, data_dir):
    """Project workbook rows of the landed archives, as text."""
    return A.read_project_workbooks(unpack_archives_at(spark, data_dir))


def load_archive_orgs_at(spark, data_dir):
    """Typed organisation rows of the landed archives."""
    return A.load_archive_orgs(read_org_workbooks_at(spark, data_dir))


def write_snapshot_at(spark, data_dir, run_date: str = "2027-01-04"):
    """Store today's calls table next to the earlier snapshots; return today's stored rows."""
    t = Landing(spark, data_dir)
    store = work_dir(spark, "snapshots")
    seed_snapshots(t.topic_snapshots.where(F.col("snapshot_date") != F.lit(run_date).cast("date")), store)
    write_snapshot(calls_table(read_call_feed(t.call_feed_pages)), store, run_date)
    stored = read_snapshots(spark, store)
    return stored.where(F.col("snapshot_date") == F.lit(run_date).cast("date")).select(*SNAPSHOT_COLUMNS)


def save_curated_tables_at(spark, data_dir, rebuild: bool = False):
    """Store the curated tables per programme; return per-programme totals of what is stored."""
    t = Landing(spark, data_dir)
    store = work_dir(spark, "curated")
    orgs, projects = curated_tables(spark, combine_programmes(t.participations), curated_projects(t.projects),
                                    store, rebuild=rebuild)
    return curated_totals(orgs, projects)


def horizon_data_date(ledger: DataFrame) -> dt.date | None:
    """UTC date of the stored HORIZON publication time (one value), NULL if never loaded."""
    row = (latest_loads(ledger).where(F.col("dataset") == "HORIZON")
           .select(utc_date("stored_at").alias("d")).collect())
    return row[0]["d"] if row else None


REPORT_NAMES = ["participation_report", "org_summary", "project_summary", "country_summary"]


def build_reports(rows: DataFrame, orgs: DataFrame, links: bool = False) -> dict[str, DataFrame]:
    """The four country reports, each sorted into first-occurrence order for writing.

    With ``links``, project and organisation IDs of the participation report and
    project IDs of the project summary become spreadsheet hyperlinks, as the
    last step; the organisation summary keeps its numeric PIC.
    """
    report = rows.orderBy("_ord").select(*P.REPORT_COLUMNS)
    projects = P.in_first_seen_order(P.project_summary(rows, orgs, with_order=True))
    if links:
        report = P.with_report_links(report)
        projects = projects.withColumn("projectID", project_link("projectID"))
    return {"participation_report": report,
            "org_summary": P.in_first_seen_order(P.org_summary(rows, with_order=True)),
            "project_summary": projects,
            "country_summary": P.in_first_seen_order(P.country_summary(rows, with_order=True))}


def write_report_bundle_at(spark, data_dir, selectors: Sequence[str] = ("NZ", "GB", "pacific"),
                           run_date: str = "2027-01-04"):
    """Save the four reports under one bundle key; return one row per report with its row count."""
    t = Landing(spark, data_dir)
    rows, orgs = report_rows(spark, data_dir, selectors)
    checkpoint_root(spark)
    rows = rows.checkpoint()
    data_date = horizon_data_date(t.load_ledger)
    base = write_bundle(build_reports(rows, orgs), work_dir(spark, "bundles"), list(selectors), data_date, run_date)
    stored = read_bundle(spark, base, REPORT_NAMES)
    counts = None
    for name in REPORT_NAMES:
        one = stored[name].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("report"), "n_rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts.select("report", F.lit("_".join(selectors)).alias("selectors"),
                         F.lit(data_date).cast("date").alias("data_date"),
                         F.lit(run_date).cast("date").alias("run_date"), "n_rows")
