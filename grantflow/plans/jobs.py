"""The two update jobs: calls and participation.

``calls_update`` reads landed feed pages, builds the calls table, compares it
with the latest stored snapshot, stores today's snapshot and the calendars.
``participation_update`` checks the extract feeds against the load ledger,
reloads stale programmes, refreshes the curated tables and the ledger, and
writes the four country reports.

Both jobs are safe to rerun: every write replaces exactly the partition or
bundle it owns, and state that decides what to do next (the snapshot of the
run date, the ledger rows) is written last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantflow.operators.ordering import positions
from grantflow.plans import calendars as K
from grantflow.functions.lookup import topic_link
from grantflow.plans.calls import CALLS_COLUMNS, calls_with_order, topic_quarantine
from grantflow.plans.feeds import call_calendar_at
from grantflow.plans.loads import build_reports, horizon_data_date, stale_datasets
from grantflow.plans.participation import participation_rows
from grantflow.plans.quality import money_parse_failures
from grantflow.plans.selectors import selected_codes
from grantflow.session import checkpoint_root, work_dir
from grantflow.sources import archives as A
from grantflow.sources.bundles import read_bundle, write_bundle
from grantflow.sources.curated import curated_tables
from grantflow.sources.extracts import combine_programmes, curated_projects, programme_rank, source_seq
from grantflow.sources.feed import parse_pages, topics_of
from grantflow.sources.ledger import read_ledger, record_loads
from grantflow.sources.snapshots import read_snapshots, seed_snapshots, write_snapshot
from grantflow.sources.store import path_exists, replace_partition
from grantflow.sources.tables import Landing

UPDATE_COLUMNS = ["snapshot_date", "is_new"] + CALLS_COLUMNS


def _date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def write_calendar(table: DataFrame, path: str) -> None:
    """Store a calendar table with one partition per year, dropping years it no longer has."""
    (table.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("calendarYear").parquet(path))


def read_calendar(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stored calendar table; without calls it has no years, hence the schema."""
    return spark.read.schema(schema).parquet(path)


def calls_update(spark: SparkSession, pages: DataFrame, snapshot_store: str, out_dir: str,
                 run_date: dt.date | str, new_only: bool = False, calendars: bool = True,
                 baseline_date: dt.date | str | None = None) -> DataFrame:
    """Run the calls job; return today's calls rows with ``is_new`` (empty when skipped).

    The baseline is the snapshot of ``baseline_date``, if named (without such
    a snapshot there is none), else the most recent stored one other than the run date's
    own, so a same-day rerun compares with the same baseline and returns the
    same rows; without a baseline nothing is new. New topics are counted before
    anything is written; with ``new_only`` and nothing new nothing is written.
    The snapshot also stores each topic's spreadsheet link (``topicLink``), and
    the calendars are stored per year (``read_calendar``).
    """
    run_date = _date(run_date)
    # Pages are parsed once into the shared checkpoint folder; the quarantine, the calls
    # table and the calendars all read that copy.
    checkpoint_root(spark)
    parsed = parse_pages(pages).checkpoint()
    topics = topics_of(parsed)
    quarantine = topic_quarantine(pages, topics, parsed)
    calls = calls_with_order(topics)

    has_store = path_exists(spark, snapshot_store)
    baseline = None
    if has_store:
        snaps = read_snapshots(spark, snapshot_store)
        usable = (F.col("snapshot_date") != F.lit(run_date) if baseline_date is None
                  else F.col("snapshot_date") == F.lit(_date(baseline_date)))
        baseline = (snaps.where(usable)
                    .agg(F.max("snapshot_date").alias("d")).collect()[0]["d"])
    if baseline is not None:
        base_ids = snaps.where(F.col("snapshot_date") == F.lit(baseline)).select(F.col("ccm2Id").alias("_b"))
        flagged = calls.join(base_ids.distinct(), calls["ccm2Id"].eqNullSafe(F.col("_b")), "left").withColumn(
            "is_new", F.col("_b").isNull())
    else:
        flagged = calls.withColumn("is_new", F.lit(False))
    result = flagged.select(F.lit(run_date).alias("snapshot_date"), "is_new", *CALLS_COLUMNS, "page_id", "pos")

    # Materialised once (shared checkpoint folder, not the job's outputs): the count
    # of new topics, the calendars and the snapshot all read the same rows.
    checkpoint_root(spark)
    staged = result.checkpoint()
    n_new = staged.where("is_new").count()
    if new_only and n_new == 0:
        return staged.limit(0).select(*UPDATE_COLUMNS)

    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine/run_date={run_date.isoformat()}")
    if calendars:
        ordered = staged.drop("snapshot_date", "is_new")
        cal = K.call_calendar(ordered)
        extent = K.calendar_extent(cal)
        tables = {"call_calendar": cal, "calendar_bars": K.calendar_bars(cal),
                  "calendar_month_bands": K.calendar_month_bands(extent),
                  "calendar_year_boundaries": K.calendar_year_boundaries(extent)}
        for name, df in tables.items():
            write_calendar(df, f"{out_dir}/calendars/{name}")
    write_snapshot(staged.select(*CALLS_COLUMNS, topic_link("topicId").alias("topicLink")), snapshot_store, run_date)
    return staged.select(*UPDATE_COLUMNS)


def calls_update_at(spark, data_dir, run_date: str = "2027-01-04", new_only: bool = False,
                    calendars: bool = True):
    """Calls job over a data folder, with the earlier snapshots imported into a fresh store."""
    t = Landing(spark, data_dir)
    root = work_dir(spark, "calls-update")
    store = f"{root}/snapshots"
    seed_snapshots(t.topic_snapshots, store)
    return calls_update(spark, t.call_feed_pages, store, f"{root}/out", run_date, new_only, calendars)


def participation_update(spark: SparkSession, feeds: DataFrame, ledger_path: str, archives: DataFrame,
                         participations: DataFrame, projects: DataFrame, countries: DataFrame, store: str,
                         selectors: Sequence[str] | None = ("NZ", "GB", "pacific"), force: bool = False,
                         local: bool = False, new_only: bool = False,
                         run_date: dt.date | str | None = None, links: bool = False,
                         fmt: str = "parquet") -> DataFrame:
    """Run the participation job; return one status row per registry dataset.

    Invalid selectors fail the job before any write. ``local`` skips the
    freshness check (nothing is reloaded, ``force`` ignored). Curated tables
    are written before the ledger, so a stop in between reloads the same
    datasets on the next run. ``links`` and ``fmt`` shape the written reports
    (spreadsheet links; Parquet or CSV).
    """
    run_date = _date(run_date or dt.date.today())
    codes = selected_codes(spark, selectors, countries)
    ledger = read_ledger(spark, ledger_path)
    status = stale_datasets(spark, feeds, ledger, force=force and not local)
    if local:
        status = status.withColumn("stale", F.lit(False))
    status_rows = status.collect()
    reloaded = [r["dataset"] for r in status_rows if r["stale"]]
    result = spark.createDataFrame(
        [(r["dataset"], r["current_published_at"], r["stored_at"], bool(r["stale"])) for r in status_rows],
        "dataset string, feed_published_at timestamp, stored_at timestamp, reloaded boolean")
    if new_only and not reloaded:
        return result

    if reloaded:
        # Unpacked once; the listing and both decoders read the stored members.
        checkpoint_root(spark)
        members = A.unpack_archives(archives.where(A.archive_programme("path").isin(reloaded))).checkpoint()
        A.unreadable_workbooks(members).write.mode("overwrite").parquet(
            f"{store}/unreadable_archives/run_date={run_date.isoformat()}")
        decoded = {"archive_organisations": A.load_archive_orgs(A.read_org_workbooks(members)),
                   "archive_projects": A.load_archive_projects(A.read_project_workbooks(members))}
        for name, table in decoded.items():
            for programme in reloaded:
                replace_partition(table.where(F.col("frameworkProgramme") == programme), f"{store}/{name}",
                                  "frameworkProgramme", programme)
    first_build = not path_exists(spark, f"{store}/curated/organisations")
    orgs, projs = curated_tables(spark, combine_programmes(participations), curated_projects(projects),
                                 f"{store}/curated", reloaded=reloaded)
    if reloaded or first_build:
        # Money cells that could not be read, kept beside the curated tables they were dropped from.
        money_parse_failures(participations, projects).write.mode("overwrite").parquet(
            f"{store}/curated_quarantine/money")
    if reloaded:
        loads = result.where(F.col("reloaded")).select(
            "dataset", F.col("feed_published_at").alias("published_at"), F.current_timestamp().alias("loaded_at"))
        record_loads(loads, ledger_path)
    # The selected rows feed all four reports: materialise them once in the shared
    # checkpoint folder, which also cuts the lineage back to the extracts.
    checkpoint_root(spark)
    rows = participation_rows(orgs, projs, countries, codes).checkpoint()
    data_date = horizon_data_date(read_ledger(spark, ledger_path))
    write_bundle(build_reports(rows, orgs, links), f"{store}/reports", list(selectors or ["NZ"]), data_date,
                 run_date, fmt)
    return result


def participation_update_at(spark, data_dir, selectors=("NZ", "GB", "pacific"), force: bool = False,
                            local: bool = False, new_only: bool = False, run_date: str = "2027-01-04"):
    """Participation job over a data folder, with the ledger imported into a fresh store."""
    t = Landing(spark, data_dir)
    root = work_dir(spark, "participation-update")
    ledger_path = f"{root}/ledger"
    record_loads(t.load_ledger, ledger_path)
    return participation_update(spark, t.dataset_feeds, ledger_path, t.extract_archives, t.participations,
                                t.projects, t.country_codes, f"{root}/store", selectors, force, local, new_only,
                                run_date)


__all__ = ["calls_update", "calls_update_at", "participation_update", "participation_update_at"]


def calendar_layout_at(spark, data_dir):
    """Store everything to draw for each year's call calendar, one partition per year, and return it."""
    path = f"{work_dir(spark, 'calendar-layout')}/calendar_layout"
    write_calendar(K.calendar_layout(call_calendar_at(spark, data_dir)), path)
    return read_calendar(spark, path, K.LAYOUT_SCHEMA)


def _in_archive_order(rows: DataFrame) -> DataFrame:
    """Workbook rows with the columns that give curated rows their source order: by programme, archive and sheet row."""
    archives = positions(rows.select("path").distinct(), [], [F.asc("path")], "_archive")
    # A sheet has at most 2^20 rows, so archive and row number fit one number.
    return (rows.join(archives, "path").withColumn("prog_rank", programme_rank("frameworkProgramme"))
            .withColumn("src_row", F.col("_archive").cast("long") * F.lit(1 << 21) + F.col("row_number"))
            .withColumn("_seq", source_seq("prog_rank", "src_row")).drop("_archive"))


def archive_reports(spark: SparkSession, archives: DataFrame, countries: DataFrame, store: str,
                    selectors: Sequence[str] = ("NZ", "GB", "pacific"), run_date: dt.date | str | None = None) -> DataFrame:
    """From downloaded archives straight to the country reports; returns the participation report.

    Decodes both workbooks of every archive (path, content), lists what cannot
    be read, stores the curated tables and writes the four reports below
    ``store``. Projects match by ID whichever archive holds them. Invalid
    selectors fail the job before any write.
    """
    run_date = _date(run_date or dt.date.today())
    codes = selected_codes(spark, selectors, countries)
    # Archives are unpacked once; the listing and both decoders read the stored members.
    checkpoint_root(spark)
    members = A.unpack_archives(archives).checkpoint()
    A.unreadable_workbooks(members).write.mode("overwrite").parquet(f"{store}/unreadable_archives")
    tables = {"organisations": A.load_archive_orgs(A.read_org_workbooks(members)),
              "projects": A.load_archive_projects(A.read_project_workbooks(members))}
    for name, table in tables.items():
        _in_archive_order(table).write.mode("overwrite").parquet(f"{store}/curated/{name}")
    orgs, projects = (spark.read.parquet(f"{store}/curated/{name}") for name in tables)
    rows = participation_rows(orgs, projects, countries, codes).checkpoint()
    base = write_bundle(build_reports(rows, orgs), f"{store}/reports", list(selectors), None, run_date)
    return read_bundle(spark, base, ["participation_report"])["participation_report"]


def archive_reports_at(spark, data_dir, selectors: Sequence[str] = ("NZ", "GB", "pacific"), run_date: str = "2027-01-04"):
    """Country reports from the landed archives alone."""
    t = Landing(spark, data_dir)
    return archive_reports(spark, t.extract_archives, t.country_codes, work_dir(spark, "archive-reports"), selectors, run_date)
