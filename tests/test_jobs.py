"""Update jobs and stored tables: reruns, skips and what ends up stored."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from landed import data_dir
from grantflow.plans.calls import SNAPSHOT_COLUMNS, calls_table, new_calls
from grantflow.plans.jobs import UPDATE_COLUMNS, calls_update
from grantflow.sources.curated import curated_tables, curated_totals
from grantflow.sources.extracts import combine_programmes, curated_projects
from grantflow.sources.feed import read_call_feed
from grantflow.sources.snapshots import read_snapshots, seed_snapshots, write_snapshot
from grantflow.sources.tables import Landing


def test_calls_update_rerun_and_new_only(spark, scratch):
    t = Landing(spark, data_dir("sf0.01"))
    root = os.path.join(scratch, "calls-job")
    store = os.path.join(root, "snapshots")
    seed_snapshots(t.topic_snapshots, store)
    first = calls_update(spark, t.call_feed_pages, store, os.path.join(root, "out"), "2027-01-04")
    first_rows = spark_rows(first, UPDATE_COLUMNS)
    calls = calls_table(read_call_feed(t.call_feed_pages))
    fresh = new_calls(calls, t.topic_snapshots)
    assert first.where("is_new").count() == fresh.count()
    again = calls_update(spark, t.call_feed_pages, store, os.path.join(root, "out"), "2027-01-04")
    assert_same_rows(spark_rows(again, UPDATE_COLUMNS), first_rows, "rerun")
    stored = read_snapshots(spark, store)
    assert stored.where(F.col("snapshot_date") == "2027-01-04").count() == calls.count()
    assert stored.where(F.col("snapshot_date") != "2027-01-04").count() == t.topic_snapshots.count()
    reasons = spark.read.parquet(os.path.join(root, "out", "quarantine")).select("reason").distinct().collect()
    assert "unparsable_page" in {r["reason"] for r in reasons}
    for name in ("call_calendar", "calendar_bars", "calendar_month_bands", "calendar_year_boundaries"):
        assert spark.read.parquet(os.path.join(root, "out", "calendars", name)).count() > 0
    # Against today's own snapshot as the only baseline nothing is new, so new_only writes nothing.
    solo = os.path.join(root, "solo")
    seed_snapshots(stored.where(F.col("snapshot_date") == "2027-01-04").select(*SNAPSHOT_COLUMNS), solo)
    skipped = calls_update(spark, t.call_feed_pages, solo, os.path.join(root, "out2"), "2027-02-01", new_only=True)
    assert skipped.count() == 0
    assert read_snapshots(spark, solo).select("snapshot_date").distinct().count() == 1


def test_write_snapshot_same_day_once(spark, scratch):
    t = Landing(spark, data_dir("odd"))
    store = os.path.join(scratch, "snap-once")
    calls = calls_table(read_call_feed(t.call_feed_pages))
    write_snapshot(calls, store, "2027-01-04")
    write_snapshot(calls, store, "2027-01-04")
    assert read_snapshots(spark, store).count() == calls.count()


def test_curated_tables_replace_only_reloaded(spark, scratch):
    t = Landing(spark, data_dir("odd"))
    orgs, projects = combine_programmes(t.participations), curated_projects(t.projects)
    store = os.path.join(scratch, "curated")
    o1, p1 = curated_tables(spark, orgs, projects, store)
    before = {r["frameworkProgramme"]: r for r in curated_totals(o1, p1).collect()}
    fewer = orgs.where((F.col("frameworkProgramme") != "FP7") | (F.col("src_row") % 2 == 0))
    o2, p2 = curated_tables(spark, fewer, projects, store, reloaded=["FP7"])
    after = {r["frameworkProgramme"]: r for r in curated_totals(o2, p2).collect()}
    assert after["H2020"] == before["H2020"] and after["HORIZON"] == before["HORIZON"]
    assert after["FP7"]["org_rows"] == fewer.where("frameworkProgramme = 'FP7'").count()
    o3, p3 = curated_tables(spark, orgs.limit(0), projects.limit(0), store)
    assert o3.count() == fewer.count()


def test_curated_organisations_are_clustered_by_country(spark, scratch):
    import pyarrow.parquet as pq
    t = Landing(spark, data_dir("sf0.01"))
    store = os.path.join(scratch, "clustered")
    curated_tables(spark, combine_programmes(t.participations), curated_projects(t.projects), store)
    folder = os.path.join(store, "organisations", "frameworkProgramme=H2020")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            countries = pq.read_table(os.path.join(folder, name), columns=["country"]).column(0).to_pylist()
            present = [c for c in countries if c is not None]
            assert present == sorted(present)
