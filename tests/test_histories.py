"""Histories: versions kept up to date run by run, and the load in use at each feed check."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from grantflow.plans.histories import (VERSION_COLUMNS, VERSIONED, extend_versions, load_freshness_history, topic_versions,
                                       versions_on)
from grantflow.sources.rss import feed_published_at
from grantflow.sources.tables import Landing
from landed import data_dir

SNAPSHOTS = "snapshot_date date, ccm2Id long, callId string, topicId string, topicTitle string, closeDate date, status string"


def test_versions_give_every_snapshot_back_and_grow_with_new_ones(spark):
    rng = random.Random(4)
    dates = [dt.date(2024, 1, 1) + dt.timedelta(days=40 * i) for i in range(9)]
    rows = {(d, rng.choice([None, *range(12)]), "C", None, rng.choice(["old", "new", None]), None, "Open") for d in dates for _ in range(14)}
    rows = list({r[:2]: r for r in rows}.values())  # one row per topic and date
    snapshots = spark.createDataFrame(rows + rows[:5], SNAPSHOTS)
    versions = topic_versions(snapshots).checkpoint()
    for date in dates:
        valid = versions_on(versions, date).select("ccm2Id", *VERSIONED).collect()
        assert sorted(map(repr, map(tuple, valid))) == sorted(repr(r[1:]) for r in rows if r[0] == date)
    grown = topic_versions(snapshots.where(snapshots.snapshot_date == dates[0]))
    for date in dates[1:]:
        grown = extend_versions(grown, snapshots.where(snapshots.snapshot_date == date), date)
    assert sorted(map(repr, grown.collect())) == sorted(map(repr, versions.collect()))
    assert topic_versions(snapshots.limit(0)).columns == VERSION_COLUMNS and topic_versions(snapshots.limit(0)).count() == 0


def plain_history(feeds, loads):
    out = {}
    for feed, dataset, fetched, published in feeds:
        own = [(at, stored) for name, at, stored in loads if name == dataset]
        used = max((x for x in own if x[0] <= fetched), key=lambda x: (x[0], x[1] is not None, x[1] or 0), default=None)
        outdated = used is None or None not in (published, used[1]) and published > used[1]
        out[feed] = (*(used or (None, None)), outdated, min((x[0] for x in own if x[0] > fetched), default=None))
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_load_in_use_at_each_feed_check(spark, folder):
    t = Landing(spark, data_dir(folder))
    feeds = [tuple(r) for r in feed_published_at(t.dataset_feeds).select("feed_id", "dataset", "fetched_at", "published_at").collect()]
    loads = [tuple(r) for r in t.load_ledger.select("dataset", "loaded_at", "published_at").collect()]
    # Loads at the moment of a check, repeated, with and without a publication time.
    loads += [(d, at, p) for _, d, at, p in feeds[::7]] + [(d, at, None) for _, d, at, _ in feeds[::5]]
    ledger = spark.createDataFrame(loads * 2, "dataset string, loaded_at timestamp, published_at timestamp")
    got = {r["feed_id"]: tuple(r[c] for c in ("loaded_at", "stored_at", "outdated", "next_loaded_at"))
           for r in load_freshness_history(t.dataset_feeds, ledger).collect()}
    assert got == plain_history(feeds, loads)
    never = load_freshness_history(t.dataset_feeds, ledger.limit(0)).collect()
    assert len(never) == len(feeds) and all(r["outdated"] and r["next_loaded_at"] is None for r in never)
