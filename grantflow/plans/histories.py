"""What was valid when: topic versions, open calls per day, the load in use at each feed check.

All three turn dated rows into intervals or running values. None needs a range
join: versions come from runs of successive snapshot dates, open calls from the
changes on opening and closing days, and the load in use from the events of one
day plus what earlier and later days carry over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantflow.functions.lookup import parent_cluster
from grantflow.plans.calls import SNAPSHOT_COLUMNS
from grantflow.plans.feeds import calls_table_at
from grantflow.sources.rss import feed_published_at
from grantflow.sources.snapshots import stamp_snapshot
from grantflow.sources.tables import Landing

VERSIONED = ["callId", "topicId", "topicTitle", "closeDate", "status"]
VERSION_COLUMNS = ["ccm2Id", "valid_from", "valid_to", *VERSIONED]


def topic_versions(snapshots: DataFrame) -> DataFrame:
    """One row per topic and longest run of successive snapshots that show it unchanged.

    ``valid_to`` is the first snapshot date after the run, NULL while it lasts.
    A topic without an ID counts as one topic; copies within a snapshot as one row.
    """
    # The window sees one row per snapshot date, never the topics themselves.
    by_date = Window.orderBy("snapshot_date")
    dates = snapshots.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(by_date).alias("_n"), F.lead("snapshot_date").over(by_date).alias("_next"))
    rows = snapshots.select("snapshot_date", "ccm2Id", *VERSIONED).distinct().join(dates, "snapshot_date")
    # Within a run, snapshot numbers and row numbers grow alike.
    same = Window.partitionBy("ccm2Id", *VERSIONED).orderBy("_n")
    runs = rows.withColumn("_run", F.col("_n") - F.row_number().over(same)).groupBy("ccm2Id", *VERSIONED, "_run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max(F.struct("_n", "_next"))["_next"].alias("valid_to"))
    return runs.select(*VERSION_COLUMNS)


def extend_versions(versions: DataFrame, calls: DataFrame, run_date: dt.date | str) -> DataFrame:
    """The versions after one more snapshot, later than all before, without reading those again.

    Unchanged topics keep their open version; others are closed at ``run_date``
    and changed or new ones start there.
    """
    date = F.lit(run_date).cast("date")
    before = versions.where(F.col("valid_to").isNull()).select("ccm2Id", *VERSIONED, "valid_from", F.lit(False).alias("_today"))
    today = calls.select("ccm2Id", *VERSIONED, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("_today"))
    current = before.unionByName(today).groupBy("ccm2Id", *VERSIONED).agg(
        F.coalesce(F.max("valid_from"), date).alias("valid_from"), F.when(~F.max("_today"), date).alias("valid_to"))
    return versions.where(F.col("valid_to").isNotNull()).unionByName(current).select(*VERSION_COLUMNS)


def versions_on(versions: DataFrame, date: dt.date | str | Column) -> DataFrame:
    """The versions valid on a date; on a snapshot date, exactly that snapshot."""
    date = date if isinstance(date, Column) else F.lit(date).cast("date")
    return versions.where((F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date)))


def topic_versions_at(spark: SparkSession, data_dir: str, run_date: str = "2027-01-04") -> DataFrame:
    """Every period in which a tracked topic stayed the same, today's feed included."""
    earlier = Landing(spark, data_dir).topic_snapshots.where(F.col("snapshot_date") != F.lit(run_date).cast("date"))
    today = stamp_snapshot(calls_table_at(spark, data_dir), run_date)
    return topic_versions(earlier.select(*SNAPSHOT_COLUMNS).unionByName(today.select(*SNAPSHOT_COLUMNS)))


def open_calls_by_day(calls: DataFrame) -> DataFrame:
    """Open topics and calls per parent cluster on every day from its first opening to its last deadline.

    Topics and calls are never listed per day: each counts up on its first day
    and down after its last one, and a running sum over the days does the rest.
    Topics without both dates, or closing before they open, are left out.
    """
    group = "clusterName2"
    spans = calls.select(parent_cluster("clusterCode").alias(group), "callId", F.col("openDate").alias("first"),
                         F.coalesce("s2Date", "closeDate").alias("last"), "closeDate")
    spans = spans.where(F.col("closeDate").isNotNull() & (F.col("first") <= F.col("last"))).drop("closeDate")

    # A call is open while any of its topics is: overlapping spans of a call become one.
    per_call = spans.where(F.col("callId").isNotNull()).groupBy(group, "callId", "first").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy(group, "callId").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_call.withColumn("_reached", F.max("last").over(earlier)).withColumn(
        "_starts", F.when(F.col("_reached").isNull() | (F.col("_reached") < F.col("first")), 1).otherwise(0))
    islands = starts.withColumn("_island", F.sum("_starts").over(Window.partitionBy(group, "callId").orderBy("first")))
    merged = islands.groupBy(group, "callId", "_island").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def changes(rows: DataFrame, topics: int) -> DataFrame:
        ends = F.explode(F.array(*[F.struct(F.col(c).alias("day"), F.lit(o).alias("opens")) for c, o in (("first", 1), ("last", 0))]))
        opens, closes = F.col("e.opens").cast("long"), (1 - F.col("e.opens")).cast("long")
        return rows.select(group, ends.alias("e")).select(
            group, "e.day", (opens * topics).alias("opening"), (closes * topics).alias("closing"),
            (opens * (1 - topics)).alias("calls_opening"), (closes * (1 - topics)).alias("calls_closing"))

    counted = ["opening", "closing", "calls_opening", "calls_closing"]
    changed = changes(spans, 1).unionByName(changes(merged, 0))
    days = spans.groupBy(group).agg(F.min("first").alias("lo"), F.max("last").alias("hi")).select(
        group, F.explode(F.sequence("lo", "hi")).alias("day"), *[F.lit(0).cast("long").alias(c) for c in counted])
    daily = changed.unionByName(days).groupBy(group, "day").agg(*[F.sum(c).alias(c) for c in counted])
    upto = Window.partitionBy(group).orderBy("day")
    return daily.select(
        group, "day", (F.sum(F.col("opening") - F.col("closing")).over(upto) + F.col("closing")).alias("n_topics"),
        (F.sum(F.col("calls_opening") - F.col("calls_closing")).over(upto) + F.col("calls_closing")).alias("n_calls"),
        F.col("opening").alias("n_opening"), F.col("closing").alias("n_closing"))


def open_calls_by_day_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open pillar-2 topics and calls per parent cluster and day."""
    return open_calls_by_day(calls_table_at(spark, data_dir))


def load_freshness_history(feeds: DataFrame, ledger: DataFrame) -> DataFrame:
    """For every fetched feed: the load in use then, whether it was outdated, and when the next one came.

    Feeds and loads of a dataset are sorted together by time, one day at a time,
    so a dataset with most of the rows is spread over its days; a small table of
    days carries the latest load on and the next one back.
    """
    published = feed_published_at(feeds).select("feed_id", F.col("published_at").alias("feed_published_at"))
    loads = ledger.groupBy("dataset", "loaded_at").agg(F.max("published_at").alias("stored_at"))
    load = F.struct("loaded_at", "stored_at")
    events = (feeds.select("dataset", F.col("fetched_at").alias("at"), "feed_id")
              .unionByName(loads.select("dataset", F.col("loaded_at").alias("at"), load.alias("load")), allowMissingColumns=True)
              .withColumn("day", F.floor(F.unix_seconds("at") / 86400)))

    days = events.groupBy("dataset", "day").agg(F.max("load").alias("_last"), F.min("load").alias("_first"))
    forward = Window.partitionBy("dataset").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    back = Window.partitionBy("dataset").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("dataset", "day", F.last("_last", True).over(forward).alias("_before"),
                          F.last("_first", True).over(back).alias("_after"))
    # At the same moment a load comes before a feed check: it was in use already.
    is_feed = F.col("feed_id").isNotNull()
    earlier = Window.partitionBy("dataset", "day").orderBy("at", is_feed)
    later = Window.partitionBy("dataset", "day").orderBy(F.desc("at"), ~is_feed)
    placed = events.select("*", F.last("load", True).over(earlier.rowsBetween(Window.unboundedPreceding, 0)).alias("_now"),
                           F.last("load", True).over(later.rowsBetween(Window.unboundedPreceding, 0)).alias("_next"))
    found = placed.where(is_feed).join(carried, ["dataset", "day"]).join(published, "feed_id")
    used, following = F.coalesce("_now", "_before"), F.coalesce("_next", "_after")
    outdated = used.isNull() | F.coalesce(F.col("feed_published_at") > used["stored_at"], F.lit(False))
    return found.select("feed_id", "dataset", F.col("at").alias("fetched_at"), "feed_published_at",
                        used["loaded_at"].alias("loaded_at"), used["stored_at"].alias("stored_at"),
                        outdated.alias("outdated"), following["loaded_at"].alias("next_loaded_at"))


def load_freshness_history_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load in use at every past feed check of a data folder."""
    t = Landing(spark, data_dir)
    return load_freshness_history(t.dataset_feeds, t.load_ledger)
