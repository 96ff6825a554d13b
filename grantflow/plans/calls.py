"""Calls: the pillar-2 topics table and its comparisons with saved snapshots.

``calls_table`` filters topics to the pillar, keeps the first topic per
``ccm2Id`` in source order and derives call year, cluster, destination and
UTC dates from the nested record, all with built-in expressions.
Comparisons with a baseline snapshot are anti-joins on ``ccm2Id`` (NULL
matches NULL); the baseline date is a scalar subquery, so a snapshot table
partitioned by date is pruned to that one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantflow import dimensions as D
from grantflow.functions.calls import (call_year, cluster_code, destination_code, matches_pillar,
                                       pick_destination)
from grantflow.functions.dates import epoch_ms_to_date, stage_deadline
from grantflow.functions.lookup import cluster_colour, cluster_name, parent_cluster, topic_link
from grantflow.operators.ordering import keep_first, sorted_distinct
from grantflow.operators.relational import anti_join_ids
from grantflow.sources.feed import unparsable_pages

CALLS_COLUMNS = ["ccm2Id", "callYear", "clusterCode", "clusterName", "destination", "destCode", "pubDate",
                 "openDate", "closeDate", "s2Date", "status", "process", "actionType", "callId", "callTitle",
                 "topicId", "topicTitle"]

SNAPSHOT_COLUMNS = ["snapshot_date", "ccm2Id", "callId", "topicId", "topicTitle", "closeDate", "status"]


def pillar_topics(topics: DataFrame, pattern: str = D.PILLAR_PATTERN) -> DataFrame:
    """Topics whose first division abbreviation matches ``pattern`` (unanchored)."""
    return topics.where(matches_pillar(F.get("division_abbrevs", 0), pattern))


def derive_calls(topics: DataFrame) -> DataFrame:
    """The calls columns derived from topic records, plus ``page_id`` and ``pos``."""
    call_id = F.col("callIdentifier")
    code = cluster_code(call_id)
    return topics.select(
        "ccm2Id", call_year(call_id).alias("callYear"), code.alias("clusterCode"),
        cluster_name(code).alias("clusterName"),
        pick_destination("division_abbrevs", "division_descs").alias("destination"),
        destination_code(call_id, code).alias("destCode"),
        epoch_ms_to_date("publicationDateLong").alias("pubDate"),
        epoch_ms_to_date("plannedOpeningDateLong").alias("openDate"),
        stage_deadline("deadlineDatesLong", 0).alias("closeDate"),
        stage_deadline("deadlineDatesLong", 1).alias("s2Date"),
        "status", F.col("sumbissionProcedure").alias("process"),
        F.get("action_abbrevs", 0).alias("actionType"),
        call_id.alias("callId"), "callTitle", F.col("identifier").alias("topicId"),
        F.col("title").alias("topicTitle"), "page_id", "pos")


def calls_with_order(topics: DataFrame, pattern: str = D.PILLAR_PATTERN) -> DataFrame:
    """Calls table rows with their source position (``page_id``, ``pos``)."""
    first = keep_first(pillar_topics(topics, pattern), ["ccm2Id"], ["page_id", "pos"])
    return derive_calls(first)


def calls_table(topics: DataFrame, pattern: str = D.PILLAR_PATTERN) -> DataFrame:
    """Pillar topics, one per ccm2Id (first in source order), with derived columns."""
    return calls_with_order(topics, pattern).select(*CALLS_COLUMNS)


def topic_links(calls: DataFrame) -> DataFrame:
    """Hyperlink formula per topic of the calls table."""
    return calls.select("ccm2Id", "topicId", topic_link("topicId").alias("topicLink"))


def baseline_date(snapshots: DataFrame, named: dt.date | str | None = None) -> Column:
    """The baseline snapshot date: the one named, else the greatest stored one."""
    if named is not None:
        return F.lit(named).cast("date")
    return snapshots.select(F.max("snapshot_date")).scalar()


def latest_snapshot(snapshots: DataFrame, named: dt.date | str | None = None) -> DataFrame:
    """The rows of the baseline snapshot; a named date without rows gives none."""
    return snapshots.where(F.col("snapshot_date") == baseline_date(snapshots, named))


def new_calls(calls: DataFrame, snapshots: DataFrame, named: dt.date | str | None = None) -> DataFrame:
    """Calls whose ccm2Id is absent from the baseline; no baseline gives no rows.

    Only additions count: edited or removed topics do not appear.
    """
    base = latest_snapshot(snapshots, named)
    return anti_join_ids(calls, base, "ccm2Id").where(base.exists())


def new_calls_count(calls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row: baseline date, number of new topics and whether there are any."""
    fresh = new_calls(calls, snapshots).agg(F.count(F.lit(1)).alias("n_new"))
    return fresh.select(baseline_date(snapshots).alias("baseline_date"), "n_new",
                        (F.col("n_new") > 0).alias("has_new"))


def removed_calls(calls: DataFrame, snapshots: DataFrame, named: dt.date | str | None = None) -> DataFrame:
    """Baseline topics the current calls table no longer lists."""
    base = latest_snapshot(snapshots, named)
    gone = anti_join_ids(base, calls, "ccm2Id")
    # Copies of an ID within one snapshot are identical; min_by just makes the pick deterministic.
    firsts = gone.groupBy("ccm2Id").agg(
        F.min_by(F.struct("snapshot_date", "callId", "topicId", "topicTitle", "closeDate"),
                 F.struct("callId", "topicId", "topicTitle", "closeDate")).alias("_r"))
    return firsts.select("ccm2Id", F.col("_r.snapshot_date").alias("baseline_date"),
                         *[F.col(f"_r.{c}").alias(c) for c in ("callId", "topicId", "topicTitle", "closeDate")])


def topic_quarantine(pages: DataFrame, topics: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per problem: unparsable pages and topics failing a derivation check.

    ``parsed`` may pass the already parsed pages to avoid parsing them again.
    """
    bad_pages = unparsable_pages(pages, parsed).select(
        "page_id", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("bigint").alias("ccm2Id"),
        F.lit("unparsable_page").alias("reason"))
    w_first = keep_first(topics.select("page_id", "pos", "ccm2Id"), ["ccm2Id"], ["page_id", "pos"])
    firsts = w_first.select(F.col("page_id").alias("_fp"), F.col("pos").alias("_fq"))
    marked = topics.join(firsts, (topics["page_id"] == firsts["_fp"]) & (topics["pos"] == firsts["_fq"]), "left")
    no_year = F.col("callIdentifier").isNull() | ~F.col("callIdentifier").rlike("[0-9]{4}")
    checks = [
        ("no_ccm2id", F.col("ccm2Id").isNull()),
        ("no_division", F.coalesce(F.size("division_abbrevs"), F.lit(0)) <= 0),
        ("no_deadline", F.coalesce(F.size("deadlineDatesLong"), F.lit(0)) <= 0),
        ("no_year", no_year),
        ("no_action", F.coalesce(F.size("action_abbrevs"), F.lit(0)) <= 0),
        ("many_actions", F.coalesce(F.size("action_abbrevs"), F.lit(0)) > 1),
        ("repeated_id", F.col("_fp").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    topic_rows = marked.select("page_id", "pos", "ccm2Id", F.explode(reasons).alias("reason"))
    return bad_pages.unionByName(topic_rows)


def repeated_topics(topics: DataFrame) -> DataFrame:
    """Topics listed more than once: copies, pages, first copy and title agreement."""
    t = topics.where(F.col("ccm2Id").isNotNull())
    agg = t.groupBy("ccm2Id").agg(
        F.count(F.lit(1)).alias("n_copies"), F.count_distinct("page_id").alias("n_pages"),
        F.min(F.struct("page_id", "pos")).alias("_first"),
        F.count_distinct("title").alias("_titles"), F.count_if(F.col("title").isNull()).alias("_null_titles"))
    return agg.where(F.col("n_copies") >= 2).select(
        "ccm2Id", "n_copies", "n_pages", F.col("_first.page_id").alias("first_page"),
        F.col("_first.pos").alias("first_pos"),
        ((F.col("_titles") == 1) & (F.col("_null_titles") == 0)).alias("same_title"))


def cluster_topic_counts(calls: DataFrame) -> DataFrame:
    """Topics and calls per (clusterCode, callYear) for a calls dashboard."""
    return calls.groupBy("clusterCode", "callYear").agg(
        F.min("clusterName").alias("clusterName"), F.count(F.lit(1)).alias("n_topics"),
        F.count_distinct("callId").alias("n_calls"), F.count_if(F.col("s2Date").isNotNull()).alias("n_two_stage"),
        F.count_if(F.col("status") == "Open").alias("n_open"), F.min("openDate").alias("first_open"),
        F.max("closeDate").alias("last_close"))


def new_calls_by_cluster(fresh: DataFrame) -> DataFrame:
    """New topics per cluster name: counts, earliest deadline and sorted topic IDs."""
    return fresh.groupBy("clusterName").agg(
        F.count(F.lit(1)).alias("n_new"), F.count_distinct("callId").alias("n_calls"),
        F.min("closeDate").alias("earliest_close"), sorted_distinct("topicId").alias("topic_ids"))


def open_calls_on_date(calls: DataFrame, on_date: dt.date | str) -> DataFrame:
    """Topics accepting submissions on ``on_date`` with days left to the final deadline."""
    day = F.lit(on_date).cast("date")
    final = F.coalesce("s2Date", "closeDate")
    kept = calls.where(F.col("openDate").isNotNull() & F.col("closeDate").isNotNull()
                       & (F.col("openDate") <= day) & (day <= final))
    return kept.select("ccm2Id", "callId", "clusterCode", "openDate", final.alias("deadline"),
                       F.datediff(final, day).alias("days_left"))


def topic_dates(topics: DataFrame) -> DataFrame:
    """UTC dates of publication, opening and the first two deadlines of each topic."""
    return topics.select(
        "page_id", "pos", "ccm2Id", epoch_ms_to_date("publicationDateLong").alias("pubDate"),
        epoch_ms_to_date("plannedOpeningDateLong").alias("openDate"),
        stage_deadline("deadlineDatesLong", 0).alias("closeDate"),
        stage_deadline("deadlineDatesLong", 1).alias("s2Date"),
        F.when(F.col("deadlineDatesLong").isNull(), 0).otherwise(F.size("deadlineDatesLong")).cast("int").alias("n_deadlines"))


def call_identifier_parts(topics: DataFrame) -> DataFrame:
    """Cluster code, call year and destination code of each distinct call identifier."""
    ids = topics.where(F.col("callIdentifier").isNotNull()).select(F.col("callIdentifier").alias("callId")).distinct()
    code = cluster_code("callId")
    return ids.select("callId", code.alias("clusterCode"), call_year("callId").alias("callYear"),
                      destination_code("callId", code).alias("destCode"))


def topic_destinations(topics: DataFrame) -> DataFrame:
    """Destination name of each topic chosen from its first two divisions."""
    return topics.select("page_id", "pos", "ccm2Id",
                         pick_destination("division_abbrevs", "division_descs").alias("destination"))


def cluster_attributes(topics: DataFrame) -> DataFrame:
    """Display name, parent cluster and colour of every cluster code in the feed."""
    codes = topics.select(cluster_code("callIdentifier").alias("clusterCode")).where(
        F.col("clusterCode").isNotNull()).distinct()
    name = cluster_name("clusterCode")
    return codes.select("clusterCode", name.alias("clusterName"),
                        parent_cluster("clusterCode").alias("clusterName2"), cluster_colour(name).alias("colour"))


def snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Per snapshot date: tracked topics, additions and removals against the previous date."""
    ids = snapshots.select("snapshot_date", "ccm2Id").distinct()
    dates = ids.select("snapshot_date").distinct()
    # The window sees one row per snapshot date, never the topics themselves.
    prev = dates.withColumn("prev_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))
    cur = ids.join(prev, "snapshot_date")
    older = ids.select(F.col("snapshot_date").alias("prev_date"), F.col("ccm2Id").alias("_pid"))
    same = (cur["prev_date"] == older["prev_date"]) & cur["ccm2Id"].eqNullSafe(older["_pid"])
    present = cur.join(older, same, "left").select("snapshot_date", cur["prev_date"], "ccm2Id",
                                                   F.col("_pid").isNotNull().alias("kept"))
    per_date = present.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_topics"), F.count_if(~F.col("kept")).alias("n_added"),
        F.count_if(F.col("kept")).alias("_kept"))
    prev_sizes = ids.groupBy(F.col("snapshot_date").alias("_pd")).agg(F.count(F.lit(1)).alias("_prev_n"))
    out = per_date.join(prev, "snapshot_date").join(prev_sizes, F.col("prev_date") == F.col("_pd"), "left")
    return out.select("snapshot_date", "n_topics", "n_added",
                      F.coalesce(F.col("_prev_n") - F.col("_kept"), F.lit(0)).cast("bigint").alias("n_removed"))


def topic_first_seen(snapshots: DataFrame) -> DataFrame:
    """Per topic ID: first and last snapshot, snapshots holding it and whether it returned."""
    ids = snapshots.where(F.col("ccm2Id").isNotNull()).select("snapshot_date", "ccm2Id").distinct()
    dates = snapshots.select("snapshot_date").distinct()
    # Position of each snapshot date (one row per date) to spot gaps between first and last sighting.
    ranked = dates.withColumn("_idx", F.row_number().over(Window.orderBy("snapshot_date")))
    per = ids.join(ranked, "snapshot_date").groupBy("ccm2Id").agg(
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"), F.min("_idx").alias("_lo"), F.max("_idx").alias("_hi"))
    return per.select("ccm2Id", "first_seen", "last_seen", "n_snapshots",
                      ((F.col("_hi") - F.col("_lo") + 1) > F.col("n_snapshots")).alias("returned"))
