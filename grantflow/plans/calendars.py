"""Call calendars: which calls belong to each year's chart, and its geometry.

All years are computed in one plan. A call is deduplicated to its first topic
per ``callId`` once, then placed in each calendar year it belongs to (its call
year and the year of its first deadline) by an explode, rather than filtering
the table once per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantflow.functions.dates import bar_duration, bar_midpoint, month_label
from grantflow.functions.lookup import cluster_colour, parent_cluster
from grantflow.operators.ordering import keep_first, positions

CALENDAR_COLUMNS = ["calendarYear", "callId", "ccm2Id", "callYear", "clusterCode", "clusterName", "clusterName2",
                    "openDate", "closeDate", "s2Date"]


def call_years(calls: DataFrame) -> DataFrame:
    """Distinct non-NULL call years of the calls table (before any per-call dedup)."""
    return calls.where(F.col("callYear").isNotNull()).select("callYear").distinct()


def first_topic_per_call(calls_ordered: DataFrame) -> DataFrame:
    """The first calls-table row per callId in source order (NULL callId one group)."""
    return keep_first(calls_ordered, ["callId"], ["page_id", "pos"])


def assign_calendar_years(calls_ordered: DataFrame) -> DataFrame:
    """Each deduplicated call with every calendar year it belongs to (at most two).

    Candidate years are the call year and the first deadline's year; only years
    that are some topic's call year have a calendar. The set of call years is
    bounded (four-digit years), so the semi-join broadcasts it.
    """
    years = F.broadcast(call_years(calls_ordered).withColumnRenamed("callYear", "_y"))
    calls = first_topic_per_call(calls_ordered)
    cand = calls.withColumn("calendarYear", F.explode(F.array_distinct(
        F.filter(F.array(F.col("callYear"), F.year("closeDate")), lambda y: y.isNotNull()))))
    return cand.join(years, F.col("calendarYear") == F.col("_y"), "left_semi")


def call_calendar(calls_ordered: DataFrame) -> DataFrame:
    """Per calendar year, its calls (one representative topic each) with parent cluster."""
    placed = assign_calendar_years(calls_ordered)
    return placed.withColumn("clusterName2", parent_cluster("clusterCode")).select(*CALENDAR_COLUMNS)


def calendar_bars(calendar: DataFrame) -> DataFrame:
    """Chart bars: lane, colour, duration, midpoint and second-stage flag per call.

    Lanes count from 0 at the bottom in the order parent cluster descending,
    then call ID descending, NULLs first. Lanes are computed with a
    distributed position, so a year with very many calls is not one task.
    """
    order = [F.desc_nulls_first("clusterName2"), F.desc_nulls_first("callId")]
    laned = positions(calendar, ["calendarYear"], order, "lane")
    return laned.select(
        "calendarYear", "lane", "callId", "clusterCode", cluster_colour("clusterName").alias("colour"),
        "openDate", "closeDate", "s2Date", bar_duration("openDate", "closeDate").alias("duration_days"),
        bar_midpoint("openDate", "closeDate").alias("midpoint"), F.col("s2Date").isNotNull().alias("has_s2"))


def calendar_extent(calendar: DataFrame) -> DataFrame:
    """Least opening and greatest first deadline per calendar year."""
    return calendar.groupBy("calendarYear").agg(F.min("openDate").alias("first_open"),
                                                F.max("closeDate").alias("last_close"))


def calendar_month_bands(extent: DataFrame) -> DataFrame:
    """Alternating month bands (first days of months) inside each year's extent."""
    ok = extent.where(F.col("first_open").isNotNull() & F.col("last_close").isNotNull()
                      & (F.col("first_open") <= F.col("last_close")))
    months = F.sequence(F.trunc("first_open", "month"), F.col("last_close"), F.expr("INTERVAL 1 MONTH"))
    inside = F.filter(months, lambda m: m >= F.col("first_open"))
    bands = ok.select("calendarYear", F.posexplode(inside).alias("position", "band_start"))
    return bands.select("calendarYear", "band_start", F.col("position").cast("int").alias("position"),
                        F.add_months("band_start", 1).alias("band_end"),
                        (F.col("position") % 2 == 0).alias("shaded"), month_label("band_start").alias("label"))


def calendar_year_boundaries(extent: DataFrame) -> DataFrame:
    """Each 1 January inside a year's extent, ends included."""
    ok = extent.where(F.col("first_open").isNotNull() & F.col("last_close").isNotNull()
                      & (F.col("first_open") <= F.col("last_close")))
    years = F.sequence(F.year("first_open"), F.year("last_close"))
    days = (ok.select("calendarYear", "first_open", "last_close", F.explode(years).alias("_y"))
            .withColumn("boundary", F.make_date("_y", F.lit(1), F.lit(1))))
    return days.where(F.col("boundary").between(F.col("first_open"), F.col("last_close"))).select(
        "calendarYear", "boundary")


def deadlines_by_month(calls_ordered: DataFrame) -> DataFrame:
    """Calls closing per month and parent cluster, with their topics counted."""
    calls = first_topic_per_call(calls_ordered).where(F.col("closeDate").isNotNull())
    per_call = calls.select("callId", parent_cluster("clusterCode").alias("clusterName2"),
                            F.trunc("closeDate", "month").alias("month"), "s2Date")
    topics = calls_ordered.groupBy("callId").agg(F.count(F.lit(1)).alias("_topics")).withColumnRenamed(
        "callId", "_tc")
    joined = per_call.join(topics, F.col("callId").eqNullSafe(F.col("_tc")), "left")
    return joined.groupBy("clusterName2", "month").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if(F.col("s2Date").isNotNull()).alias("n_two_stage"),
        F.coalesce(F.sum("_topics"), F.lit(0)).cast("bigint").alias("n_topics"))


LAYOUT_SCHEMA = ("calendarYear int, element string, position int, start_date date, end_date date, midpoint timestamp_ntz, "
                 "marker_date date, label string, axis_label string, colour string")


def calendar_layout(calendar: DataFrame) -> DataFrame:
    """Everything a chart renderer draws for each year: call bars, month bands and New Year lines.

    ``element`` is bar, band or boundary. A bar's ``position`` is its lane, a
    band's its number and a boundary's its rank by date; what an element does
    not have is NULL.
    """
    extent = calendar_extent(calendar)
    bars = calendar_bars(calendar).select(
        "calendarYear", F.lit("bar").alias("element"), F.col("lane").alias("position"), F.col("openDate").alias("start_date"),
        F.col("closeDate").alias("end_date"), "midpoint", F.col("s2Date").alias("marker_date"), F.col("callId").alias("label"),
        F.col("clusterCode").alias("axis_label"), "colour")
    bands = calendar_month_bands(extent).select(
        "calendarYear", F.lit("band").alias("element"), "position", F.col("band_start").alias("start_date"),
        F.col("band_end").alias("end_date"), "label", F.when(F.col("shaded"), "whitesmoke").otherwise("white").alias("colour"))
    # A calendar has one boundary a year, so the window is as small as its extent in years.
    rank = F.row_number().over(Window.partitionBy("calendarYear").orderBy("boundary")) - 1
    boundaries = calendar_year_boundaries(extent).select(
        "calendarYear", F.lit("boundary").alias("element"), rank.cast("int").alias("position"),
        F.col("boundary").alias("start_date"), F.col("boundary").alias("end_date"), F.lit("black").alias("colour"))
    return bars.unionByName(bands, allowMissingColumns=True).unionByName(boundaries, allowMissingColumns=True)
