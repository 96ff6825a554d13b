"""Calls and calendars over a data folder.

Each function takes a session and the folder holding ``call_feed_pages`` (and
``topic_snapshots`` for comparisons) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow import dimensions as D
from grantflow.plans import calendars as K
from grantflow.plans import calls as C
from grantflow.sources import feed as S
from grantflow.sources.tables import Landing


def topics_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_call_feed(Landing(spark, data_dir).call_feed_pages)


def ordered_calls_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.calls_with_order(topics_at(spark, data_dir))


def read_call_feed_at(spark, data_dir):
    """Topic records of the landed feed pages."""
    return topics_at(spark, data_dir)


def flatten_topics_at(spark, data_dir):
    """Flat positional view of topic records."""
    return S.flatten_topics(topics_at(spark, data_dir))


def pillar_topics_at(spark, data_dir, pattern: str = D.PILLAR_PATTERN):
    """Topics whose first division matches the pillar pattern."""
    t = C.pillar_topics(topics_at(spark, data_dir), pattern)
    return t.select("page_id", "pos", "ccm2Id", F.get("division_abbrevs", 0).alias("first_division"))


def topic_actions_at(spark, data_dir):
    """Every type of action of every topic."""
    return S.topic_actions(topics_at(spark, data_dir))


def calls_table_at(spark, data_dir):
    """The pillar-2 calls table."""
    return C.calls_table(topics_at(spark, data_dir))


def topic_links_at(spark, data_dir):
    """Hyperlinks of the calls table's topics."""
    return C.topic_links(calls_table_at(spark, data_dir))


def new_calls_at(spark, data_dir, baseline_date=None):
    """Calls added since the latest (or named) snapshot."""
    return C.new_calls(calls_table_at(spark, data_dir), Landing(spark, data_dir).topic_snapshots, baseline_date)


def new_calls_count_at(spark, data_dir):
    """Number of new calls against the latest snapshot."""
    return C.new_calls_count(calls_table_at(spark, data_dir), Landing(spark, data_dir).topic_snapshots)


def latest_snapshot_at(spark, data_dir, baseline_date=None):
    """The baseline snapshot rows."""
    snaps = Landing(spark, data_dir).topic_snapshots
    return C.latest_snapshot(snaps, baseline_date).select(*C.SNAPSHOT_COLUMNS)


def removed_calls_at(spark, data_dir):
    """Baseline topics no longer in the calls table."""
    return C.removed_calls(calls_table_at(spark, data_dir), Landing(spark, data_dir).topic_snapshots)


def topic_quarantine_at(spark, data_dir):
    """Problems found in the landed feed."""
    pages = Landing(spark, data_dir).call_feed_pages
    return C.topic_quarantine(pages, S.read_call_feed(pages))


def repeated_topics_at(spark, data_dir):
    """Topics listed more than once in the feed."""
    return C.repeated_topics(topics_at(spark, data_dir))


def cluster_topic_counts_at(spark, data_dir):
    """Topics and calls per cluster and year."""
    return C.cluster_topic_counts(calls_table_at(spark, data_dir))


def new_calls_by_cluster_at(spark, data_dir):
    """New topics per cluster name."""
    return C.new_calls_by_cluster(new_calls_at(spark, data_dir))


def open_calls_on_date_at(spark, data_dir, on_date: str = "2025-06-30"):
    """Calls open for submission on a day."""
    return C.open_calls_on_date(calls_table_at(spark, data_dir), on_date)


def topic_dates_at(spark, data_dir):
    """UTC dates of every topic."""
    return C.topic_dates(topics_at(spark, data_dir))


def call_identifier_parts_at(spark, data_dir):
    """Parts of each distinct call identifier."""
    return C.call_identifier_parts(topics_at(spark, data_dir))


def topic_destinations_at(spark, data_dir):
    """Destination of every topic."""
    return C.topic_destinations(topics_at(spark, data_dir))


def cluster_attributes_at(spark, data_dir):
    """Name, parent and colour of every cluster code in the feed."""
    return C.cluster_attributes(topics_at(spark, data_dir))


def snapshot_history_at(spark, data_dir):
    """Changes of the tracked topic set across snapshots."""
    return C.snapshot_history(Landing(spark, data_dir).topic_snapshots)


def topic_first_seen_at(spark, data_dir):
    """First and last snapshot of each topic."""
    return C.topic_first_seen(Landing(spark, data_dir).topic_snapshots)


def call_years_at(spark, data_dir):
    """Years that get a calendar."""
    return K.call_years(calls_table_at(spark, data_dir))


def call_calendar_at(spark, data_dir):
    """Calls of every calendar year."""
    return K.call_calendar(ordered_calls_at(spark, data_dir))


def assign_calendar_years_at(spark, data_dir):
    """Calendar years of each deduplicated call."""
    return K.assign_calendar_years(ordered_calls_at(spark, data_dir)).select("callId", "calendarYear")


def calendar_bars_at(spark, data_dir):
    """Bar geometry of every calendar."""
    return K.calendar_bars(call_calendar_at(spark, data_dir))


def calendar_extent_at(spark, data_dir):
    """Date range of every calendar."""
    return K.calendar_extent(call_calendar_at(spark, data_dir))


def calendar_month_bands_at(spark, data_dir):
    """Month bands of every calendar."""
    return K.calendar_month_bands(calendar_extent_at(spark, data_dir))


def calendar_year_boundaries_at(spark, data_dir):
    """New Year lines of every calendar."""
    return K.calendar_year_boundaries(calendar_extent_at(spark, data_dir))


def deadlines_by_month_at(spark, data_dir):
    """Calls closing per month and parent cluster."""
    return K.deadlines_by_month(ordered_calls_at(spark, data_dir))
