"""Saved calls snapshots, one partition per run date.

A run writes the whole calls table under its run date. A same-day rerun
replaces that day's partition, also with no rows, and earlier snapshots are
never rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.sources.store import replace_partition

#: Columns of stored snapshots; imported ones may lack some, which are then NULL.
SNAPSHOT_SCHEMA = ("ccm2Id long, callYear int, clusterCode string, clusterName string, destination string, "
                   "destCode string, pubDate date, openDate date, closeDate date, s2Date date, status string, "
                   "process string, actionType string, callId string, callTitle string, topicId string, "
                   "topicTitle string, topicLink string, snapshot_date date")


def stamp_snapshot(calls: DataFrame, run_date: dt.date | str) -> DataFrame:
    """The calls rows with ``snapshot_date`` = run date as the first column."""
    return calls.select(F.lit(run_date).cast("date").alias("snapshot_date"), *calls.columns)


def write_snapshot(calls: DataFrame, path: str, run_date: dt.date | str) -> None:
    """Store the calls table as the ``run_date`` partition of the snapshot table."""
    replace_partition(calls, path, "snapshot_date", run_date)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """All stored snapshots (``snapshot_date`` read back as a date)."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def seed_snapshots(snapshots: DataFrame, path: str) -> None:
    """Store existing snapshot rows (e.g. earlier runs' tables) under their dates."""
    (snapshots.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(path))
