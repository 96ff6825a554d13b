"""Streaming jobs: several batches, a restart from the checkpoint, and the batch result as oracle."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from landed import data_dir
from grantflow.plans.calls import CALLS_COLUMNS, calls_table
from grantflow.sources.feed import read_call_feed
from grantflow.sources.ledger import latest_loads
from grantflow.sources.rss import current_feed, with_feed_publication
from grantflow.sources.tables import read_table
from grantflow.streaming import incremental as S


def _land(df, folder: str, parts: list) -> None:
    """Write each filtered slice of ``df`` as its own file, in order."""
    for i, cond in enumerate(parts):
        df.where(cond).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i:02d}"))
        path = os.path.join(folder, f"part{i:02d}")
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(os.path.join(path, name), os.path.join(folder, f"batch{i:02d}.parquet"))


def test_calls_stream_restart_equals_batch(spark, scratch):
    pages = read_table(spark, data_dir("sf0.01"), "call_feed_pages")
    landing = os.path.join(scratch, "pages-landing")
    first, rest = os.path.join(landing, "a"), os.path.join(landing, "b")
    _land(pages, first, [F.col("page_id") < 4, (F.col("page_id") >= 4) & (F.col("page_id") < 8)])
    sink, ckpt = os.path.join(scratch, "calls-sink"), os.path.join(scratch, "calls-ckpt")
    src = os.path.join(scratch, "pages-src")
    os.makedirs(src)
    for name in sorted(os.listdir(first)):
        if name.endswith(".parquet"):
            os.rename(os.path.join(first, name), os.path.join(src, name))
    S.calls_feed_stream(spark, src, sink, ckpt, max_files=1)
    partial = spark.read.parquet(sink).count()
    _land(pages, rest, [(F.col("page_id") >= 8) & (F.col("page_id") < 11), F.col("page_id") >= 11])
    for name in sorted(os.listdir(rest)):
        if name.endswith(".parquet"):
            os.rename(os.path.join(rest, name), os.path.join(src, "late-" + name))
    S.calls_feed_stream(spark, src, sink, ckpt, max_files=1)
    S.calls_feed_stream(spark, src, sink, ckpt, max_files=1)
    got = S.read_calls_stream(spark, sink)
    assert partial <= got.count()
    want = calls_table(read_call_feed(pages))
    assert_same_rows(spark_rows(got, CALLS_COLUMNS), spark_rows(want, CALLS_COLUMNS), "calls stream")


def test_ledger_and_feed_streams_equal_batch(spark, scratch):
    ledger = read_table(spark, data_dir("sf0.01"), "load_ledger")
    src = os.path.join(scratch, "ledger-src")
    _land(ledger, src, [F.col("loaded_at") >= "2025-06-01", F.col("loaded_at") < "2025-06-01"])
    sink, ckpt = os.path.join(scratch, "ledger-sink"), os.path.join(scratch, "ledger-ckpt")
    S.ledger_stream_latest(spark, src, sink, ckpt, max_files=1)
    S.ledger_stream_latest(spark, src, sink, ckpt, max_files=1)
    cols = ["dataset", "stored_at", "loaded_at", "n_loads"]
    assert_same_rows(spark_rows(spark.read.parquet(sink), cols), spark_rows(latest_loads(ledger), cols), "ledger")

    feeds = read_table(spark, data_dir("sf0.01"), "dataset_feeds")
    fsrc = os.path.join(scratch, "feeds-src")
    _land(feeds, fsrc, [F.col("feed_id") % 2 == 1, F.col("feed_id") % 2 == 0])
    fsink, fckpt = os.path.join(scratch, "feeds-sink"), os.path.join(scratch, "feeds-ckpt")
    S.feed_stream_current(spark, fsrc, fsink, fckpt, max_files=1)
    cols = ["dataset", "feed_id", "fetched_at", "published_at"]
    want = with_feed_publication(current_feed(feeds))
    assert_same_rows(spark_rows(spark.read.parquet(fsink), cols), spark_rows(want, cols), "feeds")


def test_participation_totals_stream(spark, scratch):
    parts = read_table(spark, data_dir("odd"), "participations")
    src = os.path.join(scratch, "parts-src")
    _land(parts, src, [F.col("src_row") % 3 == i for i in range(3)])
    sink, ckpt = os.path.join(scratch, "parts-sink"), os.path.join(scratch, "parts-ckpt")
    S.participation_stream_totals(spark, src, sink, ckpt, max_files=1)
    S.participation_stream_totals(spark, src, sink, ckpt, max_files=1)
    from grantflow.sources.extracts import combine_programmes, money_sum
    want = combine_programmes(parts).groupBy("frameworkProgramme", "country").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("ecContribution") > 0).alias("funded_rows"),
        money_sum("ecContribution").alias("funding"))
    cols = ["frameworkProgramme", "country", "n_rows", "funded_rows", "funding"]
    assert_same_rows(spark_rows(spark.read.parquet(sink), cols), spark_rows(want, cols), "totals")
