"""Incremental jobs on Structured Streaming.

Landed files are read as a stream (``maxFilesPerTrigger`` bounds a batch) with
progress in a checkpoint folder, so a restarted job resumes after the last
committed batch and never reads a file twice.

* ``calls_feed_stream`` keeps the incremental calls table: each batch's first
  pillar topic per ``ccm2Id`` is appended only when no earlier batch already
  holds that ID. Output is partitioned by batch ID and a re-run batch replaces
  its own partition, which makes the sink exactly-once.
* ``ledger_stream_latest``, ``feed_stream_current`` and
  ``participation_stream_totals`` are stateful streaming aggregations (state
  in the checkpoint); each batch replaces the sink with the complete result,
  which is idempotent.

Batches run in file order; the calls stream assumes pages land in page order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantflow.functions.money import clean_money
from grantflow.plans.calls import CALLS_COLUMNS, calls_with_order
from grantflow.session import checkpoint_root, table_path, work_dir
from grantflow.sources.feed import PAGES_TABLE_SCHEMA, read_call_feed
from grantflow.sources.ledger import LEDGER_SCHEMA
from grantflow.sources.rss import with_feed_publication
from grantflow.sources.snapshots import SNAPSHOT_SCHEMA
from grantflow.sources.store import is_file, path_exists, replace_partition

# The incremental calls table: the calls columns, source position and batch.
_CALLS_SINK = SNAPSHOT_SCHEMA.replace("snapshot_date date", "page_id long, pos int, batch_id long")

FEEDS_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("dataset", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("xml", T.StringType()),
])

PARTICIPATIONS_SCHEMA = T.StructType([
    T.StructField("projectID", T.LongType()), T.StructField("projectAcronym", T.StringType()),
    T.StructField("organisationID", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("shortName", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("activityType", T.StringType()), T.StructField("role", T.StringType()),
    T.StructField("SME", T.BooleanType()), T.StructField("order", T.IntegerType()),
    T.StructField("ecContribution", T.StringType()), T.StructField("netEcContribution", T.StringType()),
    T.StructField("totalCost", T.StringType()), T.StructField("programme", T.StringType()),
    T.StructField("src_row", T.LongType()),
])


def _stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """Stream the Parquet files of a landing folder (or one landed file).

    ``max_files`` caps the files per micro-batch; None takes all available.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         output_mode: str = "append", available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).outputMode(output_mode).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def calls_feed_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True):
    """Maintain the incremental calls table at ``sink`` from feed pages landing in ``source``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        firsts = calls_with_order(read_call_feed(batch))
        if path_exists(session, sink):
            earlier = (session.read.schema(_CALLS_SINK).parquet(sink).where(F.col("batch_id") < batch_id)
                       .select(F.col("ccm2Id").alias("_seen")))
            firsts = firsts.join(earlier, firsts["ccm2Id"].eqNullSafe(F.col("_seen")), "left_anti")
        replace_partition(firsts, sink, "batch_id", batch_id)

    return _run(_stream(spark, source, PAGES_TABLE_SCHEMA, max_files), merge, checkpoint,
                available_now=available_now)


def read_calls_stream(spark: SparkSession, sink: str) -> DataFrame:
    """The incremental calls table maintained by ``calls_feed_stream``."""
    return spark.read.schema(_CALLS_SINK).parquet(sink).select(*CALLS_COLUMNS)


def _replace_with(transform: Callable[[DataFrame], DataFrame], sink: str):
    def handler(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(sink)
    return handler


def ledger_stream_latest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True):
    """Per dataset, the stored publication time of its latest load, as ledger rows stream in."""
    agg = _stream(spark, source, LEDGER_SCHEMA, max_files).groupBy("dataset").agg(
        F.max_by("published_at", F.struct("loaded_at", "published_at")).alias("stored_at"),
        F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_loads"))
    return _run(agg, _replace_with(lambda b: b, sink), checkpoint, "complete", available_now)


def feed_stream_current(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True):
    """Per dataset, the announced time of its most recently fetched feed, as feeds stream in."""
    agg = _stream(spark, source, FEEDS_SCHEMA, max_files).groupBy("dataset").agg(
        F.max_by(F.struct("feed_id", "fetched_at", "xml"), F.struct("fetched_at", "feed_id")).alias("_f"))

    def current(batch: DataFrame) -> DataFrame:
        flat = batch.select("dataset", "_f.feed_id", "_f.fetched_at", "_f.xml")
        return with_feed_publication(flat).select("dataset", "feed_id", "fetched_at", "published_at")

    return _run(agg, _replace_with(current, sink), checkpoint, "complete", available_now)


def participation_stream_totals(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                max_files: int | None = None, available_now: bool = True):
    """Running rows, funded rows and funding per programme and country as extract rows stream in."""
    rows = _stream(spark, source, PARTICIPATIONS_SCHEMA, max_files).select(
        F.col("programme").alias("frameworkProgramme"), "country",
        clean_money("ecContribution").alias("ecContribution"))
    agg = rows.groupBy("frameworkProgramme", "country").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("ecContribution") > 0).alias("funded_rows"),
        F.sum("ecContribution").alias("_funding"))

    def totals(batch: DataFrame) -> DataFrame:
        return batch.select("frameworkProgramme", "country", "n_rows", "funded_rows",
                            F.coalesce("_funding", F.lit(0)).cast("decimal(30,2)").alias("funding"))

    return _run(agg, _replace_with(totals, sink), checkpoint, "complete", available_now)


def _run_over_table(spark: SparkSession, data_dir: str, table: str, job, name: str) -> DataFrame:
    checkpoint_root(spark)
    root = work_dir(spark, name)
    job(spark, table_path(data_dir, table), f"{root}/sink", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/sink")


def calls_feed_stream_at(spark, data_dir):
    """Incremental calls table over the landed feed pages."""
    return _run_over_table(spark, data_dir, "call_feed_pages", calls_feed_stream, "calls-stream").select(
        *CALLS_COLUMNS)


def ledger_stream_latest_at(spark, data_dir):
    """Streamed latest load per dataset over the landed ledger."""
    return _run_over_table(spark, data_dir, "load_ledger", ledger_stream_latest, "ledger-stream").select(
        "dataset", "stored_at", "loaded_at", "n_loads")


def feed_stream_current_at(spark, data_dir):
    """Streamed current announcement per dataset over the landed feeds."""
    return _run_over_table(spark, data_dir, "dataset_feeds", feed_stream_current, "feed-stream").select(
        "dataset", "feed_id", "fetched_at", "published_at")


def participation_stream_totals_at(spark, data_dir):
    """Streamed totals per programme and country over the landed extract rows."""
    return _run_over_table(spark, data_dir, "participations", participation_stream_totals,
                           "totals-stream").select("frameworkProgramme", "country", "n_rows", "funded_rows",
                                                   "funding")
