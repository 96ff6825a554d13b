"""RSS documents announcing new programme extracts.

Each fetched document is parsed with Spark's XML reader against a declared
schema; a document that is not well-formed XML is flagged instead of failing
the job. The announced publication time is the last item's ``pubDate`` in
document order (not necessarily the newest), as a UTC instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.functions.dates import parse_feed_time

_RSS_SCHEMA = "channel struct<item array<struct<pubDate string>>>, _corrupt_record string"


def parse_feed_xml(xml_col: str = "xml"):
    """Parsed RSS struct of an XML text column (PERMISSIVE, corrupt text kept)."""
    return F.from_xml(xml_col, _RSS_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})


def with_feed_publication(feeds: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Adds ``n_items``, ``published_at`` (last item's time) and ``well_formed``."""
    parsed = feeds.withColumn("_rss", parse_feed_xml(xml_col))
    well_formed = F.col("_rss._corrupt_record").isNull() & F.col("_rss").isNotNull()
    items = F.col("_rss.channel.item")
    n_items = F.coalesce(F.size(items), F.lit(0))
    n_items = F.when(n_items < 0, F.lit(0)).otherwise(n_items)
    last = F.when(n_items > 0, F.get(items, n_items - 1)["pubDate"])
    return (parsed.withColumn("well_formed", well_formed)
            .withColumn("n_items", F.when(well_formed, n_items).cast("int"))
            .withColumn("published_at", F.when(well_formed, parse_feed_time(last)))
            .drop("_rss"))


def feed_published_at(feeds: DataFrame) -> DataFrame:
    """One row per fetched document with its item count and announced time."""
    return with_feed_publication(feeds).select("feed_id", "dataset", "fetched_at", "n_items", "published_at",
                                               "well_formed")


def current_feed(feeds: DataFrame) -> DataFrame:
    """Per dataset, the most recently fetched document (ties: greatest feed_id)."""
    latest = feeds.groupBy("dataset").agg(
        F.max_by(F.struct("feed_id", "fetched_at", "xml"), F.struct("fetched_at", "feed_id")).alias("_f"))
    return latest.select("dataset", "_f.feed_id", "_f.fetched_at", "_f.xml")
