"""Content-addressed WARC archive of crawled pages.

An archive folder has two Parquet tables. ``payloads`` stores the bytes of each
distinct payload once, under their SHA-1 digest in base 32. ``records`` keeps
the exact WARC header of every record with its payload's digest. A page whose
payload another page already delivers becomes a ``revisit`` record. Original
records come back from a join of both tables, and every payload is checked
against its digest when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.session import work_dir
from grantflow.sources.tables import read_table

#: Digits of base 32 as Spark's ``conv`` writes them, and as WARC files write them.
_CONV_DIGITS, _WARC_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of binary data in upper-case base 32, the form of WARC digests."""
    # 5 hexadecimal digits are 20 bits, as are 4 digits of base 32.
    return F.translate(F.concat(*[F.lpad(F.conv(F.substring(F.sha1(payload), at, 5), 16, 32), 4, "0")
                                  for at in range(1, 41, 5)]), _CONV_DIGITS, _WARC_DIGITS)


def record_header(page_id: Column, url: Column, digest: Column, n_bytes: Column, refers_to: Column) -> Column:
    """The WARC header of a page, up to and with the empty line."""
    def record(page: Column) -> Column:
        return F.format_string("<urn:x-page:%s>", page.cast("string"))

    revisit = refers_to.isNotNull()
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record(page_id),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(url, "[\r\n]", "")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), digest,
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), record(refers_to), F.lit(
            "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.when(revisit, 0).otherwise(n_bytes).cast("string"),
        F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, path: str, min_payload: int = 0) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Of rows with equal payloads of at least ``min_payload`` bytes, the one with
    the largest ``page_id`` is the response that the others revisit; shorter
    payloads all stay responses. NULL html is an empty payload, a NULL url
    leaves its header line out. Rows without an id, and rows that repeat the
    response's id, count as responses of the stored payload.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("payload_digest", sha1_base32(F.col("payload")))
    # The chosen page per digest is found on narrow rows that are combined before they are shuffled.
    chosen = rows.groupBy("payload_digest").agg(F.max("page_id").alias("response_id"),
                                                F.max(F.length("payload")).cast("long").alias("payload_bytes"))
    narrow = rows.select("page_id", "url", "payload_digest").join(chosen, "payload_digest")
    refers_to = F.when((F.col("payload_bytes") >= min_payload) & (F.col("page_id") != F.col("response_id")), F.col("response_id"))
    (narrow.withColumn("refers_to", refers_to)
     .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
     .withColumn("header", record_header(F.col("page_id"), F.col("url"), F.col("payload_digest"), F.col("payload_bytes"), F.col("refers_to")))
     .select("page_id", "record_type", "refers_to", "payload_digest", "header").write.parquet(f"{path}/records"))
    # Equal digests mean equal payloads, so any copy will do, and copies are dropped before the shuffle.
    rows.select("payload_digest", "payload").dropDuplicates(["payload_digest"]).write.parquet(f"{path}/payloads")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Stored payloads with ``payload_bytes``; fails on bytes that do not match their digest."""
    stored = spark.read.parquet(f"{path}/payloads")
    digest = sha1_base32(F.col("payload"))
    return stored.select(
        F.when(digest == F.col("payload_digest"), digest).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), "payload_digest"))).alias("payload_digest"),
        "payload", F.length("payload").cast("long").alias("payload_bytes"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its type, the page it refers to, and its payload's digest and size."""
    sizes = read_payloads(spark, path).select("payload_digest", "payload_bytes")
    return (spark.read.parquet(f"{path}/records").join(sizes, "payload_digest")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "header"))


def reconstruct_records(spark: SparkSession, path: str) -> DataFrame:
    """The original WARC records: ``record`` is header, payload (none for revisits) and end; ``payload`` the page's bytes."""
    joined = spark.read.parquet(f"{path}/records").join(read_payloads(spark, path), "payload_digest")
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return joined.select("page_id", "record_type", "payload",
                         F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"))


def archived_pages_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages of a data folder and list the records read back from the archive."""
    path = work_dir(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_records(spark, path)
