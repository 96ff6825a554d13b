"""Funding-call feed pages: JSON parsing with a declared schema.

A landed page is a JSON document ``{"fundingData": {"GrantTenderObj": [...]}}``.
Pages are parsed with a fixed schema (no inference pass over the data); a page
that is not valid JSON is kept aside with its page ID and file name instead of
failing the job. Topics keep their source position (page, array index).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantflow.operators.ordering import positions

_ABBREV = T.StructType([T.StructField("abbreviation", T.StringType())])
_DIVISION = T.StructType([T.StructField("abbreviation", T.StringType()),
                          T.StructField("description", T.StringType())])

TOPIC_SCHEMA = T.StructType([
    T.StructField("ccm2Id", T.LongType()),
    T.StructField("identifier", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("callIdentifier", T.StringType()),
    T.StructField("callTitle", T.StringType()),
    T.StructField("plannedOpeningDateLong", T.LongType()),
    T.StructField("publicationDateLong", T.LongType()),
    T.StructField("deadlineDatesLong", T.ArrayType(T.LongType())),
    T.StructField("programmeDivision", T.ArrayType(_DIVISION)),
    T.StructField("topicActions", T.ArrayType(_ABBREV)),
    T.StructField("status", _ABBREV),
    T.StructField("sumbissionProcedure", _ABBREV),
])

# A body is parsed inside an envelope: only a single, complete document lets the parser reach ``end``
# with one element in ``pages``. Parsed on its own, text after the document would go unnoticed.
PAGE_SCHEMA = T.StructType([
    T.StructField("pages", T.ArrayType(T.StructType([
        T.StructField("fundingData", T.StructType([
            T.StructField("GrantTenderObj", T.ArrayType(TOPIC_SCHEMA))]))]))),
    T.StructField("end", T.BooleanType()),
])

# Spark also reads single quotes and numbers like NaN unless told otherwise; neither is JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PAGES_TABLE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("feed_file", T.StringType()),
    T.StructField("body", T.StringType()),
])

TOPIC_COLUMNS = ["page_id", "pos", "ccm2Id", "identifier", "title", "callIdentifier", "callTitle",
                 "plannedOpeningDateLong", "publicationDateLong", "deadlineDatesLong",
                 "division_abbrevs", "division_descs", "action_abbrevs", "status", "sumbissionProcedure"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with the parsed document ``doc`` and ``parsable`` (the body is one valid JSON document).

    Empty bodies, truncated documents, several documents and text around a
    document are not valid; ``null``, arrays and plain values are, but hold no topics.
    """
    envelope = F.from_json(F.concat(F.lit('{"pages":['), "body", F.lit('],"end":true}')), PAGE_SCHEMA, _STRICT)
    parsed = pages.select("page_id", "feed_file", envelope.alias("_json"),
                          F.when(~F.col("body").rlike(r"\A\s*\{"), F.try_parse_json(
                              F.concat(F.lit("[["), "body", F.lit("]]")))).isNotNull().alias("_no_object"))
    ended = F.coalesce(F.col("_json.end"), F.lit(False))
    single = ended & (F.coalesce(F.size("_json.pages"), F.lit(-1)) == 1)
    return parsed.select("page_id", "feed_file", F.when(single, F.get("_json.pages", F.lit(0))).alias("doc"),
                         (single | (ended & F.col("_json.pages").isNull() & F.col("_no_object"))).alias("parsable"))


def unparsable_pages(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Pages whose body is not valid JSON: page_id and feed_file.

    ``parsed`` may pass the already parsed pages (``parse_pages``) to reuse them.
    """
    parsed = parse_pages(pages) if parsed is None else parsed
    return parsed.where(~F.col("parsable")).select("page_id", "feed_file")


def topics_of(parsed: DataFrame) -> DataFrame:
    """Topic records of parsed pages (``parse_pages``), one row per array element."""
    # A page that is not valid JSON has no topic array. The outer explode plus a filter on the
    # generated position drops such pages without a filter on the parsed document, which the
    # optimizer would evaluate as a second JSON parse of every page.
    topics = (parsed.select("page_id", F.posexplode_outer("doc.fundingData.GrantTenderObj").alias("pos", "t"))
              .where(F.col("pos").isNotNull()))
    t = F.col("t")
    return topics.select(
        "page_id", F.col("pos").cast("int").alias("pos"),
        t["ccm2Id"].alias("ccm2Id"), t["identifier"].alias("identifier"), t["title"].alias("title"),
        t["callIdentifier"].alias("callIdentifier"), t["callTitle"].alias("callTitle"),
        t["plannedOpeningDateLong"].alias("plannedOpeningDateLong"),
        t["publicationDateLong"].alias("publicationDateLong"),
        t["deadlineDatesLong"].alias("deadlineDatesLong"),
        F.transform(t["programmeDivision"], lambda d: d["abbreviation"]).alias("division_abbrevs"),
        F.transform(t["programmeDivision"], lambda d: d["description"]).alias("division_descs"),
        F.transform(t["topicActions"], lambda a: a["abbreviation"]).alias("action_abbrevs"),
        t["status"]["abbreviation"].alias("status"),
        t["sumbissionProcedure"]["abbreviation"].alias("sumbissionProcedure"),
    )


def read_call_feed(pages: DataFrame) -> DataFrame:
    """One row per topic record of every parsable page, with its position.

    Columns carry the topic fields unchanged; nested objects are reduced to
    their abbreviation (or description) arrays. Repeated topics are all kept.
    """
    return topics_of(parse_pages(pages))


def flatten_topics(topics: DataFrame) -> DataFrame:
    """Flat, positional view: nested abbreviations and the first two divisions.

    Names follow the dotted field paths with dots as underscores.
    """
    cols = [F.col("page_id"), F.col("pos"), F.col("ccm2Id"),
            F.col("status").alias("status_abbreviation"),
            F.col("sumbissionProcedure").alias("sumbissionProcedure_abbreviation")]
    for i in (0, 1):
        cols.append(F.get("division_abbrevs", i).alias(f"programmeDivision_abbreviation_{i}"))
        cols.append(F.get("division_descs", i).alias(f"programmeDivision_description_{i}"))
    return topics.select(*cols)


def topic_actions(topics: DataFrame) -> DataFrame:
    """One row per type of action of each topic; none gives one NULL row."""
    exploded = topics.select("page_id", "pos", "ccm2Id",
                             F.posexplode_outer("action_abbrevs").alias("action_pos", "abbreviation"))
    return exploded.select("page_id", "pos", "ccm2Id", F.col("action_pos").cast("int").alias("action_pos"),
                           "abbreviation")


def pages_from_files(spark, paths: str | list[str]) -> DataFrame:
    """Landed feed files (one JSON document each) as feed page rows.

    Each file becomes one row (page_id, fetched_at, feed_file, body); page IDs
    follow the file paths in sorted order, and ``fetched_at`` is the file's
    modification time. Paths are numbered with a distributed position, so a
    landing of very many files is not ranked in one task.
    """
    files = (spark.read.text(paths, wholetext=True)
             .select(F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_modification_time").alias("fetched_at"),
                     F.col("_metadata.file_name").alias("feed_file"), F.col("value").alias("body")))
    ranks = positions(files.select("_path").distinct(), [], [F.asc("_path")], "page_id")
    return files.join(ranks, "_path").select(F.col("page_id").cast("bigint").alias("page_id"), "fetched_at",
                                             "feed_file", "body")
