"""Removal of repeated passages by winnowing, within lines and across them.

Passages rarely begin and end with a line, so texts are compared word by word.
Every word has a code, and in each window of words the place of the least code
is selected. The stretch of half of ``min_words`` words from there on is a
fingerprint. Selection depends on the window's words alone, so two equal
passages of ``min_words`` words always share a fingerprint.
Each fingerprint is compared with its first position in the corpus. Fingerprints
next to each other that stood next to each other there make a run, both ends of a run are
extended by comparing the words around the two positions, and runs of
``min_words`` words or more are cut.

Everything is DataFrame operations, so the work stays inside the JVM, and no
pairs are formed. Words are coded once: fingerprints and the comparison of ends
read the same shuffled codes.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantflow.sources.tables import read_table

MIN_WORDS = 50
_WHITE = " \t\n\x0b\f\r"
# A twelfth of all codes lie below.
_LOW = -(1 << 31) + (1 << 32) // 12


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it for every element of an array."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _fingerprint_words(min_words: int) -> int:
    """Words in a fingerprint: half of a passage, so that the other half is left for the window."""
    return max(1, min_words // 2)


def word_codes(text: Column) -> Column:
    """A number for each word of ``text``, the same for ASCII letters of either case."""
    def code(word: Column) -> Column:
        ascii_only = F.octet_length(word) == F.char_length(word)
        return F.hash(F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase)))

    return F.transform(F.split(F.btrim(text, F.lit(_WHITE)), r"\s+"), code)


def _selected(codes: Column, length: int, width: int) -> Column:
    """Places of the least code in every ``width`` places from which ``length`` words follow.

    All codes below ``_LOW`` are selected. That includes the least one of each window that
    has any, so only windows without them are looked at one by one.
    """
    def least(start: Column) -> Column:
        return _let(F.slice(codes, start + 1, F.lit(width)), lambda w: (start + F.array_position(w, F.array_min(w)) - 1).cast("int"))

    end = F.size(codes) - length + 1
    low = F.filter(F.sequence(F.lit(0), end - 1), lambda i: F.get(codes, i) < _LOW)

    def between(low: Column) -> Column:
        edges = F.concat(F.array(F.lit(-1)), low, F.array(end))
        starts = _let(edges, lambda e: F.filter(F.transform(e, lambda a, i: F.struct((a + 1).alias("first"), (F.get(e, i + 1) - width).alias("last"))),
                                                lambda s: s["last"] >= s["first"]))
        return F.array_distinct(F.flatten(F.transform(starts, lambda s: F.transform(F.sequence(s["first"], s["last"]), least))))

    return _let(low, lambda low: F.concat(low, between(low)))


def fingerprints(coded: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Selected positions ``at`` (in words, from 0) of ``coded`` texts (``doc_id``, ``text_hash``, ``codes``) with their fingerprints."""
    length = _fingerprint_words(min_words)

    def found(codes: Column) -> Column:
        return F.transform(_selected(codes, length, min_words - length + 1), lambda at: F.struct(
            at.alias("at"), F.xxhash64(*[F.get(codes, at + i) for i in range(length)]).alias("fingerprint")))

    # Arrays read from a shuffle are copied whole by each slice, those made by transform are not.
    found = F.when(F.size("codes") >= min_words, _let(F.transform("codes", lambda code: code), found))
    return coded.select("doc_id", "text_hash", F.explode(found).alias("f")).select("doc_id", "text_hash", "f.at", "f.fingerprint")


def _agreeing(a: Column, b: Column) -> Column:
    """How many codes two arrays have in common at their beginnings."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def _identified(docs: DataFrame) -> list[Column]:
    """Number and text hash that tell documents apart; those without an id get the least number."""
    return [F.coalesce(docs["doc_id"].cast("long"), F.lit(-1 << 63)).alias("doc_id"), F.hash(docs["text"]).alias("text_hash")]


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages to remove: per document the ``runs`` of words, from ``first`` up to and without ``last``."""
    length = _fingerprint_words(min_words)
    reach = min_words - length
    coded = (docs.where(F.col("text").rlike(r"\S")).select(*_identified(docs), word_codes(F.col("text").cast("string")).alias("codes"))
             .repartition("doc_id", "text_hash"))
    found = fingerprints(coded, min_words).repartition("fingerprint").select(F.struct("doc_id", "text_hash", "at").alias("place"), "fingerprint")
    marks = (found.withColumn("source", F.min("place").over(Window.partitionBy("fingerprint"))).where(F.col("place") > F.col("source"))
             .groupBy("place.doc_id", "place.text_hash")
             .agg(F.array_sort(F.collect_set(F.struct("place.at", "source"))).alias("marks")))

    def apart(a: Column, b: Column) -> Column:
        # Within one passage, the next fingerprint follows without a gap, and as far on in the earlier text.
        # Where one word is repeated, all its fingerprints are the same and have one earlier place.
        step, before, after = b["at"] - a["at"], a["source"], b["source"]
        together = ((step <= length) & after["at"].isin(before["at"] + step, before["at"])
                    & (after["doc_id"] == before["doc_id"]) & (after["text_hash"] == before["text_hash"]))
        return ~F.coalesce(together, F.lit(False))

    firsts = F.filter("marks", lambda m, i: apart(F.get("marks", i - 1), m))
    lasts = F.filter("marks", lambda m, i: apart(m, F.get("marks", i + 1)))
    runs = (marks.select("doc_id", "text_hash", F.explode(F.arrays_zip(firsts.alias("first"), lasts.alias("last"))).alias("r"))
            .select(F.struct("doc_id", "text_hash", F.col("r.first.at").alias("first"), (F.col("r.last.at") + length).alias("last")).alias("run"),
                    F.col("r.first.source").alias("first_source"), F.col("r.last.source").alias("last_source")))
    # The words around both ends of a run, and around the same places in the earlier texts.
    own = F.struct("run.doc_id", "run.text_hash", F.col("run.first").alias("at"))
    own_last = F.struct("run.doc_id", "run.text_hash", (F.col("run.last") - length).alias("at"))
    places = [("own_before", own), ("before", F.col("first_source")), ("own_after", own_last), ("after", F.col("last_source"))]
    asked = runs.select("run", F.explode(F.array(*[F.struct(F.lit(name).alias("role"), place.alias("place")) for name, place in places])).alias("a"))
    asked = asked.select("run", "a.role", "a.place.doc_id", "a.place.text_hash", "a.place.at")
    # Words before a run are compared from the run outwards.
    around = F.when(F.col("role").endswith("before"),
                    F.reverse(F.slice("codes", F.greatest(F.col("at") - reach, F.lit(0)) + 1, F.least(F.col("at"), F.lit(reach))))
                    ).otherwise(F.slice("codes", F.col("at") + length + 1, F.lit(reach)))
    ends = (asked.join(coded.dropDuplicates(["doc_id", "text_hash"]), ["doc_id", "text_hash"]).select("run", "role", around.alias("around")).groupBy("run")
            .agg(*[F.max(F.when(F.col("role") == name, F.col("around"))).alias(name) for name, _ in places]))
    return (ends.select("run.doc_id", "run.text_hash",
                        (F.col("run.first") - _agreeing(F.col("own_before"), F.col("before"))).alias("first"),
                        (F.col("run.last") + _agreeing(F.col("own_after"), F.col("after"))).alias("last"))
            .where(F.col("last") - F.col("first") >= min_words)
            # Runs may overlap; their ends must ascend.
            .withColumn("last", F.max("last").over(Window.partitionBy("doc_id", "text_hash").orderBy("first", "last")))
            .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs")))


def _without(pieces: Column, runs: Column) -> Column:
    """The elements of ``pieces`` outside all runs; the runs' ends ascend."""
    def gap(i: Column) -> Column:
        begin = F.coalesce(F.get(runs, i - 1)["last"], F.lit(0))
        end = F.coalesce(F.get(runs, i)["first"], F.size(pieces))
        return F.slice(pieces, begin + 1, F.greatest(end - begin, F.lit(0)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), gap))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with passages that stood earlier cut from ``text``, and ``n_removed``, the number of words cut.

    Of equal passages of at least ``min_words`` words the one in the document
    with the least ``doc_id`` stays, or the first within a document; documents
    without an id come first. Passages are judged on the input, and white space
    behind a removed word goes with it. The case of ASCII letters does not matter.
    A fingerprint is compared with its first position only. If just a shorter piece
    of a passage stood there, words at the passage's ends can stay, and a passage
    of less than twice ``min_words`` words can stay whole. Texts without such passages stay as
    they are, NULL stays NULL, and rows that repeat id and text count as one
    document. All other columns are kept; ``n_removed`` is replaced.
    """
    runs = repeated_passages(docs, min_words).toDF("_doc", "_hash", "_runs")
    doc_id, text_hash = _identified(docs)
    joined = docs.drop("n_removed").join(runs, (doc_id == F.col("_doc")) & (text_hash == F.col("_hash")), "left")
    pieces = F.split(F.btrim("text", F.lit(_WHITE)), r"(?<=\s)(?=\S)")
    cut = _let(pieces, lambda p: _let(_without(p, F.col("_runs")), lambda kept: F.struct(
        F.array_join(kept, "").alias("text"), (F.size(p) - F.size(kept)).alias("n_removed"))))
    columns = [c for c in docs.columns if c != "n_removed"]
    return (joined.withColumn("_cut", F.when(F.col("_runs").isNotNull(), cut))
            .select(*[F.coalesce("_cut.text", "text").alias("text") if c == "text" else F.col(c) for c in columns],
                    F.coalesce("_cut.n_removed", F.lit(0)).alias("n_removed")))


def passages_deduplicated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder without passages of 50 words and more that stood earlier."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))
