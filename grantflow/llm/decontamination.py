"""Benchmark decontamination by winnowed fingerprints.

A benchmark item counts as leaked where a document repeats ``window`` (13)
consecutive words of it, or the whole item if it has fewer. Documents and items
are reduced to winnowed fingerprints: the least hash of a run of ``GRAM`` words
in every stretch of ``window`` words. Two texts that share a full window share
its fingerprint, so a join on fingerprints misses none. Each fingerprint keeps
the hashes of the words around it, and a joined pair is extended to both sides
to the exact shared words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.llm.words import ALPHANUMERIC, gram_hashes, mix, row_of, text_bytes, word_hashes
from grantflow.session import ship_package
from grantflow.sources.tables import read_table

WINDOW = 13
GRAM = 5
SLOT_BITS = 24
_PRINTS = "key long, place int, size int, around binary"
_HITS = "first int, last int"


def winnow(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Places of the least hash in every run of ``width`` hashes of a row; of equal ones the last."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    inside = np.zeros(n, bool)
    for a, z in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if z - a >= width:
            inside[a:z - width + 1] = True
    views = np.lib.stride_tricks.sliding_window_view(hashes, width)
    found = []
    for at in range(0, n, 1 << 16):
        starts = at + np.flatnonzero(inside[at:at + (1 << 16)])
        if len(starts):
            found.append(np.unique(starts + width - 1 - views[starts, ::-1].argmin(axis=1)))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def fingerprints(hashes: np.ndarray, offsets: np.ndarray, window: int, short: Iterable[int] = (),
                 whole: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, place, size and key of the fingerprints of all rows.

    Size 0 marks a winnowed fingerprint. For items of fewer than ``window``
    words, the key is the hash of the whole item and the size its word count:
    ``whole`` takes such rows themselves, ``short`` names the sizes to look for
    at every place.
    """
    rows = row_of(offsets)
    gram = min(GRAM, window)
    grams = gram_hashes(hashes, gram)
    ends = np.maximum(offsets[1:] - gram + 1, offsets[:-1])
    # Runs that cross into the next row are cut off before winnowing.
    keep = np.arange(len(grams)) < ends[rows[:len(grams)]] if len(grams) else np.zeros(0, bool)
    own = np.concatenate([[0], np.cumsum(ends - offsets[:-1])])
    at = np.flatnonzero(keep)[winnow(grams[keep], own, window - gram + 1)]
    found = [(rows[at], at - offsets[rows[at]], np.zeros(len(at), np.int64), grams[at])]
    lengths = np.diff(offsets)
    for size in sorted(set(lengths[(lengths > 0) & (lengths < window)].tolist()) if whole else set(short)):
        all_runs = gram_hashes(hashes, size)
        if whole:
            at = offsets[:-1][lengths == size]
        else:
            at = np.flatnonzero(np.arange(len(all_runs)) + size <= offsets[1:][rows[:len(all_runs)]])
        found.append((rows[at], at - offsets[rows[at]], np.full(len(at), size), mix(all_runs[at] + np.uint64(size))))
    return tuple(np.concatenate(c) for c in zip(*found))


def _around(hashes: np.ndarray, offsets: np.ndarray, row: np.ndarray, place: np.ndarray, window: int) -> list[bytes]:
    """Word hashes from ``window`` - GRAM before to ``window`` after each place; 0 outside the row."""
    reach = np.arange(GRAM - window, window)
    index = (offsets[row] + place)[:, None] + reach
    outside = (index < offsets[row][:, None]) | (index >= offsets[row + 1][:, None])
    values = hashes[np.clip(index, 0, max(len(hashes) - 1, 0))]
    values[outside] = 0
    return [v.tobytes() for v in values]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def benchmark_fingerprints(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Fingerprints of distinct item texts; ``text_id`` stands for all items with the same words."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = word_hashes(*text_bytes(batch.column("text")), ALPHANUMERIC)
            row, place, size, key = fingerprints(hashes, offsets, window, whole=True)
            texts = np.array([int(gram_hashes(hashes[a:z], z - a)[0]) if z > a else 0
                              for a, z in zip(offsets[:-1], offsets[1:])], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(row)), _signed(texts[row]), _signed(key), pa.array(place, pa.int32()),
                 pa.array(size, pa.int32()), pa.array(_around(hashes, offsets, row, place, window), pa.binary())],
                ["item_id", "text_id", "key", "place", "size", "around"])

    ship_package(items.sparkSession)
    return (items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
            .mapInArrow(read, f"item_id string, text_id long, {_PRINTS}"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark words found in each document.

    Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    leaked window), ``n_items``, ``items_sha256`` (of the sorted, comma-joined
    item ids) and ``contaminated`` (at least one word and 5 % of the words hit).
    Texts without words, NULL ones included, hit nothing; items without an id
    count for the words but not for the items. Rows with equal ids are one document.
    """
    prints = benchmark_fingerprints(items, window)
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS) + 1
    # A bitmap of fixed size (2 MB at most) tells most documents' fingerprints apart from the benchmark's.
    found = (prints.groupBy(F.call_function("bitmap_bucket_number", slot).alias("bucket"))
             .agg(F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", slot)).alias("bits"),
                  F.collect_set("size").alias("sizes")).collect())
    bitmap = np.zeros(1 << (SLOT_BITS - 3), np.uint8)
    for r in found:
        bits = np.frombuffer(r["bits"], np.uint8)
        bitmap[(r["bucket"] - 1) * len(bits):][:len(bits)] = bits
    short = sorted({s for r in found for s in r["sizes"]} - {0})
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(a, 1000) for b in batches for a in range(0, b.num_rows, 1000)):
            hashes, offsets = word_hashes(*text_bytes(batch.column("text")), ALPHANUMERIC)
            row, place, size, key = fingerprints(hashes, offsets, window, short)
            slots = key >> np.uint64(64 - SLOT_BITS)
            likely = np.flatnonzero(shared.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1)
            row, place, size, key = row[likely], place[likely], size[likely], key[likely]
            n, none = batch.num_rows, pa.nulls
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([ids, ids.take(pa.array(row))]),
                 pa.concat_arrays([pa.array(np.diff(offsets)), none(len(row), pa.int64())]),
                 pa.concat_arrays([none(n, pa.int64()), _signed(key)]),
                 pa.concat_arrays([none(n, pa.int32()), pa.array(place, pa.int32())]),
                 pa.concat_arrays([none(n, pa.int32()), pa.array(size, pa.int32())]),
                 pa.concat_arrays([none(n, pa.binary()), pa.array(_around(hashes, offsets, row, place, window), pa.binary())])],
                ["doc_id", "n_words", "key", "place", "size", "around"])

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lengthen each pair of equal fingerprints to both sides; keep what reaches a full window."""
        for batch in batches:
            place, size = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("place", "size"))
            known = batch.column("text_id").is_valid().to_numpy(zero_copy_only=False)
            first, last = place.copy(), place.copy()
            hit = np.zeros(len(place), bool)
            rows = np.flatnonzero(known)
            if len(rows):
                mine, other = (np.frombuffer(b"".join(batch.column(c).take(pa.array(rows)).to_pylist()), np.uint64)
                               .reshape(len(rows), -1) for c in ("around", "item_around"))
                same = (mine == other) & (mine != 0)
                middle = window - GRAM
                before = np.cumprod(same[:, :middle][:, ::-1], axis=1).sum(axis=1)
                after = np.cumprod(same[:, middle:], axis=1).sum(axis=1)
                whole = size[rows] > 0
                before = np.where(whole, 0, before)
                needed = np.where(whole, size[rows], window)
                hit[rows] = before + after >= needed
                first[rows] -= before
                last[rows] += np.where(whole, size[rows], after)
            keep = np.flatnonzero(hit | batch.column("n_words").is_valid().to_numpy(zero_copy_only=False))
            taken = batch.take(pa.array(keep))
            blank = ~hit[keep]
            yield pa.RecordBatch.from_arrays(
                [taken.column("doc_id"), taken.column("n_words"), taken.column("text_id"),
                 pa.array(first[keep].astype(np.int32), mask=blank), pa.array(last[keep].astype(np.int32), mask=blank)],
                ["doc_id", "n_words", "text_id", "first", "last"])

    ship_package(docs.sparkSession)
    candidates = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                  .mapInArrow(read, f"doc_id long, n_words long, {_PRINTS}"))
    known = prints.select("text_id", "key", F.col("size").alias("item_size"), F.col("around").alias("item_around")).distinct()
    spans = (candidates.join(known, (candidates["key"] == known["key"]) & (F.col("size") == F.col("item_size")), "left")
             .select("doc_id", "n_words", "place", F.coalesce("size", F.lit(0)).alias("size"), "around", "text_id", "item_around")
             .withColumn("place", F.coalesce("place", F.lit(0)))
             .mapInArrow(extend, f"doc_id long, n_words long, text_id long, {_HITS}"))
    per_text = spans.groupBy("doc_id", "text_id").agg(
        F.max("n_words").alias("n_words"), F.collect_set(F.when(F.col("first").isNotNull(), F.struct("first", "last"))).alias("spans"))
    names = prints.select("text_id", "item_id").distinct()
    per_item = (per_text.join(names, "text_id", "left").groupBy("doc_id")
                .agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_set("spans")).alias("spans"),
                     F.array_sort(F.collect_set("item_id")).alias("items")))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"], done["end"]))).alias("n"),
            F.greatest(done["end"], s["last"]).alias("end")))["n"].cast("long")
    return per_item.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns; rows without an id stay."""
    bad = contamination(docs, items, window).where("contaminated").select(F.col("doc_id").alias("_leaked"))
    return docs.join(bad, docs["doc_id"] == bad["_leaked"], "left_anti")


def contamination_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words found in each document of a data folder."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
