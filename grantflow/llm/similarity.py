"""Exact Jaccard similarity join of documents on their sets of word n-grams.

Candidates come from partitioned sets. The universe of n-grams is hashed into
segments, their number depending on a band of set sizes. Two sets of a band that
are similar enough differ in at most ``d`` n-grams, so by the pigeonhole
principle some segments are equal, and those are indexed by hash. Short sets
have few n-grams per segment; they get half as many segments, indexed with all
their one-deletion neighbours. In the other bands the number of segments leaves
slack, and each set spends it on not indexing its smallest segments, which
would match by chance. A set below the top of its band can differ in fewer
n-grams and so leaves out more. Every candidate pair is verified on the whole texts.

Groups of copies do not turn into all their pairs. Documents with equal sets
are one node. Each indexed segment first pairs its nodes with one of them; the
verified links join nodes into components, and only nodes of a segment that are
still in different components are paired among each other, each pair once. A bit sketch of the
sets, whose differing bits never exceed the differing n-grams, rejects most of
those pairs inside the join, and a wider one, in proportion to the set, most of
the rest before any text is fetched. No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantflow.llm.words import NON_SPACE, gram_hashes, mix, row_of, text_bytes, word_hashes
from grantflow.operators.graph import connected_components
from grantflow.session import ship_package, work_dir
from grantflow.sources.tables import read_table

SKETCH_WORDS = 8
ROWS_AT_ONCE = 400
#: About how many signatures of a set are listed together.
COMPANY = 32


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of each text, and the offsets of the texts; fewer than ``n`` words count as one n-gram."""
    hashes, offsets = word_hashes(*text_bytes(column), NON_SPACE)
    rows, lengths = row_of(offsets), np.diff(offsets)
    grams = gram_hashes(hashes, n)
    inside = np.arange(len(grams)) + n <= offsets[1:][rows[:len(grams)]]
    row, gram = [rows[:len(grams)][inside]], [grams[inside]]
    for size in range(1, n):
        short = np.flatnonzero(lengths == size)
        if len(short):
            row.append(short)
            gram.append(gram_hashes(hashes, size)[offsets[short]])
    row, gram = np.concatenate(row), np.concatenate(gram)
    order = np.lexsort((gram, row))
    row, gram = row[order], gram[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
    return gram[new], np.searchsorted(row[new], np.arange(len(lengths) + 1))


def size_bands(largest: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """Bands of set sizes: the least size that can match into the band, its largest size, and the most differences."""
    below, top = 0, 1
    while below < largest:
        yield -(-percent * (below + 1) // 100), top, (100 - percent) * 2 * top // (100 + percent)
        below, top = top, max(top + 1, top * 7 // 5)


def _sums(values: np.ndarray, key: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(size, np.uint64)
    np.add.at(out, key, values)
    return out


def signatures(grams: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every indexed segment. Sets with a Jaccard similarity of ``percent`` or more share at least one."""
    sizes, spread = np.diff(offsets), mix(grams)
    rows_out, out = [], []
    for least, top, differences in size_bands(int(sizes.max(initial=0)), percent):
        rows = np.flatnonzero((sizes >= max(least, 1)) & (sizes <= top))
        if not len(rows):
            continue
        count = sizes[rows]
        element = np.repeat(offsets[rows] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        value, owner = spread[element], np.repeat(np.arange(len(rows)), count)
        neighbours = 0 < differences < 4
        spare = 0 if differences < 4 else 1 + differences // 12
        segments = differences // 2 + 1 if neighbours else differences + 1 + 2 * spare
        segment = (mix(value + np.uint64(top)) % np.uint64(segments)).astype(np.int64)
        key = owner * segments + segment
        sums = _sums(value, key, len(rows) * segments)
        name = mix(np.arange(segments, dtype=np.uint64) + np.uint64(top << 32))
        if spare:
            # What two sets leave out and the most they can differ in add up to less than all segments.
            out_of = ((segments - 1) * (100 + percent) - 2 * (100 - percent) * count) // (2 * (100 + percent))
            filled = np.bincount(key, minlength=len(sums)).reshape(len(rows), segments)
            by_size = np.arange(len(rows))[:, None] * segments + np.argsort(filled, axis=1, kind="stable")
            which = by_size[np.arange(segments) >= out_of[:, None]]
        else:
            which = np.arange(len(sums))
        rows_out.append(rows[which // segments])
        out.append(mix(sums[which] ^ name[which % segments]))
        if neighbours:
            rows_out.append(rows[owner])
            out.append(mix((sums[key] - value) ^ name[segment]))
    return (np.concatenate(rows_out), np.concatenate(out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _set_hash(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash per set; 0 for the empty set."""
    sizes = np.diff(offsets)
    return np.where(sizes > 0, mix(_sums(mix(grams), row_of(offsets), len(sizes)) + sizes.astype(np.uint64)), 0).astype(np.uint64)


def wide_sketches(grams: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Parity bits of each set, two to four per n-gram; the lowest bits of an n-gram name its place."""
    sizes = np.diff(offsets)
    width = 1 << np.maximum(3, np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64))
    ends = np.cumsum(width)
    row = row_of(offsets)
    place = (ends - width)[row] + (grams & (width[row] - 1).astype(np.uint64)).astype(np.int64)
    data = np.packbits(np.bincount(place, minlength=int(ends[-1]) if len(ends) else 0).astype(np.uint8) & 1,
                       bitorder="little").tobytes()
    return [data[(e - w) // 8:e // 8] for e, w in zip(ends.tolist(), width.tolist())]


def sketch_distance(a: bytes, b: bytes) -> int:
    """Differing bits of two wide sketches, the wider one folded to the width of the other; at most the differing n-grams."""
    short, long = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0) ^ short).sum())


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _different_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}.bits{i}").bitwiseXOR(F.col(f"{b}.bits{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))


def _with_company(segments: DataFrame) -> DataFrame:
    """Each (signature, node) with ``company``: the node's signatures near that one in order, itself included.

    A set with many signatures splits them into ranges, each half of a larger
    one, so that lists stay short. Two nodes then have a first common signature
    in every range of the one with more of them.
    """
    halvings = F.greatest(F.ceil(F.log2(F.count(F.lit(1)) / COMPANY)), F.lit(0)).cast("int")
    ranges = segments.join(segments.groupBy("node").agg(halvings.alias("halvings")), "node").withColumn(
        "range", F.when(F.col("halvings") > 0, F.expr("shiftrightunsigned(signature, 64 - halvings)")).otherwise(0))
    return (ranges.groupBy("node", "range").agg(F.sort_array(F.collect_list("signature")).alias("company"))
            .select("node", "company", F.explode("company").alias("signature")))


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the
    least ``doc_id`` reachable over links. ASCII letters are compared in lower
    case, words are what ASCII white space separates. Documents without words
    are linked with nothing; rows without an id get no row; rows with equal ids
    are one document whose sets all link it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = work_dir(spark, "similarity")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(F.col("doc_id").isNotNull())
    # Rows can share an id, so a text is found again by its id and hash.
    texts = texts.withColumn("text_hash", F.xxhash64("text"))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            grams, offsets = shingle_sets(batch.column("text"), shingle)
            odd = np.zeros((batch.num_rows, 64 * SKETCH_WORDS), np.uint8)
            np.bitwise_xor.at(odd, (row_of(offsets), (grams % np.uint64(odd.shape[1])).astype(np.int64)), 1)
            bits = np.packbits(odd, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.diff(offsets)), _signed(_set_hash(grams, offsets)),
                 pa.array(wide_sketches(grams, offsets), pa.binary()),
                 *[pa.array(np.ascontiguousarray(bits[:, i])) for i in range(SKETCH_WORDS)]],
                ["doc_id", "text_hash", "n_shingles", "node", "sketch", *[f"bits{i}" for i in range(SKETCH_WORDS)]])

    bits = [f"bits{i}" for i in range(SKETCH_WORDS)]
    (texts.mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, node long, sketch binary, "
                      + ", ".join(f"{b} long" for b in bits))
     .write.parquet(f"{path}/documents"))
    described = spark.read.parquet(f"{path}/documents")
    nodes = (described.where(F.col("n_shingles") > 0).groupBy("node")
             .agg(F.min("doc_id").alias("doc_id"), F.min_by("text_hash", "doc_id").alias("text_hash"), F.first("n_shingles").alias("n"),
                  *[F.first(b).alias(b) for b in bits]))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            grams, offsets = shingle_sets(batch.column("text"), shingle)
            row, signature = signatures(grams, offsets, percent)
            yield pa.RecordBatch.from_arrays([_signed(signature), _signed(_set_hash(grams, offsets)[row])], ["signature", "node"])

    same = Window.partitionBy("signature")
    (texts.select("text").mapInArrow(index, "signature long, node long")
     .select("*", F.min("node").over(same).alias("least"), F.max("node").over(same).alias("greatest"))
     .where(F.col("least") != F.col("greatest")).drop("greatest").write.parquet(f"{path}/shared"))
    shared = spark.read.parquet(f"{path}/shared")

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets = [shingle_sets(batch.column(c), shingle) for c in ("text_a", "text_b")]
            (a, starts_a), (b, starts_b) = sets
            both = np.array([len(np.intersect1d(a[i:j], b[k:m], assume_unique=True)) for i, j, k, m in
                             zip(starts_a, starts_a[1:], starts_b, starts_b[1:])], np.int64)
            union = np.diff(starts_a) + np.diff(starts_b) - both
            keep = pa.array(100 * both >= percent * union)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs whose wide sketches allow the similarity."""
        for batch in batches:
            n = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            away = np.array([sketch_distance(x, y) for x, y in zip(batch.column("sketch_a").to_pylist(),
                                                                   batch.column("sketch_b").to_pylist())], np.int64)
            keep = pa.array((100 + percent) * away <= (100 - percent) * n)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])

    sketches = (described.where(F.col("n_shingles") > 0).select("node", F.col("n_shingles").alias("n"), "sketch")
                .dropDuplicates(["node"]))

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs of nodes that are similar, written once."""
        (pairs.join(sketches.toDF("a", "n_a", "sketch_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b"), "b")
         .mapInArrow(near, "a long, b long").write.parquet(f"{path}/{name}-pairs"))
        pairs = spark.read.parquet(f"{path}/{name}-pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(
            nodes.select("node", "doc_id", "text_hash"), "node")
        needed = texts.join(wanted, ["doc_id", "text_hash"]).select("node", "text").dropDuplicates(["node"])
        needed.write.parquet(f"{path}/{name}-texts")
        needed = spark.read.parquet(f"{path}/{name}-texts")
        (pairs.join(needed.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
         .join(needed.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
         .mapInArrow(verify, "a long, b long").write.parquet(f"{path}/{name}-links"))
        return spark.read.parquet(f"{path}/{name}-links")

    def components(found: DataFrame) -> DataFrame:
        members = found.select(F.col("a").alias("node"), F.col("b").alias("hub")).union(found.select("b", "b")).distinct()
        return connected_components(members, "node", "hub").select("node", "component")

    def close(a: str, b: str) -> Column:
        """Sizes and sketches allow the similarity."""
        n = F.col(f"{a}.n") + F.col(f"{b}.n")
        return ((100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n"))
                & ((100 + percent) * _different_bits(a, b) <= (100 - percent) * n))

    first = shared.where(F.col("node") != F.col("least")).select(F.col("node").alias("_a"), F.col("least").alias("_b")).distinct()
    first = first.join(nodes.alias("a"), F.col("_a") == F.col("a.node")).join(nodes.alias("b"), F.col("_b") == F.col("b.node"))
    found = links(first.where(close("a", "b")).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")), "first")
    joined = nodes.join(components(found), "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_segments = (shared.select("signature", "node").distinct().join(joined.select("node", "component"), "node")
                     .select("*", F.min("component").over(same).alias("_low"), F.max("component").over(same).alias("_high"))
                     .where(F.col("_low") != F.col("_high")).select("signature", "node"))
    open_segments.write.parquet(f"{path}/open-segments")
    _with_company(spark.read.parquet(f"{path}/open-segments")).join(joined, "node").write.parquet(f"{path}/open")
    grouped = spark.read.parquet(f"{path}/open")
    a, b = grouped.alias("a"), grouped.alias("b")
    # A pair meets in many segments; it is compared in the first one only.
    once = F.get(F.array_intersect("a.company", "b.company"), F.lit(0)) == F.col("a.signature")
    second = (a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.component") < F.col("b.component"))
                     & close("a", "b") & once)
              .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    every = found.union(links(second, "second"))
    named = described.join(components(every), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.where(F.col("n_shingles") > 0).groupBy("component").agg(F.min("doc_id").alias("least"))
    per_row = named.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))
    return per_row.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id"))


def first_of_similar(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose document is the first of its group of similar ones; rows without an id stay."""
    later = (similar_documents(docs, shingle, percent).where(F.col("component_id") < F.col("doc_id"))
             .select(F.col("doc_id").alias("_later")))
    return docs.join(later, docs["doc_id"] == later["_later"], "left_anti")


def similar_documents_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents of a data folder that share 85 % of their 4-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), 4, 85)
