"""Best-fit-decreasing packing of tokenised documents into fixed-size training sequences.

Best-fit decreasing takes the longest piece first and puts it into the fullest
sequence that still has room. The outcome depends on lengths only, so the whole
corpus is packed from its length histogram (at most ``capacity`` rows): equal
pieces are placed in runs, and a segment tree over the remaining capacities
gives the tightest open sequences for each run in logarithmic time. Spark
tokenises, counts lengths, numbers the pieces of each length and looks their
places up in the resulting plan. A packing of all documents at once leaves
fewer gaps than packings per partition, at any size.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantflow.llm.tokens import encoder, tokenizer_file
from grantflow.session import ship_package, work_dir
from grantflow.sources.tables import read_table

SEQUENCE_TOKENS = 2048
ROWS_AT_ONCE = 500
PLAN_SCHEMA = "length long, first_rank long, last_rank long, first_sequence long, first_offset long, per_sequence long"


class OpenCapacities:
    """Segment tree over remaining capacities: which hold open sequences, and the least one from a bound up."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = bytearray(2 * self._leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        node = self._leaves + capacity
        self._any[node] = is_open
        while node > 1:
            node //= 2
            self._any[node] = self._any[2 * node] | self._any[2 * node + 1]

    def tightest(self, needed: int) -> int | None:
        """The least capacity >= ``needed`` with an open sequence."""
        node = self._leaves + needed
        if self._any[node]:
            return needed
        while node > 1:
            if node % 2 == 0 and self._any[node + 1]:
                node += 1
                while node < self._leaves:
                    node = 2 * node + (not self._any[2 * node])
                return node - self._leaves
            node //= 2
        return None


def packing_plan(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as rows of PLAN_SCHEMA.

    The pieces of a length with rank ``first_rank`` to ``last_rank`` go into
    consecutive sequences from ``first_sequence``, ``per_sequence`` into each,
    the first one of a sequence at ``first_offset``.
    """
    tree = OpenCapacities(capacity)
    open_runs: dict[int, deque[tuple[int, int]]] = {}
    sequences = 0

    def leave_open(remaining: int, first: int, count: int) -> None:
        if count and remaining:
            open_runs.setdefault(remaining, deque()).append((first, count))
            tree.set(remaining, True)

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                per = room // length
                first, count = sequences, -(-(total - rank) // per)
                sequences += count
            else:
                per = room // length
                first, count = open_runs[room].popleft()
            used = min(count, -(-(total - rank) // per))
            placed = min(total - rank, used * per)
            yield length, rank, rank + placed - 1, first, capacity - room, per
            full, rest = divmod(placed, per)
            leave_open(room - per * length, first, full)
            leave_open(room - rest * length, first + full, 1 if rest else 0)
            leave_open(room, first + used, count - used)
            if room in open_runs and not open_runs[room]:
                tree.set(room, False)
            rank += placed


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a column ``length`` (1 to ``capacity``).

    Sequences are numbered from 0 without gaps; within one, pieces follow each
    other from offset 0. Rows without a length or longer than ``capacity`` are
    an error; an empty table gives an empty one. Equal rows are packed each on
    its own.
    """
    spark = pieces.sparkSession
    path = work_dir(spark, "packing")
    # Ranks need fixed partitions, so the pieces are written once; a lost executor repeats only its own tasks.
    pieces.withColumn("_part", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    in_part = stored.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["length"]: r["n"] for r in in_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"piece lengths must be between 1 and {capacity}")
    plan = spark.createDataFrame(list(packing_plan(counts, capacity)), PLAN_SCHEMA)
    before = in_part.select("length", "_part", (F.sum("_n").over(
        Window.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_before"))
    ranked = (stored.withColumn("_local", F.row_number().over(
        Window.partitionBy("length", "_part").orderBy(F.lit(0))) - 1)
        .join(before, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_local")))
    at = F.col("_rank") - F.col("first_rank")
    # The plan has a few rows per possible length whatever the corpus size.
    found = ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")),
                        (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("first_rank"),
                                                                                       F.col("last_rank")))
    return found.select(*[F.col(c) for c in pieces.columns],
                        (F.col("first_sequence") + F.floor(at / F.col("per_sequence"))).cast("long").alias("sequence_id"),
                        (F.col("first_offset") + at % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Tokenise ``text`` per ``doc_id``, add ``end_id``, and cut what exceeds ``capacity``.

    One row per piece: ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` over little-endian 32-bit ids and, with
    ``keep_ids``, the ids themselves in that form. NULL and empty texts give a
    piece with ``end_id`` alone. Other columns are left out.
    """
    ship_package(docs.sparkSession)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids binary" if keep_ids else "")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in (b.slice(a, ROWS_AT_ONCE) for b in batches for a in range(0, b.num_rows, ROWS_AT_ONCE)):
            ids, ends = encode(batch.column("text"))
            data, starts = ids.tobytes(), ends[:-1]
            lengths = np.diff(ends) + 1
            pieces = -(-lengths // capacity)
            row = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(lengths[row] - start, capacity)
            last = start + length == lengths[row]
            end = np.array([end_id], "<u4").tobytes()
            first = starts[row] + start
            parts = [data[4 * a:4 * (a + n - z)] + end * z for a, n, z in zip(first.tolist(), length.tolist(), last.tolist())]
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                       pa.array(length), pa.array([zlib.crc32(p) for p in parts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + ([pa.array(parts, pa.binary())] if keep_ids else []),
                                             ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def packed_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack documents: one row per piece with its sequence and place there."""
    return pack(token_pieces(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), capacity), capacity)


def packed_documents_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents of a data folder into sequences of 2048 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"))
