"""Compressed token files: static range asymmetric numeral coding of token ids.

A corpus is stored as segments in document order. A segment has one frequency
table, shared by its blocks, and is coded with many interleaved coder states
(lanes), so numpy advances all lanes at once. Each block starts from its own
lane states and has a checksum, and blocks keep checkpoints of the states, so
that any worker can decode a block, or a part of one, without what precedes it.
Segments are rows of a Parquet folder: Spark commits them task by task, and a
lost executor costs only its unfinished segments.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantflow.llm.tokens import encoder, tokenizer_file
from grantflow.session import ship_package, work_dir
from grantflow.sources.tables import read_table

LANES = 4096
BLOCK_TOKENS = 1 << 20
CHECKPOINT_STEPS = 128
SEGMENT_TOKENS = 1 << 22
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
BLOCK = "n_tokens int, words binary, states binary, at array<int>, crc32 long"
SEGMENT_SCHEMA = ("part int, segment int, n_tokens long, scale int, symbols binary, frequencies binary, "
                  f"doc_ids array<long>, doc_tokens array<int>, blocks array<struct<{BLOCK.replace(' ', ':', 1).replace(', ', ',')}>>")


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct ids, their scaled frequencies (at least 1 each), and the binary logarithm of the frequencies' sum."""
    symbols, counts = np.unique(ids, return_counts=True)
    scale = max(16, int(4 * len(symbols)).bit_length())
    spare = (1 << scale) - len(symbols)
    scaled = 1 + (counts / counts.sum() * spare).astype(np.int64)
    scaled[np.argmax(scaled)] += (1 << scale) - scaled.sum()
    return symbols.astype("<u4"), scaled.astype("<u4"), scale


class Coder:
    """Encodes and decodes blocks under one frequency table."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray, scale: int):
        self.symbols, self.scale = symbols, np.uint64(scale)
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.cumsum(self.frequency) - self.frequency
        self._limit = self.frequency << np.uint64(63 - scale)
        self._total = np.uint64(1 << scale)
        self._slots: np.ndarray | None = None

    def encode(self, ids: np.ndarray, lanes: int = LANES) -> dict:
        """A block of ids. Lane j codes ids j, j + lanes, ...; decoding runs forwards, so coding runs backwards."""
        lookup = np.zeros(int(self.symbols[-1]) + 1, np.uint32)
        lookup[self.symbols] = np.arange(len(self.symbols))
        index = lookup[ids]
        state = np.full(lanes, _LOW, np.uint64)
        words: list[np.ndarray] = []
        written, saved = 0, []
        steps = -(-len(ids) // lanes)
        for step in range(steps - 1, -1, -1):
            code = index[step * lanes:(step + 1) * lanes]
            x = state[:len(code)]
            over = x >= self._limit[code]
            if over.any():
                words.append(x[over].astype("<u4"))
                written += len(words[-1])
                x[over] >>= _WORD
            frequency = self.frequency[code]
            quotient = x // frequency
            x += quotient * (self._total - frequency) + self.start[code]
            if step % CHECKPOINT_STEPS == 0:
                saved.append((written, state.copy()))
        saved.reverse()
        return {"n_tokens": len(ids), "words": b"".join(w.tobytes() for w in reversed(words)),
                "states": b"".join(s.astype("<u8").tobytes() for _, s in saved),
                "at": [written - w for w, _ in saved], "crc32": zlib.crc32(ids.astype("<u4").tobytes())}

    def decode(self, block: dict, lanes: int = LANES, checkpoint: int | None = None) -> np.ndarray:
        """All ids of a block, checked against its checksum, or those from one checkpoint to the next."""
        if self._slots is None:
            self._slots = np.repeat(np.arange(len(self.symbols), dtype=np.uint32), self.frequency.astype(np.int64))
        words = np.frombuffer(block["words"], "<u4")
        states = np.frombuffer(block["states"], "<u8").reshape(-1, lanes)
        first = checkpoint or 0
        state, at = states[first].copy() if len(states) else None, block["at"][first] if len(states) else 0
        begin = first * CHECKPOINT_STEPS * lanes
        end = block["n_tokens"] if checkpoint is None else min(block["n_tokens"], begin + CHECKPOINT_STEPS * lanes)
        out, mask = np.empty(end - begin, np.uint32), np.uint64((1 << int(self.scale)) - 1)
        for a in range(0, end - begin, lanes):
            x = state[:min(lanes, end - begin - a)]
            slot = x & mask
            code = self._slots[slot]
            out[a:a + len(x)] = self.symbols[code]
            x[:] = self.frequency[code] * (x >> self.scale) + slot - self.start[code]
            under = np.flatnonzero(x < _LOW)
            x[under] = (x[under] << _WORD) | words[at:at + len(under)]
            at += len(under)
        if checkpoint is None and zlib.crc32(out.tobytes()) != block["crc32"]:
            raise ValueError("a token block does not match its checksum")
        return out


def encode_segment(ids: np.ndarray) -> dict:
    """Frequency table and blocks of a run of ids."""
    symbols, frequencies, scale = frequency_table(ids)
    coder = Coder(symbols, frequencies, scale)
    return {"n_tokens": len(ids), "scale": scale, "symbols": symbols.tobytes(), "frequencies": frequencies.tobytes(),
            "blocks": [coder.encode(ids[a:a + BLOCK_TOKENS]) for a in range(0, len(ids), BLOCK_TOKENS)]}


def decode_segment(row: dict) -> np.ndarray:
    """All ids of a segment."""
    coder = Coder(np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["frequencies"], "<u4"), row["scale"])
    return np.concatenate([coder.decode(b) for b in row["blocks"]])


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the ids of every ``text``, each followed by ``end_id``, in ascending ``doc_id`` order.

    NULL and empty texts are stored as ``end_id`` alone. Rows without an id
    come first; rows with equal ids keep no order among themselves.
    """
    ship_package(docs.sparkSession)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encode, part, segment = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, list]] = []

        def close() -> pa.RecordBatch:
            row = encode_segment(np.concatenate([h[0] for h in held]))
            row |= {"part": part, "segment": segment, "doc_ids": [i for h in held for i in h[2]],
                    "doc_tokens": np.concatenate([h[1] for h in held]).tolist()}
            held.clear()
            return pa.RecordBatch.from_pylist([row], _arrow_schema())

        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                some = batch.slice(a, 500)
                ids, ends = encode(some.column("text"))
                held.append((np.insert(ids, ends[1:], np.uint32(end_id)), np.diff(ends) + 1, some.column("doc_id").to_pylist()))
                if sum(len(h[0]) for h in held) >= SEGMENT_TOKENS:
                    yield close()
                    segment += 1
        if held:
            yield close()

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path))


def _arrow_schema() -> pa.Schema:
    block = pa.struct([("n_tokens", pa.int32()), ("words", pa.binary()), ("states", pa.binary()),
                       ("at", pa.list_(pa.int32())), ("crc32", pa.int64())])
    return pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()), ("scale", pa.int32()),
                      ("symbols", pa.binary()), ("frequencies", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                      ("doc_tokens", pa.list_(pa.int32())), ("blocks", pa.list_(block))])


def read_token_store(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """One row per stored document: ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and its ids.

    ``ids`` holds little-endian 32-bit ids; ``keep_ids=False`` leaves them out.
    """
    ship_package(spark)
    stored = spark.read.parquet(path)
    # One row per written partition: a short list even for a very large corpus.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    parts = parts.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_start"))
    schema = "part int, segment int, segment_tokens long, doc_id long, place long, n_tokens long, ids_crc32 long" + ", ids binary" * keep_ids

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = decode_segment(row).tobytes()
                lengths = np.array(row["doc_tokens"], np.int64)
                starts = np.cumsum(lengths) - lengths
                texts = [data[4 * a:4 * (a + n)] for a, n in zip(starts.tolist(), lengths.tolist())]
                n = len(lengths)
                columns = [pa.array([row[c]] * n, t) for c, t in (("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()))]
                columns += [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(lengths),
                            pa.array([zlib.crc32(t) for t in texts], pa.int64())] + [pa.array(texts, pa.binary())] * keep_ids
                yield pa.RecordBatch.from_arrays(columns, ["part", "segment", "segment_tokens", "doc_id", "place",
                                                           "n_tokens", "ids_crc32"] + ["ids"] * keep_ids)

    before = stored.select("part", "segment", (F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")).alias("_before"))
    docs = stored.mapInArrow(read, schema).join(parts, "part").join(before, ["part", "segment"])
    return docs.select("doc_id", (F.col("_start") + F.col("_before") + F.col("place")).alias("start"), "n_tokens",
                       "ids_crc32", *["ids"] * keep_ids)


def token_store_index_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents of a data folder as token files and list what the files hold per document."""
    path = work_dir(spark, "tokens")
    write_token_store(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_store(spark, path, keep_ids=False)
