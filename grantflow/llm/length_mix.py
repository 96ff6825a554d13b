"""Packing of tokenised documents by mixes of a few lengths that fill a window exactly.

Documents longer than a window are cut into full windows and a rest. Of the
remaining lengths, all mixes of two or three that add up to a window are listed,
and non-negative least squares finds how often to use each so that the length
histogram is used up; a piece left over weighs as much as its tokens. The rounded
counts are packed first: few documents share such a window, and none is cut.

What they leave over, mostly many short pieces, is packed greedily, the longest
piece that fits first. Where none fits, the shortest one that is longer is cut.
So every window is full; the last tokens fill windows of smaller powers of two,
which need no padding either.

The plan depends on the length histogram only, so its size is bounded by the
window's, not by the corpus. Spark tokenises once, counts lengths and lets each
task look up the places of its pieces.
"""

from __future__ import annotations

import zlib
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantflow.llm.tokens import encoder, tokenizer_file
from grantflow.session import ship_package, work_dir
from grantflow.sources.tables import read_table

WINDOW = 2048
ROWS_AT_ONCE = 500
STEPS = 200
_STEPS_LEFT = 64
#: Most pieces of one length that a plan can tell apart.
_RANKS = 1 << 44


def length_mixes(lengths: np.ndarray, window: int) -> np.ndarray:
    """All mixes of two or three of ``lengths`` that add up to ``window``, longest first, 0 for no third one."""
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    second = np.flatnonzero(there[:window // 2 + 1])
    third = np.append(0, np.flatnonzero(there[:window // 3 + 1]))
    second, third = np.meshgrid(second, third, indexing="ij")
    first = window - second - third
    fits = (first >= second) & (second >= third)
    fits[fits] = there[first[fits]]
    mixes = np.stack([first[fits], second[fits], third[fits]], axis=1)
    return mixes[np.lexsort((-mixes[:, 1], -mixes[:, 0]))]


def repeat_counts(mixes: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to use each mix, by weighted non-negative least squares.

    Each step scales every count by what its lengths still offer over what is
    used of them, which never makes the fit worse and keeps counts positive.
    """
    weights = (np.arange(len(histogram)) / len(histogram)) ** 2

    def worth(per_length: np.ndarray) -> np.ndarray:
        return (per_length * weights)[mixes].sum(axis=1)

    offered = worth(histogram)
    counts = np.full(len(mixes), histogram.sum() / max(len(mixes), 1))
    for _ in range(steps if len(mixes) else 0):
        used = sum(np.bincount(column, counts, len(histogram)) for column in mixes.T)
        counts *= offered / np.maximum(worth(used), 1e-300)
    return counts


class Plan:
    """Places of pieces, told apart by length and rank; equal ones are placed in runs."""

    def __init__(self, histogram: Mapping[int, int], window: int):
        self.window = window
        self.left = Counter({n: c for n, c in histogram.items() if c})
        self._runs = {n: deque([(n, 0, 0, c)]) for n, c in self.left.items()}
        self.rows: list[tuple[int, int, int, int, int, int, int]] = []
        self.sequences = 0

    def _take(self, size: int, count: int) -> Iterator[tuple[int, int, int, int]]:
        """Runs (length, start, first rank, count) of ``count`` unplaced pieces of a size."""
        self.left[size] -= count
        runs = self._runs[size]
        while count:
            length, start, rank, n = runs.popleft()
            used = min(n, count)
            if used < n:
                runs.appendleft((length, start, rank + used, n - used))
            yield length, start, rank, used
            count -= used

    def fill(self, sizes: Iterable[int], repeats: int, cut: tuple[int, int] | None = None) -> None:
        """Put pieces of the given sizes into each of ``repeats`` new sequences, and then the head of a cut one."""
        offset = 0
        for size, head in [(s, s) for s in sizes] + ([cut] if cut else []):
            sequence = self.sequences
            for length, start, rank, n in list(self._take(size, repeats)):
                self.rows.append((length, start, rank, n, head, sequence, offset))
                sequence += n
                if head < size:
                    self.left[size - head] += n
                    self._runs.setdefault(size - head, deque()).append((length, start + head, rank, n))
            offset += head
        self.sequences += repeats

    def fill_with_mixes(self) -> None:
        """Use up the histogram with mixes of two or three lengths as far as it goes."""
        histogram = np.zeros(self.window + 1)
        for length, count in self.left.items():
            histogram[length] = count
        histogram[self.window] = 0
        mixes = length_mixes(np.flatnonzero(histogram), self.window)
        # Rounding the running total keeps the sum over neighbouring mixes, those of one longest piece.
        repeats = np.diff(np.floor(np.cumsum(repeat_counts(mixes, histogram)) + 0.5), prepend=0).astype(np.int64)
        wanted = np.flatnonzero(repeats)
        for mix, count in zip(mixes[wanted].tolist(), repeats[wanted].tolist()):
            sizes = [s for s in mix if s]
            count = min(count, *(self.left[s] // sizes.count(s) for s in sizes))
            if count:
                self.fill(sizes, count)

    def fill_greedily(self) -> None:
        """Place all that is left; every sequence is full, the last ones at smaller powers of two."""
        tokens = sum(size * count for size, count in self.left.items())
        bulk = tokens // self.window
        while tokens:
            target = self.window if tokens >= self.window else 1 << (tokens.bit_length() - 1)
            # Sizes with few pieces wait, so that a step places a good part of what is left, however much that is.
            bulk = max(1, min(bulk, tokens // (_STEPS_LEFT * self.window)))
            found = self._greedy_mix(target, bulk)
            if found is None:
                bulk //= 2
                continue
            sizes, cut = found
            used = Counter(sizes + ([cut[0]] if cut else []))
            repeats = min(self.left[size] // count for size, count in used.items())
            self.fill(sizes, repeats, cut)
            tokens -= repeats * target

    def _greedy_mix(self, room: int, bulk: int) -> tuple[list[int], tuple[int, int] | None] | None:
        """Sizes that fill ``room`` and can do so ``bulk`` times, and the size to cut and the length of its head, if any."""
        free = sum(1 << size for size, count in self.left.items() if count >= bulk)
        sizes: list[int] = []
        while room:
            fitting = free & ((2 << room) - 1)
            if not fitting:
                longer = free >> room
                return (sizes, (room + (longer & -longer).bit_length() - 1, room)) if longer else None
            size = fitting.bit_length() - 1
            count = min(room // size, self.left[size] // bulk)
            sizes += [size] * count
            room -= size * count
            if count == self.left[size] // bulk:
                free ^= 1 << size
        return sizes, None


def mixed_plan(histogram: Mapping[int, int], window: int = WINDOW) -> np.ndarray:
    """Places for all pieces of a length histogram (1 to ``window``).

    Rows: length, start, first rank, pieces, size, first sequence, offset. The
    part of ``size`` tokens from ``start`` on of the piece with the first rank
    lies in the first sequence at ``offset``, that of the next one in the next.
    """
    plan = Plan(histogram, window)
    if plan.left[window]:
        plan.fill([window], plan.left[window])
    plan.fill_with_mixes()
    plan.fill_greedily()
    return np.array(plan.rows, np.int64).reshape(-1, 7)


class Places:
    """Looks up the parts of pieces in a plan."""

    def __init__(self, plan: np.ndarray, window: int):
        kind = plan[:, 0] * (window + 1) + plan[:, 1]
        self._window = window
        self._kinds, kind = np.unique(kind, return_inverse=True)
        order = np.lexsort((plan[:, 2], kind))
        self._plan, self._keys = plan[order], (kind * _RANKS + plan[:, 2])[order]

    def parts(self, length: np.ndarray, rank: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Arrays (row, start, size, sequence, offset) of the rows' first parts, then of their second ones and so on."""
        row, start = np.arange(len(length)), np.zeros(len(length), np.int64)
        while len(row):
            kind = np.searchsorted(self._kinds, length[row] * (self._window + 1) + start)
            at = np.searchsorted(self._keys, kind * _RANKS + rank[row], side="right") - 1
            _, _, first, _, size, sequence, offset = self._plan[at].T
            yield row, start, size, sequence + rank[row] - first, offset
            start = start + size
            more = start < length[row]
            row, start = row[more], start[more]


def _ranks(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """How many equal values came earlier, here or in the counts ``before``, which are brought up to date."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.arange(len(values)) - np.searchsorted(ordered, ordered) + before[ordered]
    before += np.bincount(values, minlength=len(before))
    return ranks


def mixed_sequences(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = 1,
                    keep_ids: bool = False) -> DataFrame:
    """Tokenise ``text`` per ``doc_id``, add ``end_id`` and pack everything into full sequences.

    One row per piece: ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` over little-endian 32-bit ids, ``doc_tokens`` (all ids of the
    document), its ``sequence_id`` and ``offset`` there and, with ``keep_ids``,
    the ``ids`` in that form. ``window`` is a power of two. NULL and empty texts
    are ``end_id`` alone; equal rows and rows without an id are packed each on
    its own; an empty table gives an empty one; other columns are left out.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer).encode, TaskContext.get().partitionId()
        seen = np.zeros(window + 1, np.int64)
        for batch in (b.slice(a, ROWS_AT_ONCE) for b in batches for a in range(0, b.num_rows, ROWS_AT_ONCE)):
            ids, ends = encode(batch.column("text"))
            ids = np.insert(ids, ends[1:], end_id)
            ends = ends + np.arange(len(ends))
            tokens = np.diff(ends)
            cuts = -(-tokens // window)
            row = np.repeat(np.arange(len(tokens)), cuts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * window
            length = np.minimum(tokens[row] - start, window)
            narrow = ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")
            data, width, first = narrow.tobytes(), narrow.itemsize, ends[row] + start
            parts = [data[width * a:width * (a + n)] for a, n in zip(first.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length), pa.array(tokens[row]),
                 pa.array(np.full(len(row), task)), pa.array(_ranks(length, seen)), pa.array(parts, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "task", "rank", "ids"])

    path = work_dir(spark, "length-mix")
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(tokenise, "doc_id long, start long, length long, doc_tokens long, task long, rank long, ids binary")
     .write.parquet(path))
    stored = spark.read.parquet(path)
    per_task = stored.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(mixed_plan(histogram, window), window)
    before = per_task.select("length", "task", (F.sum("n").over(Window.partitionBy("length").orderBy("task"))
                                                - F.col("n")).alias("before"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(a, ROWS_AT_ONCE) for b in batches for a in range(0, b.num_rows, ROWS_AT_ONCE)):
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            ids = batch.column("ids").to_pylist()
            for row, start, size, sequence, offset in places.parts(length, rank):
                parts = [np.frombuffer(ids[r], f"<u{len(ids[r]) // n}")[a:a + s].astype("<u4").tobytes()
                         for r, n, a, s in zip(row.tolist(), length[row].tolist(), start.tolist(), size.tolist())]
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [taken.column("doc_id"), pa.array(taken.column("start").to_numpy() + start), pa.array(size),
                     pa.array([zlib.crc32(p) for p in parts], pa.int64()), taken.column("doc_tokens"),
                     pa.array(sequence), pa.array(offset), *([pa.array(parts, pa.binary())] if keep_ids else [])],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * keep_ids)

    return (stored.join(before, ["length", "task"])
            .select("doc_id", "start", "length", "doc_tokens", (F.col("rank") + F.col("before")).alias("rank"), "ids")
            .mapInArrow(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
                               "offset long" + (", ids binary" if keep_ids else "")))


def mixed_sequences_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents of a data folder into full sequences of 2048 tokens."""
    return mixed_sequences(read_table(spark, data_dir, "documents"))
