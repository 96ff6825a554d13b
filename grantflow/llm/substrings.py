"""Removal of repeated byte strings across documents with a partitioned suffix sort.

Every string of ``length`` (50) bytes that also starts in a document with a
smaller id is removed. Sorting the suffixes at all byte positions would
multiply the corpus, so strings are filed by an anchor: the byte run of
``GRAM`` bytes with the least hash in the string. Neighbouring strings mostly
share their anchor and travel as one snippet. A snippet that equals one of a
smaller document is repeated as a whole, so of frequent snippets only those of
the least document are shuffled and compared. Splitters sampled from the corpus
deal the snippets out by the leading bytes of the anchored suffix. Equal strings
have equal anchors, so they always meet in one bucket and no comparison crosses
a boundary. In a bucket, the strings are sorted eight bytes at a time, as in
multikey quicksort: only those still tied go on to the next eight.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.llm.words import mix, text_bytes
from grantflow.session import ship_package, work_dir
from grantflow.sources.tables import read_table

LENGTH = 50
GRAM = 8
STARTS = 1 << 18
BATCH_BYTES = 24 << 20
SAMPLE_DOCS = 2000
BUCKETS_PER_PARTITION = 4
SNIPPETS_AT_ONCE = 40_000
#: From so many snippets of one anchor in a batch on, copies are looked for before the shuffle.
FREQUENT = 16


def grams_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number, in their order as text; 0 bytes follow the end."""
    x = np.zeros(len(data) + GRAM, np.uint64)
    x[:len(data)] = data
    for step in (1, 2, 4):
        x[:-step] = (x[:-step] << np.uint64(8 * step)) | x[step:]
    return x[:len(data)]


def snippets(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Strings of ``length`` bytes of all rows, as runs of neighbours with one anchor.

    Per run: row, place of its first string, number of strings, place of the
    anchor in the first string, and the anchor's eight bytes.
    """
    width = length - GRAM + 1
    for at in range(0, len(data) - length + 1, STARTS):
        part = data[at:at + STARTS + length - 1]
        grams = grams_at(part)
        low = np.uint64(STARTS * 2 - 1)
        # The place in the low bits makes the first of equal hashes the least.
        least = (mix(grams) & ~low) | np.arange(len(grams), dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[:len(least) - width + span], least[width - span:])
        starts = np.arange(min(STARTS, len(part) - length + 1))
        anchor = (least[:len(starts)] & low).astype(np.int64)
        row = np.searchsorted(offsets, at + starts, "right") - 1
        inside = at + starts + length <= offsets[row + 1]
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(starts)))
        first, count = first[inside[first]], count[inside[first]]
        yield row[first], at + first, count, anchor[first] - first, grams[anchor[first]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of several ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def tied(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that equal another row, sorted, and the number of their group of equal rows."""
    alive, group = np.arange(len(words)), np.zeros(len(words), np.int64)
    for column in range(words.shape[1]):
        value = words[alive, column]
        order = np.lexsort((value, group))
        alive, value, group = alive[order], value[order], group[order]
        new = np.ones(len(alive), bool)
        new[1:] = (value[1:] != value[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new) - 1
        keep = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
        alive, group = alive[keep], group[keep]
    return alive, np.cumsum(np.diff(group, prepend=group[:1]) != 0)


def copied(order: np.ndarray, doc: np.ndarray, gram: np.ndarray, size: np.ndarray, text: np.ndarray, frequent: int) -> np.ndarray:
    """Which snippets equal one of a smaller document, among anchors with at least ``frequent`` snippets; ``order`` sorts by anchor."""
    first = np.flatnonzero(np.diff(gram[order], prepend=~gram[order[:1]]) != 0)
    n = np.diff(np.append(first, len(order)))
    some = order[np.repeat(n >= frequent, n)]
    found = np.zeros(len(doc), bool)
    if len(some):
        ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        texts = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(text)])
        same = texts.take(pa.array(some)).dictionary_encode().indices.to_numpy()
        least = np.full(same.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, same, doc[some])
        found[some] = doc[some] > least[same]
    return found


def whole_ranges(doc: np.ndarray, first: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Document, first and last byte (exclusive) of snippets of which every string is repeated, neighbours as one."""
    order = np.lexsort((first, doc))
    doc, first, after = doc[order], first[order], (first + count)[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (first[1:] > after[:-1])
    a = np.flatnonzero(new)
    return np.stack([doc[a], first[a], (np.maximum.reduceat(after, a) if len(a) else after) + length - 1]).astype("<i8")


def repeated_starts(doc: np.ndarray, first: np.ndarray, count: np.ndarray, anchor: np.ndarray, text: np.ndarray,
                    ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and places of strings that also start in a smaller document, among snippets with whole anchor groups."""
    left = length - GRAM
    aligned = np.zeros((len(doc), left + length + 8), np.uint8)
    size = count + length - 1
    row = np.repeat(np.arange(len(doc)), size)
    aligned[row, ragged(left - anchor, size)] = text[ragged(ends - size, size)]
    # A string reaches far to the right or far to the left of its anchor; drop snippets that share neither side.
    half = (length - GRAM) // 2 // 8 * 8
    likely = np.zeros(len(doc), bool)
    for a, reaches in ((left, size - anchor >= GRAM + half), (left - half, anchor >= half)):
        some = np.flatnonzero(reaches)
        sides = np.ascontiguousarray(aligned[some, a:a + GRAM + half]).view(np.uint64)
        likely[some[tied(sides)[0]]] = True
    kept = np.flatnonzero(likely)
    owner = np.repeat(kept, count[kept])
    step = ragged(np.zeros(len(kept), np.int64), count[kept])
    wide = -(-length // 8) * 8
    views = np.lib.stride_tricks.sliding_window_view(aligned, wide, axis=1)
    strings = views[owner, left - anchor[owner] + step]
    strings[:, length:] = 0
    alive, group = tied(strings.view(np.uint64))
    if not len(alive):
        return doc[:0], first[:0]
    docs = doc[owner[alive]]
    least = np.minimum.reduceat(docs, np.flatnonzero(np.diff(group, prepend=-1)))
    later = docs > least[group]
    return docs[later], (first[owner] + step)[alive[later]]


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Ranges ``first`` to ``last`` (exclusive) of bytes to remove per ``doc_id``; they may overlap."""
    import zstandard
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def sampled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, gram in snippets(*text_bytes(batch.column("text")), length):
                yield pa.RecordBatch.from_arrays([pa.array(gram[::20].view(np.int64))], ["gram"])

    n = texts.count()
    sample = texts.select("text").sample(min(1.0, SAMPLE_DOCS / max(n, 1)), 5).mapInArrow(sampled, "gram long")
    seen = np.sort(np.array([r[0] for r in sample.limit(100_000).collect()], np.int64).view(np.uint64))
    splitters = seen[np.linspace(0, len(seen) - 1, buckets + 1).astype(int)[1:-1]] if len(seen) else seen

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        held: list[tuple] = []

        def close() -> pa.RecordBatch:
            doc, first, count, anchor, gram, text = (np.concatenate(c) for c in zip(*held))
            held.clear()
            size = count + length - 1
            begin = np.cumsum(size) - size
            order = np.argsort(gram, kind="stable")
            whole = copied(order, doc, gram, size, text, FREQUENT)
            order = order[~whole[order]]
            bucket = np.searchsorted(splitters, gram[order], "right")
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            names, parts = [], []
            if whole.any():  # settled ranges pass by the comparison, in buckets below 0
                ranges = whole_ranges(doc[whole], first[whole], count[whole], length)
                names.append(-1 - int(ranges[0, 0] % buckets))
                parts.append(pack.compress(ranges.tobytes()))
            for b in np.flatnonzero(np.diff(cuts)):
                o = order[cuts[b]:cuts[b + 1]]
                parts.append(pack.compress(b"".join([
                    np.array([len(o)], "<i8").tobytes(), doc[o].astype("<i8").tobytes(), first[o].astype("<i8").tobytes(),
                    gram[o].astype("<u8").tobytes(), count[o].astype("<i4").tobytes(), anchor[o].astype("<i4").tobytes(),
                    text[ragged(begin[o], size[o])].tobytes()])))
                names.append(b)
            return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(parts, pa.binary())], ["bucket", "snippets"])

        total = 0
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for row, first, count, anchor, gram in snippets(data, offsets, length):
                text = data[ragged(first, count + length - 1)]
                held.append((ids[row], first - offsets[row], count, anchor, gram, text))
                total += len(text)
                if total >= 4 * BATCH_BYTES:
                    yield close()
                    total = 0
        if held:
            yield close()

    def compare(table: pa.Table) -> pa.Table:
        """Sort the strings of one bucket, some anchors at a time."""
        unpack = zstandard.ZstdDecompressor()
        if table.column("bucket")[0].as_py() < 0:
            settled = [np.frombuffer(unpack.decompress(b.as_buffer()), "<i8").reshape(3, -1) for b in table.column("snippets")]
            return pa.table(dict(zip(("doc_id", "first", "last"), np.concatenate(settled, axis=1))))
        columns: list[list[np.ndarray]] = [[] for _ in range(6)]
        for blob in table.column("snippets"):
            data = unpack.decompress(blob.as_buffer())
            k, at = int(np.frombuffer(data, "<i8", 1)[0]), 8
            for column, kind in zip(columns, ("<i8", "<i8", "<u8", "<i4", "<i4")):
                column.append(np.frombuffer(data, kind, k, at))
                at += k * int(kind[2])
            columns[5].append(np.frombuffer(data, np.uint8, offset=at))
        doc, first, gram, count, anchor, text = (np.concatenate(c) for c in columns)
        count, anchor = count.astype(np.int64), anchor.astype(np.int64)
        size = count + length - 1
        begin = np.cumsum(size) - size
        order = np.argsort(gram, kind="stable")
        whole = copied(order, doc, gram, size, text, SNIPPETS_AT_ONCE)
        settled = whole_ranges(doc[whole], first[whole], count[whole], length)
        order = order[~whole[order]]
        groups = np.flatnonzero(np.diff(gram[order], prepend=~gram[order[:1]]) != 0)
        found, at = [], 0
        while at < len(order):
            after = np.searchsorted(groups, at + SNIPPETS_AT_ONCE, "right") - 1
            end = int(groups[after]) if groups[after] > at else int(groups[after + 1]) if after + 1 < len(groups) else len(order)
            if len(order) - at <= SNIPPETS_AT_ONCE:
                end = len(order)
            o = order[at:end]
            found.append(repeated_starts(doc[o], first[o], count[o], anchor[o], text[ragged(begin[o], size[o])],
                                         np.cumsum(size[o]), length))
            at = end
        docs_found, starts = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((starts, docs_found))
        docs_found, starts = docs_found[order], starts[order]
        new = np.ones(len(order), bool)
        new[1:] = (docs_found[1:] != docs_found[:-1]) | (starts[1:] > starts[:-1] + 1)
        a = np.flatnonzero(new)
        z = np.append(a[1:], len(order)) - 1
        last = starts[z] + length if len(a) else starts[z[:0]]
        return pa.table({name: np.concatenate(c) for name, *c in zip(("doc_id", "first", "last"), (docs_found[a], starts[a], last), settled)})

    return texts.mapInArrow(deal, "bucket int, snippets binary").groupBy("bucket").applyInArrow(
        compare, "doc_id long, first long, last long")


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, keep_text: bool = True) -> DataFrame:
    """Cut every string of ``length`` bytes that also starts in a document with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes and judged on the input; overlapping
    strings count. Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs), ``kept_sha256`` and, with ``keep_text``, the remaining bytes
    ``kept``. NULL is an empty text. Ids identify documents: exact repetitions
    of a row are one document, rows without an id are neither cut nor a source.
    """
    path = work_dir(docs.sparkSession, "substrings")
    repeated_ranges(docs, length).write.parquet(path)
    ranges = docs.sparkSession.read.parquet(path).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list("first").alias("first"), F.collect_list(F.col("last") - F.col("first")).alias("size"))
    joined = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        ranges, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            data, offsets = text_bytes(batch.column("text"))
            for a, z, first, size in zip(offsets, offsets[1:], batch.column("first"), batch.column("size")):
                text = data[a:z]
                if not first.is_valid:
                    out.append((len(text), 0, 0, text.tobytes()))
                    continue
                start, length_ = first.values.to_numpy(), size.values.to_numpy()
                depth = np.bincount(start, minlength=len(text) + 1) - np.bincount(start + length_, minlength=len(text) + 1)
                gone = np.cumsum(depth[:-1]) > 0
                out.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), text[~gone].tobytes()))
            n_bytes, n_removed, n_spans, kept = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans)],
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())] + [pa.array(kept, pa.binary())] * keep_text,
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * keep_text)

    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                             + ", kept binary" * keep_text)


def repeated_strings_removed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document of a data folder without repeated strings of 50 bytes."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents"), keep_text=False)
