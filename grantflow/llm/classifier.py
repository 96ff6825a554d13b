"""Quality classifier: ordinal regression on graded ratings of documents.

A cumulative-link model gives every hashed text feature one weight and puts
ordered thresholds between the grades: P(grade <= j) = logistic(t_j - score).
All thresholds share the weights, so a few rated documents per grade suffice,
and the score yields an expected grade as well as the probability of reaching a
grade. Features are the presence of words, word beginnings (for inflected
forms) and punctuation runs, and how repetitive a text is. The model is fitted
on a bounded sample of rated documents and applied to all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.llm.words import WITH_PUNCTUATION, mix, row_of, text_bytes, word_hashes
from grantflow.session import ship_package
from grantflow.sources.tables import read_table

RATED_ROWS = 12_000
FEATURES = 2_000
MIN_DOCS = 4
ROWS_AT_ONCE = 300
_PREFIXES = (4, 5, 6)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut to so few texts that their features take little memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every feature occurrence in a column of texts."""
    hashes, offsets, *starts = word_hashes(*text_bytes(column), WITH_PUNCTUATION, _PREFIXES)
    row = row_of(offsets)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    words = np.diff(offsets)
    share = np.bincount(row, again, len(words)) / np.maximum(words, 1)
    # Steps of how many words repeat the one before: 0, up to 1/16, 1/8, 1/4, 1/2, 1.
    step = np.searchsorted([0, 1 / 16, 1 / 8, 1 / 4, 1 / 2], share)
    every = [mix(h + np.uint64(n)) for n, h in enumerate([hashes, *starts])] + [mix(step.astype(np.uint64) + np.uint64(99))]
    return np.concatenate([row] * (1 + len(starts)) + [np.arange(len(words))]), np.concatenate(every)


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by feature hash (sorted) and ascending thresholds between the grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, row: np.ndarray, column: np.ndarray, grades: np.ndarray, n_grades: int,
            lasso: float = 1e-3, steps: int = 400, rate: float = 0.1) -> OrdinalModel:
        """Maximum likelihood with a lasso penalty, which leaves weights to telling features only, by gradient steps of adaptive size."""
        n, share = len(grades), np.bincount(grades, minlength=n_grades) / len(grades)
        below = np.clip(np.cumsum(share)[:-1], 1e-3, 1 - 1e-3)
        start = np.log(below / (1 - below))
        # The first threshold is free, the others are positive gaps above it.
        shape = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
        x = np.concatenate([np.zeros(len(features)), shape])
        mean, square = np.zeros_like(x), np.zeros_like(x)
        for t in range(1, steps + 1):
            w, gaps = x[:len(features)], np.exp(x[len(features) + 1:])
            cuts = x[len(features)] + np.concatenate([[0], np.cumsum(gaps)])
            score = np.bincount(row, w[column], n)
            bounds = np.concatenate([[-np.inf], cuts, [np.inf]])
            high, low = (1 / (1 + np.exp(-np.clip(bounds[grades + d] - score, -40, 40))) for d in (1, 0))
            likely = np.maximum(high - low, 1e-12)
            up, down = high * (1 - high) / likely, low * (1 - low) / likely
            by_cut = np.array([(down[grades == j + 1].sum() - up[grades == j].sum()) / n for j in range(n_grades - 1)])
            gradient = np.concatenate([np.bincount(column, ((up - down) / n)[row], len(features)),
                                       [by_cut.sum()], np.cumsum(by_cut[::-1])[::-1][1:] * gaps])
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
            scale = rate / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
            x = x - scale * mean / (1 - 0.9 ** t)
            w = x[:len(features)]
            w[:] = np.sign(w) * np.maximum(np.abs(w) - lasso * scale[:len(features)], 0)
        cuts = x[len(features)] + np.concatenate([[0], np.cumsum(np.exp(x[len(features) + 1:]))])
        return cls(features, x[:len(features)], cuts)

    def present(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Row and position of each known feature that a text has."""
        row, feature = text_features(column)
        if not len(self.features):
            return row[:0], row[:0]
        at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
        known = self.features[at] == feature
        pairs = np.unique(row[known] * len(self.features) + at[known])
        return pairs // len(self.features), pairs % len(self.features)

    def reach(self, column: pa.Array) -> np.ndarray:
        """Per text the probabilities of reaching grade 1, 2, and so on."""
        row, at = self.present(column)
        score = np.bincount(row, self.weights[at], len(column))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -40, 40)))


def fit_quality(docs: DataFrame, ratings: DataFrame, rated_rows: int = RATED_ROWS) -> OrdinalModel:
    """Fit on at most ``rated_rows`` rows of ``ratings`` (``doc_id``, ``grade`` from 0, higher is better).

    Which ratings are taken depends on their ids' hashes alone. Ratings without
    an id, a grade or a document are left out; with fewer than two different
    grades, the model knows no features and gives every text the top grade.
    """
    ship_package(docs.sparkSession)
    rated = (ratings.select(F.col("doc_id").cast("long"), F.col("grade").cast("int")).dropna()
             .orderBy(F.xxhash64("doc_id"), "grade").limit(rated_rows))
    sample = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(rated), "doc_id")

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents per feature and grade in each batch."""
        for batch in _parts(batches):
            row, feature = text_features(batch.column("text"))
            grade = batch.column("grade").to_numpy()[row]
            order = np.lexsort((row, feature))
            row, feature, grade = row[order], feature[order], grade[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (feature[1:] != feature[:-1])
            names, index = np.unique(feature[new], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), pa.array(np.bincount(index)), pa.array(np.bincount(index, grade[new]))],
                ["feature", "n", "total"])

    grades = {r["grade"]: r["n"] for r in rated.groupBy("grade").agg(F.count(F.lit(1)).alias("n")).collect()}
    top, n = max(grades, default=0), sum(grades.values())
    if len(grades) < 2:
        return OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.full(max(top, 1), -40.0))
    average = sum(g * c for g, c in grades.items()) / n
    # Features whose documents have another average grade than chance explains come first.
    strength = F.abs(F.sum("total") - average * F.sum("n")) / F.sqrt(F.sum("n"))
    known = (sample.mapInArrow(features, "feature long, n long, total double").groupBy("feature")
             .agg(F.sum("n").alias("docs"), strength.alias("strength")).where(F.col("docs") >= MIN_DOCS)
             .orderBy(F.desc("strength"), "feature").limit(FEATURES).select("feature"))
    names = np.sort(np.array([r[0] for r in known.collect()], np.int64).view(np.uint64))
    blank = OrdinalModel(names, np.zeros(len(names)), np.zeros(top))

    def present(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            row, at = blank.present(batch.column("text"))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("grade"), pa.array([at[a:z].astype("<i4").tobytes() for a, z in zip(ends, ends[1:])], pa.binary())],
                ["grade", "present"])

    rows = sample.mapInArrow(present, "grade int, present binary").collect()
    lists = [np.frombuffer(r["present"], "<i4") for r in rows]
    if not rows:
        return OrdinalModel(names[:0], np.zeros(0), np.full(top, -40.0))
    return OrdinalModel.fit(names, np.repeat(np.arange(len(rows)), [len(x) for x in lists]), np.concatenate(lists),
                            np.array([r["grade"] for r in rows]), top + 1)


def score_quality(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add ``expected_grade``, ``p_top`` (probability of the top grade) and ``accepted`` (``p_top`` of 0.5 or more).

    Keeps all rows and columns of ``docs``; NULL and empty texts are scored as
    texts without words. Columns of the added names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ["expected_grade", "p_top", "accepted"]
    kept = docs.drop(*added)
    text = "text"

    def score(texts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(texts):
            reach = shared.value.reach(batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(reach.sum(axis=1)), pa.array(reach[:, -1]), pa.array(reach[:, -1] >= 0.5)],
                [*batch.schema.names, *added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(score, f"{fields}, expected_grade double, p_top double, accepted boolean")


def graded_labels(labels: DataFrame) -> DataFrame:
    """Grades from quality and toxicity flags: 0 toxic, 1 poor, 2 good; rows without a verdict are left out."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade")).dropna()


def document_quality_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade and verdict for every document of a data folder, from a model fitted on its labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, graded_labels(read_table(spark, data_dir, "labels")))
    return score_quality(docs.select("doc_id", "text"), model).drop("text")
