"""Approximate nearest neighbours over balanced posting lists.

Centroids are fitted on a bounded sample and split until their lists are of
similar size. Every vector is filed under its nearest centroid, and boundary
vectors also under centroids almost as near. The centroids lie in memory as a
neighbour graph; a beam search over it finds the lists a vector is filed in.
A query ranks all centroids and reads the nearest lists. Vectors without
structure spread their neighbours over more lists the more there are, so the
number of lists read grows with them; where vectors do cluster, a distance ratio
ends the reading earlier, though never before ``k`` other vectors are in reach.
Spark joins queries and postings by list and keeps the best of each list before
the last merge.

Equal vectors can fill a list without end, so they are reduced to the ids that
can appear in a result: the ``k`` + 1 smallest per distinct vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantflow.session import ship_package, work_dir
from grantflow.sources.tables import read_table

SAMPLE_ROWS = 40_000
LIST_ROWS = 200
MAX_LISTS = 4096
#: Of n lists, a query reads up to n to this power.
PROBE_GROWTH = 0.7
SHARE_ROWS = 20_000
CELLS_AT_ONCE = 1 << 20


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0))


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids with links to their nearest ones, and entry points spread over them."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, degree: int = 24, entries: int = 32) -> CentroidGraph:
        near = np.concatenate([np.argsort(_distances(centroids[a:a + 512], centroids), axis=1, kind="stable")[:, :degree + 1]
                               for a in range(0, len(centroids), 512)])
        return cls(centroids, near, np.unique(np.linspace(0, len(centroids) - 1, entries).astype(int)))

    def search(self, vectors: np.ndarray, width: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
        """Lists and distances of the nearest centroids found, nearest first, ``width`` per vector (padded with -1, inf)."""
        first = _distances(vectors, self.centroids[self.entries])
        order = np.argsort(first, axis=1)[:, :width]
        beam, far = self.entries[order], np.take_along_axis(first, order, 1)
        if beam.shape[1] < width:
            pad = ((0, 0), (0, width - beam.shape[1]))
            beam, far = np.pad(beam, pad, constant_values=-1), np.pad(far, pad, constant_values=np.inf)
        active = np.arange(len(vectors))
        for _ in range(rounds):
            old = beam[active]
            around = np.where(old[:, :8, None] >= 0, self.links[old[:, :8]], -1).reshape(len(active), -1)
            found = np.sort(np.concatenate([old, around], axis=1), axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            diff = self.centroids[found] - vectors[active, None, :]
            away = np.where(found >= 0, np.sqrt(np.einsum("ijk,ijk->ij", diff, diff)), np.inf)
            order = np.argsort(away, axis=1, kind="stable")[:, :width]
            beam[active], far[active] = np.take_along_axis(found, order, 1), np.take_along_axis(away, order, 1)
            beam[~np.isfinite(far)] = -1
            active = active[(np.sort(beam[active], axis=1) != np.sort(old, axis=1)).any(axis=1)]
            if not len(active):
                break
        return beam, far


def fit_centroids(sample: np.ndarray, lists: int, seed: int = 0) -> CentroidGraph:
    """Balanced clustering: the largest cluster is split in two until there are ``lists`` of them."""
    rng = np.random.default_rng(seed)
    clusters = [np.arange(len(sample))]
    while len(clusters) < lists:
        largest = max(range(len(clusters)), key=lambda i: len(clusters[i]))
        members = clusters[largest]
        if len(members) < 2:
            break
        points = sample[members]
        direction = points[rng.integers(len(points))] - points[rng.integers(len(points))]
        for _ in range(4):
            side = points @ direction
            high = side > np.median(side)
            if not high.any() or high.all():
                break
            direction = points[high].mean(0) - points[~high].mean(0)
        order = np.argsort(points @ direction, kind="stable")
        clusters[largest] = members[order[:len(order) // 2]]
        clusters.append(members[order[len(order) // 2:]])
    centroids = np.stack([sample[c].mean(0) for c in clusters])
    for _ in range(3):
        nearest = np.concatenate([_distances(sample[a:a + 4096], centroids).argmin(1) for a in range(0, len(sample), 4096)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(centroids))
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return CentroidGraph.build(centroids)


def lists_to_read(away: np.ndarray, held: np.ndarray, k: int, probes: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """Queries and the lists each reads, from their distances to all centroids and the ids that each list alone holds.

    The ``probes`` nearest lists are always read, more of them up to ``ratio``
    times the nearest distance, and any further ones until ``k`` ids besides
    the query's own are in reach.
    """
    order = np.argsort(away, axis=1, kind="stable")
    away = np.take_along_axis(away, order, 1)
    before = np.cumsum(held[order], axis=1) - held[order]
    place = np.arange(len(held))
    most = len(held) ** PROBE_GROWTH
    row, column = np.nonzero((place < probes) | ((place < most) & (away <= ratio * away[:, :1])) | (before <= k))
    return row, order[row, column]


def best_of(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: list[np.ndarray], k: int) -> pd.DataFrame:
    """The ``k`` nearest ids among ``points`` for each query; a point can have several ids."""
    out = []
    copies = np.array([len(i) for i in ids])
    begin, ids = np.cumsum(copies) - copies, np.concatenate(ids)
    norms = (points * points).sum(1)
    step = max(1, CELLS_AT_ONCE // len(points))
    for at in range(0, len(queries), step):
        some = queries[at:at + step]
        size = (some * some).sum(1)[:, None] + norms
        square = size - 2 * some @ points.T
        # The product rounds; whatever may be among the best is measured again exactly.
        slack = 1e-12 * size
        limit = np.partition(square + slack, k, axis=1)[:, k:k + 1] if len(points) > k + 1 else np.inf
        row, column = np.nonzero(square - slack <= limit)
        away = np.sqrt(((points[column] - some[row]) ** 2).sum(axis=1))
        owner = np.repeat(np.arange(len(row)), copies[column])
        found = ids[begin[column[owner]] + np.arange(len(owner)) - np.searchsorted(owner, owner)]
        other = found != query_ids[at + row[owner]]
        owner, found = owner[other], found[other]
        order = np.lexsort((found, away[owner], row[owner]))
        owner, found = owner[order], found[order]
        best = np.arange(len(owner)) - np.searchsorted(row[owner], row[owner]) < k
        out.append(pd.DataFrame({"query_id": query_ids[at + row[owner[best]]], "vec_id": found[best], "score": away[owner[best]]}))
    return pd.concat(out)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without vectors that are NULL, empty, all zero or not finite throughout."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where(F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, copies: int = 4, boundary: float = 1.15,
                       probes: int = 48, ratio: float = 1.6) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance, ties to the smaller ``vec_id``.

    Both tables have ``vec_id`` and ``embedding`` of one width; a vector is not
    its own neighbour. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` (the distance in double precision). Unusable vectors (see
    ``usable_vectors``) take no part; rows with equal ids count once. The
    centroids come from at most ``SAMPLE_ROWS`` vectors, every vector is filed.
    ``probes`` is the least number of lists that a query reads.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = "query_id long, rank int, vec_id long, score double"
    path = work_dir(spark, "postings")
    per_vector = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (usable_vectors(vectors).dropDuplicates(["vec_id"]).withColumn("_n", F.row_number().over(per_vector))
                .where(F.col("_n") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    distinct.write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    total = distinct.count()
    if not total:
        return spark.createDataFrame([], schema)
    share = min(1.0, SAMPLE_ROWS / total)
    sample = distinct.select("embedding").sample(share, 7).limit(SAMPLE_ROWS) if share < 1 else distinct.select("embedding")
    points = np.stack([np.array(r[0]) for r in sample.collect()])
    graph = spark.sparkContext.broadcast(fit_centroids(points, int(np.clip(total // LIST_ROWS, 1, MAX_LISTS))))

    def file(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[a:a + 500] for b in batches for a in range(0, len(b), 500)):
            lists, away = graph.value.search(np.stack(batch["embedding"]), copies)
            row, column = np.nonzero((lists >= 0) & (away <= boundary * away[:, :1] + 1e-12))
            yield batch.iloc[row].assign(list=lists[row, column], nearest=column == 0)

    (distinct.mapInPandas(file, "embedding array<double>, ids array<long>, list int, nearest boolean")
     .write.parquet(f"{path}/lists"))
    postings = spark.read.parquet(f"{path}/lists")
    # A long list is dealt out over several shares, each of which every query of the list visits.
    shares = postings.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / SHARE_ROWS).cast("int").alias("shares"))
    postings = postings.join(F.broadcast(shares), "list").withColumn("share", F.pmod(F.hash("embedding"), F.col("shares")))
    held = np.zeros(len(graph.value.centroids), np.int64)
    for name, n in postings.where("nearest").groupBy("list").agg(F.sum(F.size("ids"))).collect():
        held[name] = n

    def ask(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[a:a + 100] for b in batches for a in range(0, len(b), 100)):
            row, lists = lists_to_read(_distances(np.stack(batch["embedding"]), graph.value.centroids), held, k, probes, ratio)
            yield batch.iloc[row].assign(list=lists)

    asked = (usable_vectors(queries).dropDuplicates(["vec_id"])
             .mapInPandas(ask, "vec_id long, embedding array<double>, list int")
             .join(F.broadcast(shares), "list").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))))

    def compare(asking: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        """The best of one share of a list for each of its queries."""
        if not len(asking) or not len(filed):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_of(np.stack(asking["embedding"]), asking["vec_id"].to_numpy(), np.stack(filed["embedding"]),
                       filed["ids"].to_list(), k)

    found = (asked.groupBy("list", "share").cogroup(postings.select("list", "share", "embedding", "ids").groupBy("list", "share"))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding of a data folder, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
