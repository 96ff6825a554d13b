"""Centroid clustering of embeddings in exact integer arithmetic.

Components are scaled and rounded down to integers, so distances, sums and
means are exact and the clusters do not depend on how rows are spread over
tasks. The nearest centroid is found by a tournament: for every pair of
centroids the plane halfway between them is worked out beforehand as an integer
normal and threshold, and a vector's side of it tells which of the two is
nearer. One such sign test for each further centroid leaves the winner; a vector
on the plane stays with the smaller number. Only the winner's distance is then
calculated.

Each round reads the vectors once and adds up sums per cluster and component
inside the tasks; what reaches the driver has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.session import ship_package, work_dir
from grantflow.sources.tables import read_table

#: Scaled components stay below this, so that squared distances of 64 components fit 64 bits.
LARGEST = 1 << 27
ROWS_AT_ONCE = 4096


class Tournament:
    """Sign tests between the centroids of an integer matrix."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        norms = (centroids * centroids).sum(axis=1)
        # A vector v is nearer to centroid j than to i when v . normals[i, j] > thresholds[i, j].
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = norms[None, :] - norms[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, the smaller one of equals, and the squared distance."""
        winner = np.zeros(len(vectors), np.int64)
        for challenger in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, challenger])
            winner[side > self.thresholds[winner, challenger]] = challenger
        away = vectors - self.centroids[winner]
        return winner, np.einsum("ij,ij->i", away, away)


def _vectors(column: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(-1, dimensions)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def clustered(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """Cluster the rows of ``vectors`` (vec_id, embedding) around ``k`` centroids.

    The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``; each round moves every centroid with vectors to their mean,
    rounded down. Takes part: every row with a vec_id and exactly ``dimensions``
    components, none of them NULL, infinite, NaN or beyond 2^27 once scaled.
    Equal rows take part each on its own; with fewer than ``k`` rows each is a
    centroid; an empty table gives an empty one. Other columns are left out.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in scaled units),
    ``cluster_inertia`` and ``inertia`` (distances added up over the cluster and
    over all) and ``centroid``, the final centroid's components.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    kept = (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == dimensions) & whole)
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [r["embedding"] for r in kept.orderBy(rank, "embedding").limit(k).collect()]
    centroids = np.floor(np.array(first, np.float64).reshape(-1, dimensions) * scale).astype(np.int64)

    def sums(tournament: Tournament):
        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(tournament.centroids), dimensions + 1), np.int64)
            for batch in _parts(batches):
                rows = _vectors(batch.column("embedding"), dimensions, scale)
                winner, _ = tournament.nearest(rows)
                np.add.at(total, winner, np.column_stack([rows, np.ones(len(rows), np.int64)]))
            cluster, component = np.nonzero(total[:, -1:] + np.zeros(dimensions + 1, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(component), pa.array(total[cluster, component])],
                                             ["cluster", "component", "total"])
        return add

    for _ in range(rounds if first else 0):
        added = (kept.select("embedding").mapInArrow(sums(Tournament(centroids)), "cluster long, component long, total long")
                 .groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect())
        total = np.zeros((len(centroids), dimensions + 1), np.int64)
        for row in added:
            total[row["cluster"], row["component"]] = row["total"]
        filled = total[:, -1] > 0
        centroids[filled] = total[filled, :-1] // total[filled, -1:]

    tournament = Tournament(centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            winner, away = tournament.nearest(_vectors(batch.column("embedding"), dimensions, scale))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(winner.astype(np.int32)), pa.array(away)],
                                             ["vec_id", "cluster", "distance"])

    path = work_dir(spark, "clusters")
    kept.mapInArrow(assign, "vec_id long, cluster int, distance long").write.parquet(path)
    assigned = spark.read.parquet(path)
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row per centroid.
    final = spark.createDataFrame([(c, i, sum(inertia.values()), centroids[c].tolist()) for c, i in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(final), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_embeddings_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of a data folder's embeddings, each centroid as the digest of its components."""
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return (clustered(read_table(spark, data_dir, "embeddings"))
            .withColumn("centroid", F.sha2(components, 256)).withColumnRenamed("centroid", "centroid_sha256"))
