"""Exact integer k-means whose assignment is a tournament between bisecting planes.

The plane halfway between two centroids tells which of them a vector is nearer
to.  A vector starts with centroid 0 and meets the others in turn; each meeting
is one linear test against the plane of the pair, and the loser is out.  All
numbers are integers, so results do not depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import read_table

# Squared distances of 64 scaled components under this size fit a 64-bit integer.
LARGEST = 1 << 27
HALF = (1 << 31) - 1


class Tournament:
    """Planes between all pairs of centroids: 2 (b - a) x > |b|^2 - |a|^2 where b is nearer than a."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        norms = (centroids * centroids).sum(axis=1)
        # normals[b, a] and limits[b, a] belong to the plane between a and b
        self.normals = 2 * (centroids[:, None] - centroids[None])
        self.limits = norms[:, None] - norms[None]

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid and squared distance of every point; ties go to the smaller number."""
        winner = np.zeros(len(points), np.int64)
        for rival in range(1, len(self.centroids)):
            side = (points * self.normals[rival, winner]).sum(axis=1) - self.limits[rival, winner]
            # the winner so far has the smaller number, so it keeps a point on the plane
            winner = np.where(side > 0, rival, winner)
        apart = points - self.centroids[winner]
        return winner, (apart * apart).sum(axis=1)


def scaled_points(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    """Vectors of ``size`` components as integers floor(scale * x), one row each."""
    values = vectors.flatten().to_numpy().reshape(-1, size)
    return np.floor(values * float(scale)).astype(np.int64)


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """Cluster, squared distance and cluster figures of every usable vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Components are scaled and floored to integers.  The first centroids are the
    ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that
    order; rows with equal ids follow by their components, and rows without an
    id come last.  Every round moves each centroid to the floored mean of its
    vectors; one without vectors stays.  With fewer than ``k`` vectors each
    starts a cluster; an empty table gives an empty result.

    Vectors that are NULL, of another size, or hold a NULL, non-finite or
    immense component (scaled beyond 2^27) take no part.  Repeated rows are
    separate vectors.  An inertia beyond the range of a long is NULL.  Only
    sums per cluster reach the driver.

    Returns vec_id, cluster, distance, cluster_inertia, inertia and
    centroid_sha256, the digest of the final centroid's components.
    """
    spark = vectors.sparkSession
    in_range = F.forall("_v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST))
    usable = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("_v")
    ).filter((F.size("_v") == size) & in_range)

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "_v").limit(k).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    centroids = np.floor(np.array([row._v for row in first]) * float(scale)).astype(np.int64)
    for _ in range(rounds):
        totals = _totals(usable, centroids, scale)
        for cluster, (count, _inertia, sums) in totals.items():
            centroids[cluster] = [total // count for total in sums]
    inertias = {cluster: inertia for cluster, (_, inertia, _) in _totals(usable, centroids, scale).items()}

    planes = spark.sparkContext.broadcast(Tournament(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = planes.value.assign(scaled_points(batch.column(1), size, scale))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    total = sum(inertias.values())
    figures = [
        (cluster, _long(inertia), _long(total), hashlib.sha256(",".join(map(str, centroids[cluster].tolist())).encode()).hexdigest())
        for cluster, inertia in inertias.items()
    ]
    # one row per cluster
    figures = F.broadcast(
        spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    )
    assigned = usable.mapInArrow(assign, "vec_id long, cluster int, distance long")
    return assigned.join(figures, "cluster").select(*[column.split()[0] for column in result.split(", ")])


def _long(total: int) -> int | None:
    return total if total < 1 << 63 else None


def _totals(usable: DataFrame, centroids: np.ndarray, scale: int) -> dict[int, tuple[int, int, list[int]]]:
    """Count, summed distance and component sums of every cluster that has vectors.

    Each task adds up its own vectors; Spark adds up the tasks' sums.
    """
    size = centroids.shape[1]
    planes = usable.sparkSession.sparkContext.broadcast(Tournament(centroids))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = scaled_points(batch.column(1), size, scale)
            cluster, distance = planes.value.assign(points)
            # a count, distances in two halves whose sums cannot overflow, then the components
            rows = np.column_stack([np.ones(len(points), np.int64), distance >> 31, distance & HALF, points])
            present = np.unique(cluster)
            sums = np.stack([rows[cluster == c].sum(axis=0) for c in present]) if len(present) else rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(present, pa.int32()), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "sums"]
            )

    parts = usable.mapInArrow(add_up, "cluster int, sums array<long>")
    added = (
        parts.select("cluster", F.posexplode("sums").alias("place", "part"))
        .groupBy("cluster", "place")
        .agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
        .collect()
    )
    found: dict[int, list[int]] = {}
    for row in added:
        found.setdefault(row.cluster, [0] * (size + 3))[row.place] = int(row.total)
    return {cluster: (sums[0], (sums[1] << 31) + sums[2], sums[3:]) for cluster, sums in sorted(found.items())}


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
