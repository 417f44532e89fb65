"""Clusters of vectors around centroids, exact in integers and filtered by a rotation.

Components become integers, so distances, sums and centroids have no rounding.
The vectors' principal axes carry most of their spread: each vector is stored with
its coordinates on the leading axes and the length of what remains.  The distance
on those axes plus the squared difference of the two remainders never exceeds the
full distance, which rules out most centroids; the others are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmatch.llm.staging import stage

#: Components are held within this bound, so that squared distances fit 64 bits.
LARGEST = 2 ** 27
#: Share of the squared lengths by which rounding could lift a lower bound.
SLACK = 1e-9


def integer_points(vectors: DataFrame, dims: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, point): ``floor(scale * x)`` of every component; unusable vectors go."""
    x = F.col(vector_col)
    usable = (F.size(x) == dims) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(v.cast("double") * scale))).cast("int"))
    return vectors.where(usable).select(F.col(id_col).alias("vec_id"), whole.alias("point"))


def principal_axes(points: DataFrame, dims: int, leading: int) -> np.ndarray:
    """``leading`` orthonormal axes as columns, those of most spread first."""
    if len(points.take(2)) < 2:
        return np.eye(dims)[:, :leading]
    rows = points.select(array_to_vector(F.col("point").cast("array<double>")).alias("point"))
    return PCA(k=leading, inputCol="point", outputCol="at").fit(rows).pc.toArray()


def components(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def rotated(points: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coordinates on ``axes``, length of what remains, and squared length of each point."""
    whole = points.astype(np.float64)
    lead, square = whole @ axes, (whole ** 2).sum(1)
    return lead, np.sqrt(np.maximum(square - (lead ** 2).sum(1), 0)), square


def nearest(points: np.ndarray, lead: np.ndarray, rest: np.ndarray, square: np.ndarray,
            centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest centroid, the smaller one of equals, and its squared distance."""
    def full(rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return ((points[rows].astype(np.int64) - centroids[numbers]) ** 2).sum(1)

    own_lead, own_rest, own_square = rotated(centroids, axes)
    least = ((lead[:, None] - own_lead) ** 2).sum(2) + (rest[:, None] - own_rest) ** 2
    least -= SLACK * (square[:, None] + own_square + 1)
    rows = np.arange(len(points))
    first = least.argmin(1)
    reached = full(rows, first)
    distance = np.full(least.shape, np.iinfo(np.int64).max)
    distance[rows, first] = reached
    least[rows, first] = np.inf
    open_rows, open_numbers = np.nonzero(least <= reached[:, None])
    distance[open_rows, open_numbers] = full(open_rows, open_numbers)
    best = distance.argmin(1)
    return best, distance[rows, best]


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64,
                    scale: int = 64, leading: int = 12, seed: int = 1, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every usable vector, and the final centroids.

    Centroids start as the ``k`` vectors whose ``seed:vec_id`` has the smallest
    SHA-256.  Each round gives every vector to its nearest centroid and moves the
    centroid to the floor of its vectors' mean; one without vectors stays.
    ``distance`` is squared.  Vectors that are null, of another length than
    ``dims`` or with a null, NaN or infinite component are left out; components
    are held within ``LARGEST``.  With fewer vectors than ``k`` there are fewer
    centroids, with none an empty result.  Repeated rows count each time.
    """
    points = stage(integer_points(vectors, dims, scale, id_col, vector_col), "points")
    axes = principal_axes(points, dims, leading)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest, _ = rotated(components(batch.column(1)), axes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(np.arange(len(lead) + 1) * leading, lead.ravel()),
                 pa.array(rest)], ["vec_id", "point", "lead", "rest"])

    kind = points.schema["vec_id"].dataType.simpleString()
    turned = stage(points.mapInArrow(
        rotate, f"vec_id {kind}, point array<int>, lead array<double>, rest double"), "rotated-points")
    start = (points.orderBy(F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")), 256),
                            "point").limit(k).collect())
    centroids = np.array([r["point"] for r in start], np.int64).reshape(-1, dims)
    if not len(centroids):
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    for _ in range(rounds):
        for row in cluster_sums(turned, centroids, axes).collect():
            centroids[row["cluster"]] = [int(s) // row["size"] for s in row["sums"]]
    return turned.mapInArrow(assigning(centroids, axes), f"vec_id {kind}, cluster int, distance bigint"), centroids


def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray,
             axes: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Each batch with its points, their clusters and distances."""
    for batch in batches:
        points, lead = components(batch.column("point")), components(batch.column("lead"))
        square = (points.astype(np.float64) ** 2).sum(1)
        best, distance = nearest(points, lead, batch.column("rest").to_numpy(), square, centroids, axes)
        yield batch, points, best, distance


def assigning(centroids: np.ndarray, axes: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, best, distance in assigned(batches, centroids, axes):
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(best, pa.int32()), pa.array(distance)],
                ["vec_id", "cluster", "distance"])
    return assign


def cluster_sums(turned: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> DataFrame:
    """(cluster, size, sums): number and componentwise sums of each centroid's vectors."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, sums = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for _, points, best, _ in assigned(batches, centroids, axes):
            size += np.bincount(best, minlength=k)
            order = np.argsort(best, kind="stable")
            own, first = np.unique(best[order], return_index=True)
            sums[own] += np.add.reduceat(points[order].astype(np.int64), first) if len(own) else 0
        own = np.flatnonzero(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own, pa.int32()), pa.array(size[own]), pa.array(list(sums[own]), pa.list_(pa.int64()))],
            ["cluster", "size", "sums"])

    parts = turned.mapInArrow(add, "cluster int, size bigint, sums array<bigint>")
    return parts.groupBy("cluster").agg(
        F.sum("size").alias("size"),
        F.array(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(dims)]).alias("sums"))


def cluster_report(clusters: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds each cluster's and the whole inertia and the SHA-256 of the cluster's centroid."""
    clusters = stage(clusters, "clusters")
    sums = {r["cluster"]: r["inertia"] for r in
            clusters.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, own, sum(sums.values()), sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
            for c, own in sums.items()]
    report = clusters.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return clusters.join(F.broadcast(report), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
