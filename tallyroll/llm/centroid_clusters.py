"""Cluster embedding vectors around centroids, in exact integers.

Vectors and centroids go through the Walsh-Hadamard transform, which keeps
distances up to a constant factor and gathers what a vector looks like at
large in its first coefficients. Squared differences add up from coarse to
fine. A centroid is given up once its sum exceeds the whole distance of the
best candidate; those that are left are followed through to the last
coefficient, so the nearest centroid is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.frames import read, stored

#: Largest scaled component: squared distances of 64 of them just fit 64 bits.
MOST = 1 << 27
#: Up to this size, squared differences of transformed vectors fit 64 bits too.
NARROW = 1 << 21


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """The transform of each row, coefficients in the order of their sign changes."""
    out, width = vectors.astype(np.int64), vectors.shape[1]
    step = 1
    while step < width:
        pairs = out.reshape(len(out), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
        step *= 2
    signs = np.array([[(-1) ** (i & j).bit_count() for j in range(width)] for i in range(width)])
    return out[:, np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1))]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number on ties, and its squared distance."""
    width = vectors.shape[1]
    large = max(np.abs(vectors).max(initial=0), np.abs(centroids).max()) > NARROW
    ours, theirs = (walsh_hadamard(x).astype(object if large else np.int64) for x in (vectors, centroids))
    sums, worst = np.zeros((len(ours), len(theirs)), ours.dtype), (1 << 75 if large else (1 << 63) - 1)

    def add(row: np.ndarray, centroid: np.ndarray, start: int, end: int) -> np.ndarray:
        return ((ours[row, start:end] - theirs[centroid, start:end]) ** 2).sum(axis=1)

    every = np.arange(len(ours))
    row, centroid = (x.reshape(-1) for x in np.indices(sums.shape))
    start, end = 0, min(4, width)
    while True:
        sums[row, centroid] += add(row, centroid, start, end)
        if end == width:
            break
        leader = sums.argmin(axis=1)
        bound = sums[every, leader] + add(every, leader, end, width)
        left = sums[row, centroid] <= bound[row]
        sums[row[~left], centroid[~left]] = worst
        row, centroid = row[left], centroid[left]
        start, end = end, min(4 * end, width)
    found = sums.argmin(axis=1)
    return found, sums[every, found] // width


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _sum(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The sum of each component over each centroid's vectors, and as one more component their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        total = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), width)
            found, _ = nearest(vectors, centroids)
            np.add.at(total, found, np.pad(vectors.astype(np.int64), ((0, 0), (0, 1)), constant_values=1))
        at = np.flatnonzero(np.repeat(total[:, -1] > 0, width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total.reshape(-1)[at])], ["at", "total"])
    return run


def _assign(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch.column(1), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance.astype(np.int64))],
                                             ["vec_id", "cluster", "distance"])
    return run


@dataclass(frozen=True)
class Clusters:
    """``members``: vec_id, cluster, distance (squared) per vector; ``centroids``: one row of scaled components for each cluster."""

    members: DataFrame
    centroids: np.ndarray


def scaled(x: Column, scale: int) -> Column:
    """A component as an integer, rounded down; beyond ``MOST`` it counts as that."""
    return F.floor(F.greatest(F.lit(-float(MOST)), F.least(F.lit(float(MOST)), x.cast("double") * scale))).cast("int")


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, width: int = 64, scale: int = 1024) -> Clusters:
    """K-means over ``vec_id`` and ``embedding`` with exact integer arithmetic.

    Vectors that don't have exactly ``width`` components (a power of two), or
    have one that is null or not finite, are left out. The first centroids are
    the ``k`` vectors whose ids have the smallest hashes with ``seed``. In each
    round every vector goes to its nearest centroid, the smaller number on
    ties, and every centroid moves to its vectors' mean, rounded down; one
    without vectors stays. Only ``k`` rows of sums reach the driver.

    With fewer than ``k`` vectors there are fewer clusters, with none an empty
    result. Repeated rows are vectors of their own; among equal ids the smaller
    vector counts as the first. Other columns are ignored.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    rows = stored(vectors.where((F.size("embedding") == width) & good).select("vec_id", F.transform("embedding", lambda x: scaled(x, scale)).alias("vector")), "scaled-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(order, "vector").select("vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, width)
    if not len(centroids):
        return Clusters(rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids)
    for _ in range(rounds):
        sums = rows.select("vector").mapInArrow(_sum(centroids), "at int, total long").groupBy("at").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))
        total = np.zeros(len(centroids) * (width + 1), object)
        for r in sums.collect():
            total[r["at"]] = int(r["total"])
        total = total.reshape(len(centroids), -1)
        moved = centroids.copy()
        for i in np.flatnonzero(total[:, -1]):
            moved[i] = total[i, :-1] // total[i, -1]
        if (moved == centroids).all():  # every further round would give the same
            break
        centroids = moved
    return Clusters(stored(rows.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"), "clusters"), centroids)


def centroid_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster and squared distance, with the inertia and a digest of the centroid."""
    found = cluster_vectors(read(spark, folder, "embeddings"))
    names = [(i, ",".join(str(x) for x in c)) for i, c in enumerate(found.centroids.tolist())]
    names = spark.createDataFrame(names, "cluster int, components string").select("cluster", F.sha2("components", 256).alias("centroid_sha256"))
    inertia = found.members.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    inertia = inertia.join(names, "cluster").crossJoin(found.members.agg(F.try_sum("distance").alias("inertia")))
    return found.members.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
