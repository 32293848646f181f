"""Clustering of vectors around centroids, in whole numbers, so that every run gives the same.

Components are multiplied by ``SCALE`` and rounded down.  A vector's nearest centroid is found by
the threshold algorithm: for every dimension the centroids stand in a list sorted by value, and
each list is walked outward from the vector's own value.  A centroid met in any list has its exact
distance worked out.  The squares of how far the walks have come add up to a bound that no centroid
still unmet can be below, and the search of a vector stops once this bound exceeds its best distance.

Defined results: vectors that are NULL, have another number of components, or hold a component that
is NULL, not finite or beyond ``LARGEST`` (whose squares would not fit 64 bits) are left out.
Repeated rows count as often as they occur.  With fewer vectors than clusters, there are as
many clusters as vectors.  An empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import stored

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
LARGEST = 1 << 17
BLOCK = 4096


def whole_vectors(vectors: DataFrame, value: str, dimensions: int = DIMENSIONS, key: str = "vec_id") -> DataFrame:
    """``key`` and ``whole``: the scaled components as 32-bit integers, lowest byte first."""
    x = F.col(value)
    usable = (F.size(x) == dimensions) & F.forall(x, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            rows = np.floor(given * SCALE).astype("<i4")
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array([r.tobytes() for r in rows], pa.binary())], [key, "whole"])

    kept = vectors.where(usable).select(key, x.cast("array<double>").alias("x"))
    return kept.mapInArrow(run, f"{key} {vectors.schema[key].dataType.simpleString()}, whole binary")


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    count, dimensions = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # Walls at both ends stand further off than any centroid can.
    wall = np.int64(1) << 30
    lists = np.vstack([np.full(dimensions, -wall), np.take_along_axis(centroids, order, 0), np.full(dimensions, wall)])
    columns = np.arange(dimensions)
    above = 1 + (vectors[:, None, :] > centroids[None]).sum(axis=1)
    below = above - 1
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.full(len(vectors), count)
    met = np.zeros((len(vectors), count), bool)
    active = np.arange(len(vectors))
    for _ in range(count):
        own, up, down = vectors[active], above[active], below[active]
        rise, fall = lists[up, columns] - own, own - lists[down, columns]
        upward = rise <= fall
        bound = (np.minimum(rise, fall) ** 2).sum(axis=1)
        going = bound <= best[active]
        if not going.any():
            break
        active, own, up, down, upward = active[going], own[going], up[going], down[going], upward[going]
        reached = order[np.where(upward, up, down) - 1, columns]
        new = np.zeros((len(active), count), bool)
        new[np.arange(len(active))[:, None], reached] = True
        new &= ~met[active]
        met[active] |= new
        above[active], below[active] = up + upward, down - ~upward
        for c in range(count):
            rows = np.flatnonzero(new[:, c])
            distance = ((own[rows] - centroids[c]) ** 2).sum(axis=1)
            at = active[rows]
            nearer = (distance < best[at]) | ((distance == best[at]) & (c < cluster[at]))
            best[at[nearer]], cluster[at[nearer]] = distance[nearer], c
    return cluster, best


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK):
            part = batch.slice(first, BLOCK)
            yield part, np.frombuffer(b"".join(part.column("whole").to_pylist()), "<i4").reshape(-1, dimensions).astype(np.int64)


def moved(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: rounded-down means of their vectors; a centroid without vectors stays.

    Tasks send one row of sums for each cluster, so what reaches the driver does not grow with the vectors."""
    count, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for _, vectors in _blocks(batches, dimensions):
            cluster, _ = nearest(vectors, centroids)
            for c in range(count):
                of_cluster = vectors[cluster == c]
                sums[c] += of_cluster.sum(axis=0)
                sizes[c] += len(of_cluster)
        yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), pa.array(sizes), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["c", "n", "s"])

    parts = whole.select("whole").mapInArrow(run, "c int, n long, s array<long>").where("n > 0")
    total: list[Column] = [F.sum(F.col("s")[d].cast("decimal(38,0)")).alias(f"s{d}") for d in range(dimensions)]
    out = centroids.copy()
    for row in parts.groupBy("c").agg(F.sum("n").alias("n"), *total).collect():
        out[row["c"]] = [int(s) // row["n"] for s in row[2:]]
    return out


def cluster_vectors(
    vectors: DataFrame, value: str, seed: int, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, key: str = "vec_id"
) -> DataFrame:
    """``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid`` of every vector.

    The first centroids are the vectors with the smallest SHA-256 of ``<seed>:<key>``."""
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors, value, dimensions, key))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = whole.orderBy(drawn, "whole").limit(clusters).select("whole").collect()
    schema = f"{key} {vectors.schema[key].dataType.simpleString()}, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.frombuffer(b"".join(bytes(r.whole) for r in first), "<i4").reshape(-1, dimensions).astype(np.int64)
    for _ in range(rounds):
        before, centroids = centroids, moved(whole, centroids)
        if (before == centroids).all():
            break

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in _blocks(batches, dimensions):
            cluster, distance = nearest(block, centroids)
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], [key, "cluster", "distance"])

    assigned = stored(whole.mapInArrow(run, schema))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    each = [(c, inertia.get(c, 0), sum(inertia.values()), centroid) for c, centroid in enumerate(centroids.tolist())]
    found = spark.createDataFrame(each, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(found), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
