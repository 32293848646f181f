"""Clusters against plain integer arithmetic over all vectors and centroids."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from fleetlens.llm.centroids import cluster_vectors, nearest

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(vectors, seed, clusters, rounds):
    """Every vector against every centroid, with Python's own integers."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    centroids = [whole[i] for i in first]

    def assign():
        distances = {i: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for i, v in whole.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in distances.items()}

    for _ in range(rounds):
        members = assign()
        for c in range(len(centroids)):
            of_cluster = [whole[i] for i, (k, _) in members.items() if k == c]
            if of_cluster:
                centroids[c] = [sum(x) // len(of_cluster) for x in zip(*of_cluster)]
    return assign()


def test_clusters_equal_plain_arithmetic(spark):
    source = np.random.default_rng(3)
    vectors = {i: v for i, v in enumerate((source.normal(0, 1, (300, 5)) * source.choice([0.01, 1, 50], (300, 1))).tolist())}
    vectors |= {300 + i: vectors[i % 3] for i in range(40)}
    docs = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA).repartition(5)
    got = cluster_vectors(docs, "embedding", seed=7, clusters=4, rounds=3, dimensions=5).collect()
    expected = plain_clusters(vectors, 7, 4, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == expected
    for r in got:
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in expected.values())


def test_the_walk_finds_the_first_of_the_nearest():
    source = np.random.default_rng(1)
    for spread in (1, 3, 1000):
        vectors, centroids = source.integers(-spread, spread + 1, (500, 6)), source.integers(-spread, spread + 1, (9, 6))
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster, distance = nearest(vectors, centroids)
        assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1e300, 1.0]), (1, [1.0, 2.0])]
    docs = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    got = cluster_vectors(docs, "embedding", seed=0, dimensions=2).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.centroid) for r in got] == [(1, 0, 0, [1024, 2048])] * 2
    assert cluster_vectors(docs.limit(0), "embedding", seed=0, dimensions=2).count() == 0
