"""Clusters from bit planes against plain arithmetic."""

import hashlib
import math
import random

import numpy as np
import pytest

from salesframe.llm import plane_clusters


def plain_clusters(vectors, k, rounds):
    """vectors: id -> 64 whole numbers."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for step in range(rounds + 1):
        found = {i: min((apart(v, c), n) for n, c in enumerate(centroids)) for i, v in vectors.items()}
        for n in range(len(centroids) if step < rounds else 0):
            own = [vectors[i] for i, (_, m) in found.items() if m == n]
            if own:
                centroids[n] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    return {i: (n, d) for i, (d, n) in found.items()}, centroids


@pytest.mark.parametrize("scale", [256.0, 1.0])
def test_clusters(spark, scale):
    draw = random.Random(2)
    value = lambda i: draw.choice([draw.uniform(-1, 1), draw.uniform(-1, 1) * 10 ** (i % 4), -1.0, 0.0, 1.0])
    rows = [(i, [value(i) for _ in range(64)], "clash") for i in range(300)]
    rows += [(300 + i, rows[7][1], "x") for i in range(30)]
    bad = [None, [], [0.5] * 63, [0.5] * 65, [0.5] * 63 + [None], [math.nan] + [0.5] * 63, [0.5] * 63 + [math.inf]]
    rows += [(500 + i, v, "x") for i, v in enumerate(bad)]
    vectors = spark.createDataFrame(rows, "vec long, v array<double>, planes string").repartition(4)
    members, clusters = plane_clusters.centroid_clusters(vectors, "vec", "v", k=12, rounds=3, scale=scale)
    want, centroids = plain_clusters({i: [math.floor(scale * x) for x in v] for i, v, _ in rows if i < 500}, 12, 3)
    assert {r.vec: (r.cluster, r.distance) for r in members.collect()} == want
    for r in clusters.collect():
        own = [d for n, d in want.values() if n == r.cluster]
        assert (r.n, r.inertia, r.centroid) == (len(own), sum(own), centroids[r.cluster])


def test_few_rows_without_id(spark):
    rows = [(None, [1.0] * 64), (None, [1.0] * 64), (None, [2.0] * 64)]
    members, clusters = plane_clusters.centroid_clusters(spark.createDataFrame(rows, "id long, vector array<float>"), "id", "vector")
    assert members.count() == 3 and {r.inertia for r in clusters.collect()} == {0}


def test_empty_table(spark):
    members, clusters = plane_clusters.centroid_clusters(spark.createDataFrame([], "id long, vector array<float>"), "id", "vector")
    assert members.count() == 0 and clusters.count() == 0


def test_largest_numbers():
    most = (1 << (plane_clusters.MOST_PLANES - 1)) - 1
    values = np.array([[most] * 64, [-most - 1] * 64, [0] * 64, [-1, 1] * 32])
    planes = plane_clusters.packed(values)
    assert (plane_clusters.unpacked(planes) == values).all()
    assert plane_clusters.dot_products(planes, planes).tolist() == (values @ values.T).tolist()
    with pytest.raises(ValueError, match="bits"):
        plane_clusters.packed(values * 2)
