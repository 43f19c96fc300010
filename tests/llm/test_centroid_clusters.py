import hashlib
import math

import numpy as np
import pytest

from trendlake.llm.centroid_clusters import bit_planes, cluster_vectors, from_planes, products

VECTORS = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, k, rounds, seed=2):
    """k-means with Python's whole numbers."""
    fit = lambda v: v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if i is not None and fit(v)]
    chance = lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[0])
    centroids = [v for _, v in sorted(whole, key=chance)[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: [min((distance(v, c), n) for n, c in enumerate(centroids)) for _, v in whole]
    for _ in range(rounds):
        nearest = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(whole, nearest) if c == n]
            centroids[n] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[n]
    nearest = assign()
    inertia = lambda n: min(sum(d for d, c in nearest if n in (None, c)), (1 << 63) - 1)
    return sorted((i, c, d, inertia(c), inertia(None), centroids[c]) for (i, _), (d, c) in zip(whole, nearest))


@pytest.mark.parametrize("scale", [1, 1e6])
def test_equals_plain_clustering(spark, scale):
    r = np.random.default_rng(3)
    centres = r.normal(size=(6, 64))
    rows = [(i, (scale * (centres[i % 6] + 0.4 * r.normal(size=64))).tolist(), "x") for i in range(400)]
    found = cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), k=9, rounds=3)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 9, 3)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    same = [0.5] * 64
    rows = [(1, same, "a"), (1, same, "a"), (2, same, None), (3, [-0.25, *same[1:]], ""), (None, same, "n"), (5, None, "n"), (6, same[1:], "n"),
            (7, [nan, *same[1:]], "n"), (8, [None, *same[1:]], "n"), (9, [-inf, *same[1:]], "n"), (10, [], "n"), (11, [-0.001] * 64, "s")]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = sorted(map(tuple, cluster_vectors(vectors, k=3, rounds=2).collect()))
    assert found == plain_clusters(rows, 3, 2) and [x[0] for x in found] == [1, 1, 2, 3, 11]
    assert sorted(map(tuple, cluster_vectors(vectors).collect())) == plain_clusters(rows, 40, 5)
    assert cluster_vectors(vectors.limit(0)).count() == 0


def test_products_of_planes():
    r = np.random.default_rng(1)
    for size in (1, 200, 1 << 20, 1 << 50):
        a, b = r.integers(-size, size + 1, (2, 20, 64))
        assert (from_planes(bit_planes(a)) == a).all()
        assert (products(bit_planes(a), bit_planes(b)) == (a.astype(object) * b).sum(axis=1)).all()
