import math

import numpy as np
import pytest

from trendlake.llm.vector_search import nearest_by_product

VECTORS = "vec_id long, embedding array<double>"


def plain_search(rows, queries, k):
    """All whole-number products, cut to 64 bits and sorted."""
    product = lambda v, w: max(-(1 << 63), min(sum(a * b for a, b in zip(v, w)), (1 << 63) - 1))
    fit = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and fit(v)]
    out = []
    for q, v in sorted({i: min(w for j, w in whole if j == i) for i, _ in whole}.items()):
        if q in queries:
            scores = sorted((-product(v, w), i) for i, w in whole if i != q and len(w) == len(v))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("scale, block", [(1, 4096), (1, 3), (1e4, 4096), (1e9, 4096)])
def test_equals_all_products(spark, scale, block):
    r = np.random.default_rng(1)
    centres = r.normal(size=(5, 40))
    rows = [(i, (scale * np.round(centres[i % 5] + 0.3 * r.normal(size=40), 1)).tolist()) for i in range(1500)]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    found = nearest_by_product(vectors, vectors.where("vec_id % 100 = 0"), 5, block=block)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, set(range(0, 1500, 100)), 5)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [nan, 1.0]), (3, [1.0, None]), (4, [inf, 0.0]), (5, [1.0]), (6, [1.0, 2.0]), (7, [1.0, 2.0]), (8, [-1.0, 0.001]), (None, [1.0, 1.0]), (9, [])]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = sorted(map(tuple, nearest_by_product(vectors, vectors.where("vec_id <= 5"), 2).collect()))
    assert found == plain_search(rows, {0, 1, 2, 3, 4, 5}, 2) == [(0, 1, 6, 327680), (0, 2, 7, 327680)]
    assert nearest_by_product(vectors.limit(0), vectors, 2).count() == 0
    assert nearest_by_product(vectors, vectors.limit(0), 2).count() == 0


def test_repeated_rows(spark):
    """Copies of a query are neither its neighbours nor searched again; copies of others each count."""
    r = np.random.default_rng(2)
    rows = [(i, r.normal(size=20).round(1).tolist()) for i in range(60)]
    rows = rows[:1] * 40 + rows[1:2] * 3 + [(0, rows[5][1])] + rows
    vectors = spark.createDataFrame(rows, VECTORS).repartition(2)
    found = nearest_by_product(vectors, vectors.where("vec_id < 3"), 4)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, {0, 1, 2}, 4)
