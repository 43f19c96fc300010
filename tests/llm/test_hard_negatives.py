import math

import numpy as np
import pytest

from trendlake.llm.hard_negatives import mine_hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int"


def plain_negatives(rows, anchors, positives=5, negatives=3):
    """Every window of every anchor, searched on its own."""
    fit = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    whole = [(i, [math.floor(256 * x) for x in v], y) for i, v, y in rows if i is not None and y is not None and fit(v)]
    out = []
    for a in anchors:
        own = min(((v, y) for i, v, y in whole if i == a), default=None)
        if own is None:
            continue
        scored = sorted((-sum(x * z for x, z in zip(own[0], v)), i, y) for i, v, y in whole if i != a and len(v) == len(own[0]))
        for p, positive, _ in [s for s in scored if s[2] == own[1]][:positives]:
            window = [(-n, i) for n, i, y in scored if y != own[1] and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, positive, r + 1, i, -p, n) for r, (n, i) in enumerate(window[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("scale, block", [(1, 4096), (1, 4), (1e6, 4096)])
def test_equals_plain_search(spark, scale, block):
    r = np.random.default_rng(5)
    centres = r.normal(size=(4, 24))
    rows = [(i, (scale * np.round(centres[i % 4] + 0.5 * r.normal(size=24), 1)).tolist(), (i + (i % 7 == 0)) % 4) for i in range(900)]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(4)
    found = mine_hard_negatives(vectors, vectors.where("vec_id % 50 = 0"), block=block)
    expected = plain_negatives(rows, range(0, 900, 50))
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (2, [0.9, 0.9], 2), (2, [0.9, 0.9], 2), (3, [0.5, 0.5], 2), (4, [0.5, 0.4999], 2), (5, [0.7, 0.7], 3),
            (6, [0.8, 0.8], None), (7, None, 2), (8, [nan, 0.8], 2), (9, [0.8, None], 2), (None, [0.8, 0.8], 2), (10, [0.8], 2), (11, [-1.0, -1.0], 4), (12, [1.0, 1.0], 4), (13, [], 5), (14, [], 5)]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = sorted(map(tuple, mine_hard_negatives(vectors, vectors).collect()))
    assert found == plain_negatives(rows, range(15)) and (0, 1, 3, 5, 131072, 91648) in found
    assert mine_hard_negatives(vectors.limit(0), vectors).count() == 0
    assert mine_hard_negatives(vectors, vectors.limit(0)).count() == 0
