"""Vectors as whole numbers, their exact inner products, and searches by blocks of queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from trendlake.session import work_dir

SCALE = 256
#: Larger components count as this one, in either direction.
LARGEST = 1 << 50
#: Larger products count as this one, in either direction.
LARGEST_PRODUCT = (1 << 63) - 1


def whole_vectors(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: the rows that hold such vectors, and their components scaled by 256 and rounded down.

    Null vectors and those with a null, infinite or NaN component are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    for n in np.unique(lengths[lengths >= 0]).tolist():
        rows = np.flatnonzero(lengths == n)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), n)
        fit = np.isfinite(values).all(axis=1)
        if fit.any():
            yield rows[fit], np.clip(np.floor(SCALE * np.clip(values[fit], -LARGEST, LARGEST)), -LARGEST, LARGEST)


def exact_type(a: np.ndarray, b: np.ndarray) -> np.dtype | None:
    """The smallest float type in which all products of these vectors are exact, if any is."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return np.dtype(np.float32) if largest < 1 << 24 else np.dtype(np.float64) if largest < 1 << 53 else None


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Every inner product of a row of ``a`` and one of ``b``, without rounding."""
    kind = exact_type(a, b)
    if kind is not None:
        return a.astype(kind) @ b.astype(kind).T
    whole = lambda x: np.array([[int(v) for v in row] for row in x], object).reshape(x.shape)
    return np.clip(whole(a) @ whole(b).T, -LARGEST_PRODUCT, LARGEST_PRODUCT).astype(np.int64)


class Best:
    """The best ``k`` rows that a task has found for each of its groups so far; ties go to the smaller id."""

    def __init__(self, groups: int, k: int) -> None:
        self.k = k
        #: The score from which a further row of a group matters.
        self.least = np.full(groups, -LARGEST_PRODUCT)
        self.found = tuple(np.zeros(0, np.int64) for _ in range(3))

    def add(self, group: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores = scores.astype(np.int64)
        on = scores >= self.least[group]
        group, ids, scores = (np.concatenate([a, b[on]]) for a, b in zip(self.found, (group, ids, scores)))
        order = np.lexsort((ids, ~scores, group))
        group, ids, scores = group[order], ids[order], scores[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        self.found = tuple(x[rank < self.k] for x in (group, ids, scores))
        full = rank == self.k - 1
        self.least[group[full]] = scores[full]


def one_per_id(rows: DataFrame, *others: str) -> DataFrame:
    """The row with the least values of each ``vec_id``, of those whose ``vector`` is complete and finite."""
    complete = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(complete).groupBy("vec_id").agg(F.min(F.struct("vector", *others)).alias("row")).select("vec_id", "row.*")


def in_blocks(queries: DataFrame, block: int, prepare: Callable[[list[Row]], Any], answer: Callable[[Broadcast, str], None]) -> str:
    """Call ``answer`` for blocks of about ``block`` queries, one after the other; it appends what it finds below the returned folder.

    The driver and the workers hold only one block at a time, as ``prepare`` has made it, however many queries there are.
    """
    spark = queries.sparkSession
    path = work_dir(spark, "vector-queries")
    queries.write.parquet(f"{path}/queries")
    stored = spark.read.parquet(f"{path}/queries")
    blocks = max(1, -(-stored.count() // block))
    for b in range(blocks):
        shared = spark.sparkContext.broadcast(prepare(stored.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).collect()))
        answer(shared, path)
        shared.destroy()
    return path
