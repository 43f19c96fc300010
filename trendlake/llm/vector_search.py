"""Exact search for the vectors with the largest inner products, by branch and bound over blocks of dimensions.

Candidates are held dimension by dimension. After each block of dimensions, the
part of the product that is still missing is bounded by the product of the
remaining lengths of both vectors; pairs that can't reach a query's best results
any more are dropped, and the remaining ones are compacted before the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.llm.whole_vectors import Best, exact_products, exact_type, in_blocks, one_per_id, whole_vectors

#: Queries that are searched at once and held by every worker; more are searched block after block.
QUERY_BLOCK = 4096
#: Candidates that a task compares with the queries at once.
CHUNK = 1024
DIMENSION_BLOCK = 16


def remaining(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector's part from each block of dimensions on; slightly more, for rounding."""
    squares = np.add.reduceat(vectors.astype(np.float64) ** 2, np.arange(0, vectors.shape[1], DIMENSION_BLOCK), axis=1)
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-9)


class Search:
    """Queries of one length, with the best ``k`` candidates that a task has found for each so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries = ids, queries
        self.rest = remaining(queries) if queries.shape[1] else None
        self.best = Best(len(ids), k)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        kind = exact_type(self.queries, vectors)
        if kind is None or not vectors.shape[1]:
            query, candidate = np.divmod(np.arange(len(self.ids) * len(ids)), len(ids))
            return self.keep(query, ids[candidate], exact_products(self.queries, vectors).ravel())
        queries, columns = self.queries.astype(kind), np.ascontiguousarray(vectors.T, kind)
        least, k = self.best.least.astype(kind), self.best.k
        if not len(self.best.found[0]) and len(ids) > k:
            # The first candidates' own scores tell from where on a pair matters.
            scores = queries @ columns
            scores[self.ids[:, None] == ids] = -np.inf
            least = np.maximum(least, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])
        rest = remaining(vectors)
        partial = queries[:, :DIMENSION_BLOCK] @ columns[:DIMENSION_BLOCK]
        query = None
        for block, first in enumerate(range(DIMENSION_BLOCK, vectors.shape[1], DIMENSION_BLOCK), 1):
            span = slice(first, first + DIMENSION_BLOCK)
            if query is None:
                possible = partial + self.rest[:, block, None].astype(kind) * rest[:, block].astype(kind) * kind.type(1.00001) + 1 >= least[:, None]
                if possible.mean() > 0.1:
                    partial += queries[:, span] @ columns[span]
                    continue
                query, candidate = np.nonzero(possible)
                partial = partial[query, candidate]
            else:
                on = partial + self.rest[query, block] * rest[candidate, block] + 1 >= least[query]
                query, candidate, partial = query[on], candidate[on], partial[on]
            partial = partial + np.einsum("ij,ji->i", queries[query, span], columns[span, candidate])
        if query is None:
            query, candidate = np.nonzero(partial >= least[:, None])
            partial = partial[query, candidate]
        self.keep(query, ids[candidate], partial)

    def keep(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Keep the best of these scored pairs; a query's own id is no candidate."""
        others = ids != self.ids[query]
        self.best.add(query[others], ids[others], scores[others])


def queries_by_length(rows: list[Row]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """A block of queries, as ids and vectors of equal length."""
    ids = np.array([r.vec_id for r in rows], np.int64)
    return {v.shape[1]: (ids[own], v) for own, v in whole_vectors(pa.array([r.vector for r in rows], pa.list_(pa.float64())))}


def search_block(vectors: DataFrame, queries: Broadcast, k: int) -> DataFrame:
    """The best ``k`` candidates of each task for each of a block of queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {n: Search(ids, matrix, k) for n, (ids, matrix) in queries.value.items()}
        for batch in batches:
            for first in range(0, batch.num_rows, CHUNK):
                part = batch.slice(first, CHUNK)
                ids = part.column("vec_id").to_numpy()
                for rows, matrix in whole_vectors(part.column("vector")):
                    if matrix.shape[1] in searches:
                        searches[matrix.shape[1]].add(ids[rows], matrix)
        for s in searches.values():
            query, ids, scores = s.best.found
            yield pa.RecordBatch.from_arrays([pa.array(s.ids[query]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def nearest_by_product(
    vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", block: int = QUERY_BLOCK
) -> DataFrame:
    """Each query's ``k`` vectors with the largest inner products: query_id, rank (from 1), vec_id, score.

    Components are scaled by 256 and rounded down first, so scores are whole
    numbers and exact (beyond 64 bits: the nearest 64-bit number). Ties go to the
    smaller id; rows with the query's own id are no candidates, nor are vectors
    of another length. Rows whose id or vector is null or holds a null, infinite
    or NaN component take no part. Each id is searched once, with its least
    vector; candidates that repeat an id each count. Queries are taken in blocks,
    each compared with all vectors where they are read; only each task's best
    results are shuffled.
    """
    narrow = lambda df: df.where(F.col(vec_id).isNotNull()).select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    searched, best = narrow(vectors), Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def answer(shared: Broadcast, path: str) -> None:
        search_block(searched, shared, k).write.mode("append").parquet(f"{path}/found")

    found = vectors.sparkSession.read.parquet(f"{in_blocks(one_per_id(narrow(queries)), block, queries_by_length, answer)}/found")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors most similar to each query vector; every fiftieth id is a query."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_by_product(vectors, vectors.where(F.col("vec_id") % 50 == 0))
