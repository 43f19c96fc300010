"""Cluster vectors around centroids with exact whole-number distances, taken from bit planes.

The 64 components of a vector are whole numbers. Bit n of all of them together is
one 64-bit number, the vector's n-th bit plane. The number of bits that two
planes have in common, weighted by the places of both, summed over all pairs of
planes, is the inner product of two vectors; with the squares of both it gives
their distance. The planes take a fraction of the vectors' room, and every round
reads only them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.whole_vectors import whole_vectors
from trendlake.session import work_dir

#: Components of a vector: as many as a plane has bits.
COMPONENTS = 64
#: Vectors that a task compares with the centroids at once.
CHUNK = 4096
LARGEST_DISTANCE = (1 << 63) - 1


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Vectors of 64 whole numbers as their bit planes, in two's complement: as many as the largest number needs."""
    bits = max(int(values.max(initial=0)), ~int(values.min(initial=0))).bit_length() + 1
    set_bits = [np.packbits((values >> b).astype(np.uint8) & 1, axis=1, bitorder="little").view("<u8") for b in range(bits)]
    return np.concatenate(set_bits, axis=1)


def places(planes: np.ndarray) -> np.ndarray:
    """What a bit of each plane is worth; the last plane holds the signs."""
    worth = np.left_shift(1, np.arange(planes.shape[1], dtype=np.int64))
    worth[-1] *= -1
    return worth


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The vectors of 64 whole numbers that have these planes."""
    values = np.zeros((len(planes), COMPONENTS), np.int64)
    for plane, worth in zip(planes.T, places(planes)):
        values += worth * np.unpackbits(np.ascontiguousarray(plane).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return values


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of vectors given by their planes, one for each pair of entries that broadcasting forms.

    Products that may not fit into 64 bits are computed without a limit.
    """
    wide = a.shape[-1] + b.shape[-1] > 56
    total = 0
    for i, x in enumerate(places(a.reshape(-1, a.shape[-1]))):
        part = 0
        for j, y in enumerate(places(b.reshape(-1, b.shape[-1]))):
            part = part + y * np.bitwise_count(a[..., i] & b[..., j])
        total = total + (int(x) * part.astype(object) if wide else x * part)
    return total


@dataclass
class Centroids:
    """The centroids of all clusters, small enough to be sent to every worker."""

    components: list[list[int]]

    def __post_init__(self) -> None:
        self.planes = bit_planes(np.array(self.components, np.int64).reshape(-1, COMPONENTS))

    def nearest(self, planes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
        distances = products(planes, planes)[:, None] - 2 * products(planes[:, None], self.planes[None]) + products(self.planes, self.planes)[None]
        cluster = distances.argmin(axis=1)
        return cluster, np.minimum(distances[np.arange(len(planes)), cluster], LARGEST_DISTANCE).astype(np.int64)


def pack(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, planes) of every usable vector, stored for the rounds to read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in whole_vectors(batch.column(1)):
                if values.shape[1] == COMPONENTS:
                    planes = bit_planes(values.astype(np.int64)).view(np.int64)
                    lists = pa.ListArray.from_arrays(np.arange(len(planes) + 1, dtype=np.int32) * planes.shape[1], planes.ravel())
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), lists], ["vec_id", "planes"])

    path = work_dir(vectors.sparkSession, "bit-planes")
    narrow = vectors.where(F.col(vec_id).isNotNull()).select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    narrow.mapInArrow(run, narrow.select("vec_id", F.array(F.lit(0).cast("long")).alias("planes")).schema).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def plane_chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and planes of the vectors of a batch, some at a time, with equally many planes."""
    for first in range(0, batch.num_rows, CHUNK):
        part = batch.slice(first, CHUNK)
        lists = part.column("planes")
        counts = np.diff(lists.offsets.to_numpy())
        for n in np.unique(counts):
            rows = pa.array(np.flatnonzero(counts == n))
            yield part.column("vec_id").take(rows), lists.take(rows).flatten().to_numpy().view(np.uint64).reshape(-1, n)


def cluster_sums(packed: DataFrame, centroids: Centroids) -> dict[int, tuple[int, int, list[int]]]:
    """Each non-empty cluster's number of vectors, the sum of their distances and the sums of their components.

    Every task adds up its own vectors, so one row for each task and cluster is shuffled.
    """
    shared = packed.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, planes in plane_chunks(batch):
                cluster, distance = shared.value.nearest(planes)
                values = from_planes(planes)
                for c in np.unique(cluster).tolist():
                    own = cluster == c
                    found = [int(own.sum()), sum(distance[own].tolist()), *values[own].sum(axis=0).tolist()]
                    sums[c] = sums.get(c, 0) + np.array(found, object)
        rows = [(c, i, str(x)) for c, found in sums.items() for i, x in enumerate(found)]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int32(), pa.int32(), pa.string()))], ["cluster", "part", "total"])

    parts = packed.mapInArrow(run, "cluster int, part int, total string")
    totals = parts.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    found: dict[int, list[int]] = {}
    for row in sorted(totals):
        found.setdefault(row.cluster, []).append(int(row.total))
    shared.destroy()
    return {c: (x[0], x[1], x[2:]) for c, x in found.items()}


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) per vector, after ``rounds`` rounds of k-means.

    Components are scaled by 256 and rounded down first; all further arithmetic is
    exact. Centroids start as the ``k`` vectors whose ids have the smallest SHA-256
    together with ``seed``, and become the rounded-down means of their vectors; one
    without vectors stays. Of equally near centroids the first counts. Rows take
    part if their vector has 64 components, none null, infinite or NaN, and their
    id isn't null; rows that repeat an id each count. Distances are squared, and
    numbers beyond 64 bits are given as the largest one.
    """
    spark = vectors.sparkSession
    packed = pack(vectors, vec_id, vector)
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(chance, "vec_id", "planes").limit(k).select("planes").collect()
    centroids = Centroids([from_planes(np.array([r.planes], np.int64).view(np.uint64))[0].tolist() for r in first])
    for last in [False] * rounds + [True]:
        sums = cluster_sums(packed, centroids) if first else {}
        if not last:
            centroids = Centroids([[t // sums[c][0] for t in sums[c][2]] if c in sums else old for c, old in enumerate(centroids.components)])
    shared = spark.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, planes in plane_chunks(batch):
                cluster, distance = shared.value.nearest(planes)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = packed.mapInArrow(run, packed.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema)
    least = lambda x: min(x, LARGEST_DISTANCE)
    inertia = least(sum(x[1] for x in sums.values()))
    clusters = spark.createDataFrame(
        [(c, least(x[1]), inertia, centroids.components[c]) for c, x in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(F.col("vec_id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every stored vector, with a digest of the cluster's centroid."""
    found = cluster_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
