"""Mine hard negatives: vectors of another label that are nearly as similar to an anchor as its positives are.

Each positive of an anchor allows the negatives of a window of scores, from a
lowest to a highest share of its own score. The windows of one anchor overlap,
so they aren't searched one by one. Their upper limits split the scores into
disjoint slots instead; every task keeps the best few negatives of each slot, and
so does the merge. A window then takes the best ones of all slots from its own
down, which are merged once, from the lowest slot up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from trendlake.llm.whole_vectors import LARGEST_PRODUCT, Best, exact_products, in_blocks, one_per_id, whole_vectors

#: Anchors that are searched at once and held by every worker.
ANCHOR_BLOCK = 4096
#: Vectors that a task compares with the anchors at once.
CHUNK = 1024

#: Anchors of one length of vector: ids, labels, vectors.
Anchors = tuple[np.ndarray, np.ndarray, np.ndarray]


def anchors_by_length(rows: list[Row]) -> dict[int, Anchors]:
    """A block of anchors; labels are numbers."""
    ids, labels = (np.array([r[name] for r in rows], np.int64) for name in ("vec_id", "label"))
    return {v.shape[1]: (ids[own], labels[own], v) for own, v in whole_vectors(pa.array([r.vector for r in rows], pa.list_(pa.float64())))}


def scored(vectors: DataFrame, anchors: Broadcast, best: Callable[[int, int], Best], wanted: Callable[..., tuple]) -> DataFrame:
    """(anchor_id, slot, vec_id, score): what each task finds best for the anchors among its vectors.

    ``best`` makes the lists to fill for a number of anchors of one length.
    ``wanted`` is given that length, the lists, the scores of anchors (rows) and
    vectors (columns) and whether their labels are equal; it returns the pairs
    that may matter, as rows, columns and slots.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = {n: best(n, len(known[0])) for n, known in anchors.value.items()}
        for batch in batches:
            for first in range(0, batch.num_rows, CHUNK):
                part = batch.slice(first, CHUNK)
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                for rows, values in whole_vectors(part.column("vector")):
                    n = values.shape[1]
                    if n in lists:
                        own, kinds, known = anchors.value[n]
                        scores = exact_products(known, values)
                        apart = own[:, None] != ids[rows]
                        anchor, column, slot = wanted(n, lists[n], scores, kinds[:, None] == labels[rows], apart)
                        slots = len(lists[n].least) // len(own)
                        lists[n].add(anchor * slots + slot, ids[rows][column], scores[anchor, column])
        for n, found in lists.items():
            group, ids, scores = found.found
            own = anchors.value[n][0]
            anchor, slot = np.divmod(group, len(found.least) // len(own))
            yield pa.RecordBatch.from_arrays([pa.array(own[anchor]), pa.array(slot), pa.array(ids), pa.array(scores)], ["anchor_id", "slot", "vec_id", "score"])

    return vectors.mapInArrow(run, "anchor_id long, slot long, vec_id long, score long")


def leading(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each anchor and slot, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def find_positives(vectors: DataFrame, anchors: Broadcast, k: int) -> DataFrame:
    """Each anchor's ``k`` best vectors of its own label."""

    def wanted(n: int, best: Best, scores: np.ndarray, same: np.ndarray, apart: np.ndarray) -> tuple:
        anchor, column = np.nonzero(same & apart & (scores >= best.least.astype(scores.dtype)[:, None]))
        return anchor, column, 0

    return leading(scored(vectors, anchors, lambda n, count: Best(count, k), wanted), k)


def score_limits(anchors: dict[int, Anchors], positives: list[Row], k: int, low: int, high: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For anchors of each length: the lowest and highest scores of their windows, best positive first; an impossible window where one is missing."""
    scores: dict[int, list[int]] = {}
    for row in sorted(positives, key=lambda r: r.rank):
        scores.setdefault(row.anchor_id, []).append(row.score)
    limits = {}
    for n, (ids, *_) in anchors.items():
        lowest, highest = np.full((len(ids), k), LARGEST_PRODUCT), np.full((len(ids), k), -LARGEST_PRODUCT - 1)
        for i, anchor in enumerate(ids.tolist()):
            for slot, score in enumerate(scores.get(anchor, ())):
                lowest[i, slot], highest[i, slot] = -(-low * score // 100), high * score // 100
        limits[n] = lowest, highest
    return limits


def find_negatives(vectors: DataFrame, anchors: Broadcast, limits: Broadcast, positives: int, k: int) -> DataFrame:
    """The ``k`` best vectors of other labels in each slot of each anchor.

    Slot i holds the scores up to the highest of window i that are above the
    highest of window i + 1.
    """

    def wanted(n: int, best: Best, scores: np.ndarray, same: np.ndarray, apart: np.ndarray) -> tuple:
        lowest, highest = limits.value[n]
        kind = scores.dtype
        # In floats, limits are rounded only beyond all scores of the chunk.
        anchor, column = np.nonzero((scores <= highest[:, :1].astype(kind)) & (scores >= lowest.min(axis=1, keepdims=True).astype(kind)) & ~same & apart)
        score = scores[anchor, column].astype(np.int64)
        slot = (highest[anchor] >= score[:, None]).sum(axis=1) - 1
        on = score >= lowest[anchor, slot]
        return anchor[on], column[on], slot[on]

    return leading(scored(vectors, anchors, lambda n, count: Best(count * positives, k), wanted), k)


def merged_slots(negatives: DataFrame, positives: int, k: int) -> DataFrame:
    """(anchor_id, windows): for each slot, the best ``k`` negatives of it and all lower ones."""
    row = F.struct((-F.col("score")).alias("order"), "vec_id", "slot")
    merged = negatives.groupBy("anchor_id").agg(F.collect_list(row).alias("found")).withColumn(f"from_{positives}", F.slice("found", 1, 0))
    within = lambda slot: F.filter("found", lambda x: x.slot == slot)
    for slot in reversed(range(positives)):
        merged = merged.withColumn(f"from_{slot}", F.slice(F.array_sort(F.concat(within(slot), f"from_{slot + 1}")), 1, k))
    return merged.select("anchor_id", F.array(*(f"from_{slot}" for slot in range(positives))).alias("windows"))


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    block: int = ANCHOR_BLOCK,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    Scores are inner products of vectors whose components are scaled by 256 and
    rounded down. An anchor's ``positives`` best vectors of its own label are its
    positives. For each of them, the ``negatives`` best vectors of other labels
    follow whose scores are ``low`` to ``high`` percent of the positive's; ties go
    to the smaller id. Labels are whole numbers. Rows whose id, label or vector is
    null or whose vector holds a null, infinite or NaN component take no part, and
    only vectors of the same length are compared. Each id is an anchor once, with
    its least vector, and never its own positive or negative; other rows that
    repeat an id each count.
    """
    narrow = lambda df: df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).cast("long").alias("label")).where(
        "vec_id IS NOT NULL AND label IS NOT NULL"
    )
    spark, searched = vectors.sparkSession, narrow(vectors)

    def answer(shared: Broadcast, path: str) -> None:
        find_positives(searched, shared, positives).write.mode("append").parquet(f"{path}/positives")
        ids = spark.createDataFrame([(int(i),) for known in shared.value.values() for i in known[0]], "anchor_id long")
        found = spark.read.parquet(f"{path}/positives").join(F.broadcast(ids), "anchor_id").collect()
        limits = spark.sparkContext.broadcast(score_limits(shared.value, found, positives, low, high))
        find_negatives(searched, shared, limits, positives, negatives).write.mode("append").parquet(f"{path}/negatives")
        limits.destroy()

    path = in_blocks(one_per_id(narrow(anchors), "label"), block, anchors_by_length, answer)
    windows = merged_slots(spark.read.parquet(f"{path}/negatives"), positives, negatives)
    known = spark.read.parquet(f"{path}/positives").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank")
    listed = known.join(windows, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(F.element_at("windows", F.col("rank"))).alias("place", "row"))
    score = -F.col("row.order")
    above = score.cast("decimal(38,0)") * 100 >= F.col("positive_score").cast("decimal(30,0)") * low
    return listed.where(above).select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("row.vec_id").alias("negative_id"), "positive_score", score.alias("negative_score"))
