"""Typed chart entries: the shared base of the chart analytics.

An entry is one landing row, typed as the cleanser types it, with its batch
(source_file), capture time (from the batch stamp), trending day and publish
time. A video's snapshot in a batch is its entry there; when a batch lists a
video several times, per-column maxima form the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.casts import capture_time_from_batch, to_utc_instant, trending_day
from trendlake.operators.cleanse import typed_landing_columns


def cast_landing_values(landing: DataFrame) -> DataFrame:
    """Every landing row of every region typed, plus batch and parsed times."""
    return landing.select(
        *typed_landing_columns(),
        F.col("region"),
        F.col("source_file").alias("batch"),
        capture_time_from_batch(F.col("source_file")).alias("captured_at"),
        trending_day(F.col("trending_date")).alias("trending_day"),
        to_utc_instant(F.col("publish_time")).alias("published_at"),
    )


def snapshots(entries: DataFrame) -> DataFrame:
    """One row per (batch, video_id): copies and per-column maxima of the counters."""
    return entries.groupBy("batch", "video_id").agg(
        F.max("region").alias("region"),
        F.max("captured_at").alias("captured_at"),
        F.count(F.lit(1)).alias("copies"),
        F.max("views").alias("views"),
        F.max("likes").alias("likes"),
        F.max("comment_count").alias("comment_count"),
    )


def batch_sequence(entries: DataFrame) -> DataFrame:
    """Each region's distinct batches numbered 1.. in capture order (ties by batch).

    The window runs over distinct batches only (one row per collection run),
    never over entries, so a region holding most entries is not a hot task.
    """
    batches = entries.groupBy("region", "batch").agg(F.max("captured_at").alias("captured_at"))
    order = Window.partitionBy("region").orderBy(F.col("captured_at").asc_nulls_first(), F.col("batch"))
    last = Window.partitionBy("region")
    return batches.withColumn("seq", F.row_number().over(order)).withColumn("last_seq", F.max("seq").over(last))


def latest_snapshot(entries: DataFrame) -> DataFrame:
    """Each video's most recent snapshot anywhere.

    The latest batch has the greatest captured_at, ties broken by the greater
    region, then the greater batch; the columns are per-column maxima over the
    video's entries in that batch. Two partial aggregations, no window, so a
    video listed in many batches is combined map-side.
    """
    per_batch = entries.groupBy("video_id", "batch").agg(
        F.max("region").alias("region"),
        F.max("captured_at").alias("captured_at"),
        *[F.max(c).alias(c) for c in SNAPSHOT_VALUES],
    )
    order = F.struct(F.col("captured_at"), F.col("region"), F.col("batch"))
    best = per_batch.groupBy("video_id").agg(
        F.max_by(F.struct("region", "batch", "captured_at", *SNAPSHOT_VALUES), order).alias("s")
    )
    return best.select("video_id", "s.region", "s.batch", "s.captured_at", *[f"s.{c}" for c in SNAPSHOT_VALUES])


SNAPSHOT_VALUES = ["title", "channel_title", "category_id", "views", "likes", "dislikes", "comment_count"]

SNAPSHOT_COLUMNS = ["video_id", "region", "batch", "captured_at", *SNAPSHOT_VALUES]
