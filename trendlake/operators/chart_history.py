"""How videos move through the charts: history, streaks, churn, growth and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.casts import hours_between
from trendlake.operators.entries import batch_sequence, snapshots


def video_chart_history(entries: DataFrame) -> DataFrame:
    """Per (region, video_id): first/last capture, batches, entries and peak views."""
    return entries.groupBy("region", "video_id").agg(
        F.min("captured_at").alias("first_capture"),
        F.max("captured_at").alias("last_capture"),
        F.countDistinct("batch").alias("batches"),
        F.count(F.lit(1)).alias("entries"),
        F.max("views").alias("peak_views"),
    )


def _presence(entries: DataFrame) -> DataFrame:
    """Distinct (region, video_id, seq): which of the region's batches list the video."""
    seqs = batch_sequence(entries)
    listed = entries.select("region", "batch", "video_id").distinct()
    return listed.join(seqs, ["region", "batch"]).select("region", "video_id", "batch", "captured_at", "seq", "last_seq")


def video_streaks(entries: DataFrame) -> DataFrame:
    """Per (region, video_id): streaks of consecutive batches, longest, re-entries, on latest.

    Gaps and islands: within a video's batches in sequence order, seq minus
    its row number is constant along a streak.
    """
    present = _presence(entries)
    order = Window.partitionBy("region", "video_id").orderBy("seq")
    islands = present.withColumn("island", F.col("seq") - F.row_number().over(order))
    per_streak = islands.groupBy("region", "video_id", "island").agg(
        F.count(F.lit(1)).alias("length"), F.max(F.col("seq") == F.col("last_seq")).alias("on_latest")
    )
    return per_streak.groupBy("region", "video_id").agg(
        F.count(F.lit(1)).alias("streaks"),
        F.max("length").alias("longest"),
        (F.count(F.lit(1)) - 1).alias("reentries"),
        F.max("on_latest").alias("on_latest"),
    )


def new_and_dropped_entries(entries: DataFrame) -> DataFrame:
    """Per batch: distinct videos, videos new since the region's previous batch, videos dropped."""
    present = _presence(entries)
    order = Window.partitionBy("region", "video_id").orderBy("seq")
    marked = present.withColumn("prev_seq", F.lag("seq").over(order)).withColumn("next_seq", F.lead("seq").over(order))
    counts = marked.groupBy("region", "seq").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum(F.when(F.col("prev_seq").isNull() | (F.col("prev_seq") != F.col("seq") - 1), 1).otherwise(0)).alias(
            "new_videos"
        ),
    )
    drops = (
        marked.where((F.col("seq") < F.col("last_seq")) & (F.col("next_seq").isNull() | (F.col("next_seq") != F.col("seq") + 1)))
        .groupBy("region", (F.col("seq") + 1).alias("seq"))
        .agg(F.count(F.lit(1)).alias("dropped_videos"))
    )
    seqs = batch_sequence(entries)
    return (
        seqs.join(counts, ["region", "seq"], "left")
        .join(drops, ["region", "seq"], "left")
        .select(
            "region",
            "batch",
            "captured_at",
            F.coalesce("videos", F.lit(0)).cast("bigint").alias("videos"),
            F.coalesce("new_videos", F.lit(0)).cast("bigint").alias("new_videos"),
            F.coalesce("dropped_videos", F.lit(0)).cast("bigint").alias("dropped_videos"),
        )
    )


def dedupe_chart_entries(entries: DataFrame) -> DataFrame:
    """One snapshot per (batch, video_id) with copies and per-column maxima."""
    return snapshots(entries).select(
        "batch", "video_id", "region", "captured_at", "copies", "views", "likes", "comment_count"
    )


def _snapshot_order() -> Window:
    return Window.partitionBy("region", "video_id").orderBy(F.col("captured_at").asc_nulls_first(), F.col("batch"))


def view_growth_between_captures(entries: DataFrame) -> DataFrame:
    """Each snapshot's view gain since the video's previous snapshot in the region."""
    snaps = snapshots(entries)
    order = _snapshot_order()
    prev_views = F.lag("views").over(order)
    prev_time = F.lag("captured_at").over(order)
    return snaps.select(
        "region",
        "video_id",
        "batch",
        "captured_at",
        "views",
        prev_views.alias("prev_views"),
        (F.col("views") - prev_views).alias("view_gain"),
        hours_between(F.col("captured_at"), prev_time).alias("hours_between"),
    )


def rolling_view_average(entries: DataFrame) -> DataFrame:
    """Mean of non-null views over each snapshot and up to two before it."""
    snaps = snapshots(entries)
    frame = _snapshot_order().rowsBetween(-2, 0)
    return snaps.select(
        "region",
        "video_id",
        "batch",
        "captured_at",
        F.avg("views").over(frame).alias("avg_views_3"),
        F.count(F.lit(1)).over(frame).cast("int").alias("snapshots_in_window"),
    )


def publish_to_trend_lag(entries: DataFrame) -> DataFrame:
    """Hours from publishing to the first capture on each region's chart."""
    firsts = entries.groupBy("region", "video_id").agg(
        F.min("captured_at").alias("first_capture"), F.min("published_at").alias("published_at")
    )
    return firsts.select(
        "region", "video_id", "first_capture", "published_at", hours_between(F.col("first_capture"), F.col("published_at")).alias("lag_hours")
    )


def region_capture_cadence(entries: DataFrame) -> DataFrame:
    """Per region: batches, mean and longest hours between consecutive captures."""
    seqs = batch_sequence(entries)
    order = Window.partitionBy("region").orderBy("seq")
    gaps = seqs.withColumn("gap", hours_between(F.col("captured_at"), F.lag("captured_at").over(order)))
    return gaps.groupBy("region").agg(
        F.count(F.lit(1)).alias("batches"),
        F.avg("gap").alias("mean_gap_hours"),
        F.max("gap").alias("max_gap_hours"),
        F.min("captured_at").alias("first_capture"),
        F.max("captured_at").alias("last_capture"),
    )


def daily_views(entries: DataFrame) -> DataFrame:
    """(video_id, day, views, snapshots): each video's views at every UTC midnight from its first snapshot to its last.

    A snapshot is a distinct capture time with the greatest views reported then;
    entries without views or capture time don't count. Between two snapshots views
    follow a straight line in time. ``snapshots`` tells how many snapshots fall on
    the day that begins at the midnight. One shuffle by video serves all steps.
    """
    counted = entries.where("views > 0 AND captured_at IS NOT NULL").groupBy("video_id", "captured_at").agg(F.max("views").alias("views"))
    day, order = F.to_date("captured_at"), Window.partitionBy("video_id").orderBy("captured_at")
    dated = counted.withColumn("date", day).withColumn("of_day", F.count(F.lit(1)).over(Window.partitionBy("video_id", "date")))
    ahead = {c: F.lead(c).over(order).alias(f"next_{c}") for c in ("captured_at", "date", "views", "of_day")}
    spans = dated.select("*", *ahead.values())
    at_midnight = F.col("captured_at") == F.col("date").cast("timestamp")
    first = F.when(at_midnight, F.col("date")).otherwise(F.date_add("date", 1))
    # A midnight at the next snapshot belongs to that snapshot.
    next_at_midnight = F.col("next_captured_at") == F.col("next_date").cast("timestamp")
    last = F.when(F.col("next_date").isNull(), F.col("date")).when(next_at_midnight, F.date_sub("next_date", 1)).otherwise(F.col("next_date"))
    days = spans.withColumn("first", first).withColumn("last", last).where("first <= last").withColumn("day", F.explode(F.sequence("first", "last")))
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    passed = (micros("day") - micros("captured_at")) / (micros("next_captured_at") - micros("captured_at"))
    on_snapshot = F.col("day").cast("timestamp") == F.col("captured_at")
    line = F.col("views") + (F.col("next_views") - F.col("views")) * passed
    found = F.when(on_snapshot, F.col("of_day")).when(F.col("day") == F.col("next_date"), F.col("next_of_day")).otherwise(0)
    return days.select("video_id", "day", F.when(on_snapshot, F.col("views").cast("double")).otherwise(line).alias("views"), found.cast("long").alias("snapshots"))
