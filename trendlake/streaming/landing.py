"""Streaming jobs over landed chart entries (the landing table read as a file stream)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendlake.functions.casts import capture_time_from_batch
from trendlake.operators.cleanse import cleanse
from trendlake.operators.entries import SNAPSHOT_VALUES, cast_landing_values
from trendlake.operators.joins import join_categories
from trendlake.schemas import DEFAULT_CLEANSED_REGIONS
from trendlake.sinks.changelog import read_current, write_changes
from trendlake.streaming.common import with_trigger

HOUR_US = 3_600_000_000


def start_cleanse_stream(
    landing: DataFrame,
    output: str,
    checkpoint: str,
    regions: Iterable[str] = DEFAULT_CLEANSED_REGIONS,
    trigger: str = "available",
) -> StreamingQuery:
    """Type each newly landed entry once into the cleansed table (Parquet by region).

    The file sink commits each micro-batch exactly once, so reruns and restarts
    add nothing already written. All 17 declared columns are always written.
    """
    typed = cleanse(landing, regions)
    writer = typed.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy("region")
    return with_trigger(writer, trigger).start(output)


# ---------------------------------------------------------------- daily entries

DAILY_KEYS = ["region", "day", "video_id"]
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("entries", T.LongType()),
        T.StructField("late_entries", T.LongType()),
    ]
)


def start_daily_entries(
    landing: DataFrame,
    output: str,
    checkpoint: str,
    lateness: str = "10 days",
    late_after_hours: float = 24.0,
    trigger: str = "available",
) -> StreamingQuery:
    """Count entries and late entries per region, UTC capture day and video as batches land.

    Event time is the capture time from the batch name; rows up to ``lateness``
    behind the newest capture are still counted, and a day's counts leave the
    state once the watermark passes it. Counting by video spreads a region's day
    over many small states. Changed counts are logged per micro-batch (see
    :mod:`trendlake.sinks.changelog`); :func:`read_daily_entries` sums them up.
    """
    captured = capture_time_from_batch(F.col("source_file"))
    late = (F.unix_micros("landed_at") - F.unix_micros(captured)) > F.lit(late_after_hours * HOUR_US)
    counted = (
        landing.select("region", "video_id", captured.alias("captured_at"), late.alias("is_late"))
        .withWatermark("captured_at", lateness)
        .groupBy("region", F.window("captured_at", "1 day").alias("day"), "video_id")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if("is_late").alias("late_entries"))
        .withColumn("day", F.to_date("day.start"))
    )
    writer = counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: write_changes(df, output, batch_id)
    )
    return with_trigger(writer, trigger).start()


def read_daily_entries(spark: SparkSession, output: str) -> DataFrame:
    """Entries, distinct videos and late entries per region and UTC capture day, as counted so far."""
    counts = read_current(spark, output, DAILY_KEYS, DAILY_SCHEMA)
    return counts.groupBy("region", "day").agg(
        F.sum("entries").alias("entries"), F.count("video_id").alias("videos"), F.sum("late_entries").alias("late_entries")
    )


# ---------------------------------------------------------------- category totals

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("category_title", T.StringType()),
        T.StructField("entries", T.LongType()),
        T.StructField("views", T.LongType()),
    ]
)


def start_category_totals(
    landing: DataFrame, dimension: DataFrame, output: str, checkpoint: str, trigger: str = "available"
) -> StreamingQuery:
    """Running entries and views per region and category title, updated every micro-batch.

    Entries are typed and joined to the static category dimension (small,
    broadcast after a size check); unmatched entries are left out.
    """
    entries = cast_landing_values(landing)
    joined = join_categories(entries, dimension, "inner")
    totals = joined.groupBy("region", "category_title").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("views").alias("views")
    )
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: write_changes(df, output, batch_id)
    )
    return with_trigger(writer, trigger).start()


# ---------------------------------------------------------------- latest snapshot

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("dislikes", T.LongType()),
        T.StructField("comment_count", T.LongType()),
    ]
)


def start_latest_snapshot(landing: DataFrame, output: str, checkpoint: str, trigger: str = "available") -> StreamingQuery:
    """Each video's latest snapshot kept in keyed state and upserted per micro-batch.

    The greatest (captured_at, region, batch, value) of each column gives that
    column's greatest value within the latest batch, whatever order batches land
    in: a late batch with an older capture never replaces a newer one, and
    entries of the current batch that arrive later are folded in.
    """
    place = ["captured_at", "region", "batch"]
    greatest = [F.max(F.struct(*place, c)).alias(c) for c in SNAPSHOT_VALUES]
    latest = cast_landing_values(landing).groupBy("video_id").agg(F.max(F.struct(*place)).alias("place"), *greatest)
    rows = latest.select("video_id", *[F.col(f"place.{c}").alias(c) for c in place], *[F.col(f"{c}.{c}").alias(c) for c in SNAPSHOT_VALUES])
    writer = rows.select(*SNAPSHOT_SCHEMA.fieldNames()).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: write_changes(df, output, batch_id)
    )
    return with_trigger(writer, trigger).start()
