"""Checks on landed text: null fields, typing failures, duplicates and late batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.casts import capture_time_from_batch, hours_between, to_flag, to_utc_instant, to_whole_number, trending_day
from trendlake.schemas import FLAG_COLUMNS, LANDING_COLUMNS, LONG_COLUMNS

# Landed columns whose text must type, and the typing each uses.
TYPED_CHECKS: dict[str, callable] = {
    **{c: to_whole_number for c in LONG_COLUMNS},
    **{c: to_flag for c in FLAG_COLUMNS},
}
QUALITY_CHECKS: dict[str, callable] = {**TYPED_CHECKS, "trending_date": trending_day, "publish_time": to_utc_instant}


def _unpivot(df: DataFrame, ids: list[str], columns: dict[str, Column], name: str = "column_name") -> DataFrame:
    """One row per (id columns, column) using a single generator (no self-union)."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), v.alias("value")) for c, v in columns.items()])
    return df.select(*ids, F.inline(pairs))


def null_field_profile(landing: DataFrame) -> DataFrame:
    """Per (region, landing column): non-null count and whether the column is kept."""
    counts = landing.groupBy("region").agg(*[F.count(c).alias(c) for c in LANDING_COLUMNS])
    long = _unpivot(counts, ["region"], {c: F.col(c) for c in LANDING_COLUMNS})
    return long.select("region", "column_name", F.col("value").alias("non_null"), (F.col("value") > 0).alias("kept"))


def landing_quality_report(landing: DataFrame) -> DataFrame:
    """Per (region, checked column): rows, NULL values and non-null values that fail typing."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c, typer in QUALITY_CHECKS.items():
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"n_{c}"))
        aggs.append(F.sum((F.col(c).isNotNull() & typer(F.col(c)).isNull()).cast("long")).alias(f"b_{c}"))
    per_region = landing.groupBy("region").agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_values"), F.col(f"b_{c}").alias("bad_values"))
            for c in QUALITY_CHECKS
        ]
    )
    return per_region.select("region", "rows", F.inline(pairs)).select("region", "column_name", "rows", "null_values", "bad_values")


def quarantine_bad_counts(landing: DataFrame) -> DataFrame:
    """Every landed value that is present but cannot be typed, with its batch and row."""
    cells = _unpivot(landing, ["source_file", "region", "video_id"], {c: F.col(c) for c in TYPED_CHECKS})
    typed = F.lit(None)
    for c, typer in TYPED_CHECKS.items():
        typed = F.when(F.col("column_name") == c, typer(F.col("value")).cast("string")).otherwise(typed)
    return cells.where(F.col("value").isNotNull() & typed.isNull()).select(
        F.col("source_file").alias("batch"), "region", "video_id", "column_name", F.col("value").alias("raw_value")
    )


def duplicate_entries(landing: DataFrame) -> DataFrame:
    """(source_file, video_id) listed more than once, and whether all copies are identical.

    Repeated keys are found from the two key columns alone (partial counts);
    only the rows of repeated keys are then compared in full, so long text
    columns of the other rows are never shuffled.
    """
    repeated = (
        landing.groupBy("source_file", "video_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    rows = landing.join(repeated, ["source_file", "video_id"], "left_semi")
    all_columns = F.struct(*[F.col(c) for c in landing.columns])
    variants = rows.groupBy("source_file", "video_id").agg(
        F.max("region").alias("region"), F.countDistinct(all_columns).alias("variants")
    )
    return repeated.join(variants, ["source_file", "video_id"]).select(
        "source_file", "video_id", "region", "copies", (F.col("variants") == 1).alias("identical")
    )


def batch_arrivals(landing: DataFrame) -> DataFrame:
    """One row per batch: region, capture time from the stamp and first landed_at."""
    return landing.groupBy("source_file").agg(
        F.max("region").alias("region"),
        F.min("landed_at").alias("landed_at"),
    ).withColumn("captured_at", capture_time_from_batch(F.col("source_file")))


def late_landed_batches(landing: DataFrame, threshold_hours: float = 24.0, bucket_hours: int = 24) -> DataFrame:
    """Batches landing more than ``threshold_hours`` after capture, and how many overtook them.

    An overtaking batch was captured later but landed earlier, so its capture
    lies strictly between this batch's capture and landing. That interval is
    covered by capture-time buckets, turning the range condition into an
    equi-join on the bucket plus a filter (no cross join). A batch that landed
    before its own capture stamp is in all buckets between the two.
    """
    batches = batch_arrivals(landing).withColumn("delay_hours", hours_between(F.col("landed_at"), F.col("captured_at")))
    late = batches.where(F.col("delay_hours") > threshold_hours)
    seconds = bucket_hours * 3600
    start = F.floor(F.unix_seconds("captured_at") / seconds)
    end = F.floor(F.unix_seconds("landed_at") / seconds)
    probes = late.select(
        F.col("source_file").alias("late_file"),
        F.col("captured_at").alias("late_capture"),
        F.col("landed_at").alias("late_landed"),
        F.explode(F.sequence(start, F.greatest(start, end))).alias("bucket"),
    )
    others = batches.select(
        F.col("source_file").alias("other_file"),
        F.col("captured_at").alias("other_capture"),
        F.col("landed_at").alias("other_landed"),
        F.explode(F.sequence(F.floor(F.unix_seconds(F.least("landed_at", "captured_at")) / seconds), start)).alias("bucket"),
    )
    overtakers = (
        probes.join(others, "bucket")
        .where(
            (F.col("other_file") != F.col("late_file"))
            & (F.col("other_capture") > F.col("late_capture"))
            & (F.col("other_landed") < F.col("late_landed"))
        )
        .groupBy("late_file")
        .agg(F.countDistinct("other_file").alias("overtaken_by"))
    )
    return late.join(overtakers, late.source_file == overtakers.late_file, "left").select(
        "source_file",
        "region",
        "captured_at",
        "landed_at",
        "delay_hours",
        F.coalesce(F.col("overtaken_by"), F.lit(0)).cast("bigint").alias("overtaken_by"),
    )


def landing_partition_inventory(landing: DataFrame) -> DataFrame:
    """Per region: batches, rows, first/last landing and first/last capture."""
    captured = capture_time_from_batch(F.col("source_file"))
    return landing.groupBy("region").agg(
        F.countDistinct("source_file").alias("batches"),
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.min(captured).alias("first_capture"),
        F.max(captured).alias("last_capture"),
    )
