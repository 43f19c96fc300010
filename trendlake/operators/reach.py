"""Reach over any span of months from small stored summaries.

Each region and month has one summary: its exact number of entries, an HLL sketch
of the videos and a KLL sketch of their views. Sketches of several months or
regions merge into one of all of them, so no span reads entries again, and a
month's summary is all that new entries of that month change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets (as a power of two) of the video sketches: an error of about 1.04 / sqrt(2^14) = 0.8%.
VIDEO_BUCKETS = 14
#: Values that a view sketch keeps on each level: a rank error of about 0.35%.
VIEW_VALUES = 800
QUANTILES = (0.5, 0.9, 0.99)
#: All regions together.
ALL = "all"


def summarize_months(entries: DataFrame) -> DataFrame:
    """(region, month, entries, videos, viewed, views): one summary for each region and month of typed entries."""
    return entries.where("captured_at IS NOT NULL").groupBy("region", F.date_format("captured_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.hll_sketch_agg("video_id", F.lit(VIDEO_BUCKETS)).alias("videos"),
        F.count("views").alias("viewed"),
        F.kll_sketch_agg_bigint("views", F.lit(VIEW_VALUES)).alias("views"),
    )


def merged(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    """One summary for each value of ``keys``, as if made from all entries behind it."""
    return summaries.groupBy(*keys).agg(
        F.sum("entries").alias("entries"),
        F.hll_union_agg("videos").alias("videos"),
        F.sum("viewed").alias("viewed"),
        F.kll_merge_agg_bigint("views", F.lit(VIEW_VALUES)).alias("views"),
    )


def reach_of_spans(summaries: DataFrame) -> DataFrame:
    """Entries, estimated distinct videos and view quantiles of every span of months, for each region and for all together.

    A span begins and ends with months that the region has entries in.
    """
    regions = summaries.unionByName(merged(summaries, "month").withColumn("region", F.lit(ALL)))
    months = regions.select("region", "month")
    first, last = months.withColumnRenamed("month", "first_month"), months.withColumnRenamed("month", "last_month")
    spans = first.join(last, "region").where("first_month <= last_month")
    inside = spans.join(regions, "region").where(F.col("month").between(F.col("first_month"), F.col("last_month")))
    quantile = lambda q: F.when(F.col("viewed") > 0, F.kll_sketch_get_quantile_bigint("views", F.lit(q)))
    return merged(inside, "region", "first_month", "last_month").select(
        "region",
        "first_month",
        "last_month",
        "entries",
        F.hll_sketch_estimate("videos").cast("double").alias("videos_est"),
        *(quantile(q).alias(f"p{round(q * 100)}") for q in QUANTILES),
    )
