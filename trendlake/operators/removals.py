"""Videos removed from the platform: the chart still lists them, but without statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.casts import capture_time_from_batch
from trendlake.operators.chart_pages import with_parsed_body
from trendlake.operators.extract import page_items, string_id
from trendlake.schemas import STATISTICS_VARIANT_SCHEMA


def removed_videos(pages: DataFrame, landing: DataFrame) -> DataFrame:
    """(video_id, removed_at): videos that are listed without statistics wherever they were last seen.

    Seen means an item of any stored response, or a landing row, at its capture
    time. One with statistics at that same time keeps the video. Ids compare
    exactly; an empty statistics object counts as statistics.
    """
    items = page_items(with_parsed_body(pages.select("page_path", "captured_at", "body"), STATISTICS_VARIANT_SCHEMA))
    statistics = F.col("item.statistics")
    listed = items.select(
        string_id(F.col("item")).alias("video_id"),
        "captured_at",
        F.coalesce(F.schema_of_variant(statistics) != "VOID", F.lit(False)).alias("alive"),
    )
    landed = landing.select("video_id", capture_time_from_batch(F.col("source_file")).alias("captured_at"), F.lit(True).alias("alive"))
    last = lambda seen: F.max(F.when(seen, F.col("captured_at")))
    seen = listed.where("video_id IS NOT NULL").unionByName(landed).groupBy("video_id")
    times = seen.agg(last(F.col("alive")).alias("seen_at"), last(~F.col("alive")).alias("removed_at"))
    return times.where("removed_at > seen_at OR (removed_at IS NOT NULL AND seen_at IS NULL)").select("video_id", "removed_at")
