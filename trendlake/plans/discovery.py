"""Discovery jobs: re-uploads, related creators, category prediction and view forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import graph, learning, related, similarity
from trendlake.operators.dimension import category_dimension
from trendlake.operators.entries import cast_landing_values, latest_snapshot
from trendlake.sources.tables import Tables


def near_duplicate_titles(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of different videos whose latest titles are nearly the same (likely re-uploads)."""
    latest = latest_snapshot(cast_landing_values(Tables(spark, tables_dir).landing_rows))
    titles = latest.where(F.col("title").isNotNull() & (F.col("title") != "None")).select("video_id", "title")
    return similarity.near_duplicate_pairs(titles, threshold)


def related_channel_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels grouped by chains of shared uncommon tags."""
    return graph.related_channel_groups(Tables(spark, tables_dir).landing_rows)


def related_videos(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` other videos most like each video by their tags, rare tags counting most."""
    return related.related_videos(Tables(spark, tables_dir).landing_rows, k)


def predict_category_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories learnt from text, filled in for uncategorized videos and checked on held-out ones."""
    tables = Tables(spark, tables_dir)
    return learning.predict_categories(cast_landing_values(tables.landing_rows), category_dimension(tables.category_docs))


def forecast_next_capture_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' views at its latest snapshot forecast from the earlier ones."""
    return learning.forecast_next_views(cast_landing_values(Tables(spark, tables_dir).landing_rows))
