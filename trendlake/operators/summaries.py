"""Dashboard tables over curated chart entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def entries_views_likes(curated: DataFrame) -> DataFrame:
    """Per (region, category_title): entries (repeats counted), summed views and likes.

    Sums ignore NULL and are NULL only when every value is NULL. A sum counts a
    video once per snapshot it appears in.
    """
    return curated.groupBy("region", "category_title").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("views").alias("views"), F.sum("likes").alias("likes")
    )


def category_summary(curated: DataFrame) -> DataFrame:
    """The dashboard table: entries, views, likes and distinct videos per region and category."""
    return curated.groupBy("region", "category_title").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.countDistinct("video_id").alias("videos"),
    )
