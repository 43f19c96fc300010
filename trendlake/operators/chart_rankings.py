"""Rankings, shares and rollups over chart entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.joins import join_categories, stored_side


def _month(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM")


def channel_leaderboard(entries: DataFrame, k: int = 10) -> DataFrame:
    """Channels ranked per region by entries (dense rank, ties share), top ``k`` ranks.

    The rank window sees one row per channel; the ``rank <= k`` filter lets
    Spark keep only each task's top groups before the shuffle (group limit).
    """
    per_channel = (
        entries.where(F.col("channel_title").isNotNull())
        .groupBy("region", "channel_title")
        .agg(F.count(F.lit(1)).alias("entries"), F.countDistinct("video_id").alias("videos"))
    )
    order = Window.partitionBy("region").orderBy(F.col("entries").desc())
    return per_channel.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k)


def top_videos_per_region_month(entries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-viewed videos per region and month (peak views; ties by video_id)."""
    peaks = (
        entries.where(F.col("views").isNotNull())
        .groupBy("region", _month(F.col("captured_at")).alias("month"), "video_id")
        .agg(F.max("views").alias("peak_views"))
    )
    order = Window.partitionBy("region", "month").orderBy(F.col("peak_views").desc(), F.col("video_id"))
    return (
        peaks.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select("region", "month", "position", "video_id", "peak_views")
    )


def category_rank_per_region(entries: DataFrame, dimension: DataFrame) -> DataFrame:
    """Categories ranked per region by distinct videos (rank with gaps: 1, 1, 3)."""
    joined = join_categories(entries, dimension, "inner")
    per_category = joined.groupBy("region", "category_id", "category_title").agg(
        F.countDistinct("video_id").alias("videos"), F.count(F.lit(1)).alias("entries")
    )
    order = Window.partitionBy("region").orderBy(F.col("videos").desc())
    return per_category.withColumn("rank", F.rank().over(order))


def region_category_rollup(entries: DataFrame) -> DataFrame:
    """Entries and views per (region, category), per region and overall (one rollup)."""
    rolled = entries.rollup("region", "category_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("views").alias("views"), F.grouping_id().alias("g")
    )
    level = F.when(F.col("g") == 0, "region_category").when(F.col("g") == 1, "region").otherwise("total")
    return rolled.select(level.alias("level"), "region", "category_id", "entries", "views")


def disabled_features_share(entries: DataFrame) -> DataFrame:
    """Per region: entries and the shares with ratings or comments disabled."""

    def share(flag: str) -> F.Column:
        known = F.count(flag)
        return F.when(known > 0, F.sum(F.col(flag).cast("int")) / known)

    return entries.groupBy("region").agg(
        F.count(F.lit(1)).alias("entries"),
        share("ratings_disabled").alias("ratings_disabled_share"),
        share("comments_disabled").alias("comments_disabled_share"),
    )


def monthly_category_share(entries: DataFrame) -> DataFrame:
    """Each category's share of a region's entries per calendar month."""
    counts = entries.groupBy("region", _month(F.col("captured_at")).alias("month"), "category_id").agg(
        F.count(F.lit(1)).alias("entries")
    )
    total = F.sum("entries").over(Window.partitionBy("region", "month"))
    return counts.withColumn("share", F.col("entries") / total)


def publish_hour_distribution(entries: DataFrame) -> DataFrame:
    """Distinct videos by UTC weekday (1 = Monday) and hour of their first publish time."""
    published = entries.groupBy("video_id").agg(F.min("published_at").alias("published_at")).where(
        F.col("published_at").isNotNull()
    )
    return published.groupBy(
        (F.weekday("published_at") + 1).cast("int").alias("weekday"), F.hour("published_at").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("videos"))


def cross_region_reach(entries: DataFrame) -> DataFrame:
    """Per video: regions reached (count and sorted list), batches and first capture."""
    return entries.groupBy("video_id").agg(
        F.countDistinct("region").alias("regions"),
        F.sort_array(F.collect_set("region")).alias("region_list"),
        F.countDistinct("batch").alias("batches"),
        F.min("captured_at").alias("first_capture"),
    )


def region_overlap(entries: DataFrame) -> DataFrame:
    """Per pair of regions: shared and union video counts and their Jaccard index.

    Each video contributes one row per pair of regions it reached; a video can
    reach at most every chart region, so this stays bounded by the (small,
    fixed) region count. Pairs sharing nothing come from the region list.
    """
    listed = entries.select("region", "video_id").distinct()
    sizes = listed.groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    per_video = listed.groupBy("video_id").agg(F.sort_array(F.collect_set("region")).alias("rs"))
    pairs_of = F.expr(
        "flatten(transform(rs, (a, i) -> transform(slice(rs, i + 2, size(rs)), b -> named_struct('a', a, 'b', b))))"
    )
    shared = (
        per_video.select(F.explode(pairs_of).alias("p"))
        .groupBy(F.col("p.a").alias("region_a"), F.col("p.b").alias("region_b"))
        .agg(F.count(F.lit(1)).alias("shared_videos"))
    )
    all_regions = sizes.agg(F.sort_array(F.collect_list("region")).alias("rs"))
    all_pairs = all_regions.select(F.explode(pairs_of).alias("p")).select(
        F.col("p.a").alias("region_a"), F.col("p.b").alias("region_b")
    )
    a = sizes.select(F.col("region").alias("region_a"), F.col("n").alias("n_a"))
    b = sizes.select(F.col("region").alias("region_b"), F.col("n").alias("n_b"))
    out = all_pairs.join(shared, ["region_a", "region_b"], "left").join(a, "region_a").join(b, "region_b")
    shared_n = F.coalesce(F.col("shared_videos"), F.lit(0)).cast("bigint")
    union_n = F.col("n_a") + F.col("n_b") - shared_n
    return out.select("region_a", "region_b", shared_n.alias("shared_videos"), union_n.alias("union_videos"), (shared_n / union_n).alias("jaccard"))


def channel_first_appearance(entries: DataFrame) -> DataFrame:
    """Per channel: first capture and its (least) region, distinct videos and regions, entries."""
    named = entries.where(F.col("channel_title").isNotNull())
    return named.groupBy("channel_title").agg(
        F.min("captured_at").alias("first_capture"),
        F.min(F.when(F.col("captured_at").isNotNull(), F.struct("captured_at", "region")))["region"].alias("first_region"),
        F.countDistinct("video_id").alias("videos"),
        F.countDistinct("region").alias("regions"),
        F.count(F.lit(1)).alias("entries"),
    )


def engagement_rates(latest: DataFrame) -> DataFrame:
    """Likes and comments per view at each video's latest snapshot."""

    def rate(numerator: str) -> F.Column:
        return F.when(F.col("views").isNotNull() & (F.col("views") != 0) & F.col(numerator).isNotNull(), F.col(numerator) / F.col("views"))

    return latest.select("video_id", "views", rate("likes").alias("like_rate"), rate("comment_count").alias("comment_rate"))


def uncategorized_entries(entries: DataFrame, dimension: DataFrame) -> DataFrame:
    """Entries whose category has no dimension row (or is NULL), per region and category id."""
    keys = dimension.select("region", "category_id")
    unmatched = entries.join(keys, ["region", "category_id"], "left_anti")
    return unmatched.groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("video_id").alias("videos")
    )


def rank_movement(positions: DataFrame) -> DataFrame:
    """Each listed video's position in a run and how far it climbed since its region's capture before.

    Captures follow each other by capture time, ties by run id. Only the capture
    just before is compared: a video that was missing there has no movement.
    """
    best = positions.where(F.col("video_id").isNotNull()).groupBy("run_id", "video_id").agg(
        F.max("region").alias("region"), F.max("captured_at").alias("captured_at"), F.min("position").alias("position")
    )
    best = stored_side(best)
    captures = best.groupBy("run_id").agg(F.max("region").alias("region"), F.max("captured_at").alias("captured_at"))
    in_order = Window.partitionBy("region").orderBy("captured_at", "run_id")
    numbered = captures.select("*", F.row_number().over(in_order).alias("nth"), F.lag("run_id").over(in_order).alias("previous_run_id"))
    listed = best.select("run_id", "video_id", "position").join(stored_side(numbered), "run_id")
    before = Window.partitionBy("region", "video_id").orderBy("nth")
    previous = F.when(F.lag("nth").over(before) == F.col("nth") - 1, F.lag("position").over(before))
    return listed.withColumn("previous_position", previous).select(
        "run_id", "region", "captured_at", "video_id", "position", "previous_run_id", "previous_position",
        (F.col("previous_position") - F.col("position")).alias("movement"),
    )
