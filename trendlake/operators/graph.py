"""Related channels: a graph of channels sharing uncommon tags, and its connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import stored_side
from trendlake.operators.tags import normalized_tags


def channel_links(landing: DataFrame, max_channels_per_tag: int = 20, min_shared: int = 2) -> tuple[DataFrame, DataFrame]:
    """(channels, edges): channels are non-null titles; edges join channels sharing enough uncommon tags.

    A tag is uncommon when at most ``max_channels_per_tag`` channels carry it, so
    each tag yields a bounded number of channel pairs.
    """
    named = landing.where(F.col("channel_title").isNotNull())
    channel_tags = named.select("channel_title", F.explode(normalized_tags(F.col("tags"))).alias("tag")).distinct()
    uncommon = (
        channel_tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= max_channels_per_tag).select("tag")
    )
    carried = channel_tags.join(uncommon, "tag", "left_semi")
    a = carried.select(F.col("channel_title").alias("src"), "tag")
    b = carried.select(F.col("channel_title").alias("dst"), "tag")
    edges = (
        a.join(b, "tag")
        .where(F.col("src") < F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= min_shared)
        .select("src", "dst")
    )
    channels = named.select(F.col("channel_title").alias("vertex")).distinct()
    return channels, edges


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, component): the least vertex of each connected component.

    In each round a vertex takes the least label among its neighbours and
    offers it to the vertex that its own label names as well, so whole groups
    merge at once; then every label is replaced by its own label (pointer
    jumping). Long paths end after about as many rounds as their length has
    binary digits. Rounds go on until no label changes. The edge list and each
    round's labels are stored, so rounds neither recompute the graph nor grow the
    plan. Only labels in use are looked up: they are few once most vertices of a
    large component share one.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).transform(stored_side)
    labels = vertices.select("vertex", F.col("vertex").alias("label"), F.lit(True).alias("changed")).transform(stored_side)
    while labels.where("changed").limit(1).count():
        current = labels.drop("changed")
        least = both.join(current.withColumnRenamed("vertex", "src"), "src").groupBy("dst").agg(F.min("label").alias("offer"))
        offers = current.join(least, F.col("vertex") == F.col("dst"))
        lowest = (
            current.withColumn("old", F.col("label"))
            .unionByName(offers.select("vertex", F.col("offer").alias("label"), F.lit(None).alias("old")))
            .unionByName(offers.select(F.col("label").alias("vertex"), F.col("offer").alias("label"), F.lit(None).alias("old")))
            .groupBy("vertex")
            .agg(F.min("label").alias("label"), F.min("old").alias("old"))
            .transform(stored_side)
        )
        used = lowest.select(F.col("label").alias("vertex")).distinct()
        hop = lowest.join(used, "vertex", "left_semi").select(F.col("vertex").alias("label"), F.col("label").alias("next")).transform(stored_side)
        labels = (
            lowest.join(hop, "label")
            .select("vertex", F.least("label", "next").alias("label"), "old")
            .select("vertex", "label", (F.col("label") != F.col("old")).alias("changed"))
            .transform(stored_side)
        )
    return labels.select("vertex", F.col("label").alias("component"))


def related_channel_groups(landing: DataFrame) -> DataFrame:
    """Per channel: its group (least channel title of its component) and the group's size."""
    channels, edges = channel_links(landing)
    comp = connected_components(channels, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("channel_title"), F.col("component").alias("group_id"), "group_size"
    )
