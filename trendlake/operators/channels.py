"""Channels as the stored responses show them: by id, which landed entries don't keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.operators.chart_pages import with_parsed_body
from trendlake.operators.joins import stored_side

_SIGHTED_ITEM = T.StructType([T.StructField("id", T.VariantType()), T.StructField("snippet", T.VariantType())])
SIGHTINGS_SCHEMA = T.StructType([T.StructField("items", T.ArrayType(_SIGHTED_ITEM))])


def _text_at(value: F.Column, path: str) -> F.Column:
    """The text at ``path`` of a variant; NULL if there is another type or nothing."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string"))


def channel_sightings(pages: DataFrame) -> DataFrame:
    """Each listed video with a text id and a text channel id, at its page's capture time."""
    parsed = with_parsed_body(pages.select("captured_at", "body"), SIGHTINGS_SCHEMA)
    items = parsed.where("is_object").select("captured_at", F.explode("page.items").alias("item"))
    return items.select(
        "captured_at",
        _text_at(F.col("item.id"), "$").alias("video_id"),
        _text_at(F.col("item.snippet"), "$.channelId").alias("channel_id"),
        _text_at(F.col("item.snippet"), "$.channelTitle").alias("channel_title"),
    ).where(F.col("video_id").isNotNull() & F.col("channel_id").isNotNull())


def channel_dimension(pages: DataFrame, landing: DataFrame) -> DataFrame:
    """One row per channel id: latest title, whether another channel has the same one, videos, landed entries and sightings' span.

    A video belongs to the channel it was last seen with (ties: the greatest id),
    so its landed entries count for that one channel.
    """
    seen = stored_side(channel_sightings(pages))
    titled = F.when(F.col("channel_title").isNotNull(), F.struct("captured_at", "channel_title"))
    channels = stored_side(
        seen.groupBy("channel_id").agg(
            F.max(titled)["channel_title"].alias("channel_title"), F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen")
        )
    )
    owners = seen.groupBy("video_id").agg(F.max(F.struct("captured_at", "channel_id"))["channel_id"].alias("channel_id"))
    landed = landing.groupBy("video_id").agg(F.count(F.lit(1)).alias("entries"))
    owned = owners.join(landed, "video_id", "left").groupBy("channel_id").agg(F.count(F.lit(1)).alias("videos"), F.sum("entries").alias("entries"))
    titles = channels.where(F.col("channel_title").isNotNull()).groupBy("channel_title").agg((F.count(F.lit(1)) > 1).alias("shared_title"))
    return channels.join(owned, "channel_id", "left").join(titles, "channel_title", "left").select(
        "channel_id",
        "channel_title",
        "shared_title",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("videos", "entries")],
        "first_seen",
        "last_seen",
    )
