"""Tag analytics: normalized tags per entry, frequencies, co-occurrence and heavy hitters."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions.text import NO_TAGS
from trendlake.operators.joins import stored_side

# Characters trimmed from the ends of a tag: space, tab, LF, CR, vertical tab, form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def normalized_tags(tags: Column) -> Column:
    """Distinct normalized tags of one entry's tag text.

    Split on '|', trim outer white space, lower-case, drop empties. NULL and
    '[none]' give no tags. A pipe inside an original tag splits it.
    """
    parts = F.transform(F.split(tags, r"\|"), lambda t: F.lower(F.btrim(t, F.lit(WHITE_SPACE))))
    kept = F.filter(parts, lambda t: t != "")
    return F.when(tags.isNull() | (tags == NO_TAGS), F.array().cast("array<string>")).otherwise(F.array_distinct(kept))


def entry_tags(landing: DataFrame) -> DataFrame:
    """One row per (entry, normalized tag): region, video_id, tag."""
    return landing.select("region", "video_id", F.explode(normalized_tags(F.col("tags"))).alias("tag"))


def tag_frequency(landing: DataFrame) -> DataFrame:
    """Per (region, tag): distinct videos carrying it and entries carrying it."""
    return entry_tags(landing).groupBy("region", "tag").agg(
        F.countDistinct("video_id").alias("videos"), F.count(F.lit(1)).alias("entries")
    )


def tag_cooccurrence(landing: DataFrame, min_videos: int = 5) -> DataFrame:
    """Pairs of tags (tag_a < tag_b) found together in at least ``min_videos`` video tag sets.

    A video's tag set is the union of its entries' tags in all regions. A pair
    can only qualify if each tag is in ``min_videos`` sets, so rarer tags are
    pruned before pairs are formed (the a-priori rule), which keeps the
    per-video pair lists short.
    """
    video_tags = entry_tags(landing).select("video_id", "tag").distinct()
    frequent = video_tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_videos).select("tag")
    kept = video_tags.join(frequent, "tag", "left_semi")
    a = kept.select("video_id", F.col("tag").alias("tag_a"))
    b = kept.select("video_id", F.col("tag").alias("tag_b"))
    pairs = a.join(b, "video_id").where(F.col("tag_a") < F.col("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("videos")).where(F.col("videos") >= min_videos)


def rising_tags(entries: DataFrame, min_videos: int = 3) -> DataFrame:
    """Tags whose share of a region's entries in a month is at least twice that of the month before.

    ``entries`` have ``tags`` and ``captured_at``. A month counts only if the region
    has entries in the one before it, and a tag only if ``min_videos`` videos carry it.
    """
    month = (F.year("captured_at") * 12 + F.month("captured_at") - 1).alias("month_number")
    dated = entries.where(F.col("captured_at").isNotNull()).select("region", month, "video_id", "tags")
    sizes = dated.groupBy("region", "month_number").agg(F.count(F.lit(1)).alias("size"))
    by_region = Window.partitionBy("region").orderBy("month_number")
    follows = lambda window: F.lag("month_number").over(window) == F.col("month_number") - 1
    months = sizes.withColumn("follows", F.coalesce(follows(by_region), F.lit(False)))

    tagged = dated.select("region", "month_number", "video_id", F.explode(normalized_tags(F.col("tags"))).alias("tag"))
    counts = tagged.groupBy("region", "month_number", "tag").agg(F.count(F.lit(1)).alias("entries"), F.countDistinct("video_id").alias("videos"))
    shares = counts.join(stored_side(months), ["region", "month_number"]).withColumn("share", F.col("entries") / F.col("size"))
    by_tag = Window.partitionBy("region", "tag").orderBy("month_number")
    previous = F.coalesce(F.when(follows(by_tag), F.lag("share").over(by_tag)), F.lit(0.0))
    risen = shares.withColumn("previous_share", previous).where(
        F.col("follows") & (F.col("videos") >= min_videos) & (F.col("share") >= 2 * F.col("previous_share"))
    )
    name = F.format_string("%04d-%02d", F.floor(F.col("month_number") / 12), F.col("month_number") % 12 + 1)
    return risen.select("region", name.alias("month"), "tag", "entries", "videos", "share", "previous_share")


# ---------------------------------------------------------------- heavy hitters

_SUMMARY = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("entries", T.LongType()),
    ]
)


#: Counters that a task holds before it first reduces them.
HELD = 500_000


def _reduce(counts: pd.Series, k: int, most: int) -> tuple[pd.Series, int]:
    """Misra-Gries reduction: keep the k largest counters minus the (k+1)-th largest, or minus ``most`` if that is less.

    Also returns what was taken from each counter.
    """
    if len(counts) <= k:
        return counts, 0
    cut = min(int(counts.nlargest(k + 1).iloc[-1]), most)
    left = counts - cut
    return left[left > 0], cut


def _partition_summaries(epsilon: float, held: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, occurrences, taken = Counter(), Counter(), Counter()
        summary = pa.table({"region": pa.array([], pa.string()), "tag": pa.array([], pa.string()), "count": pa.array([], pa.int64())})
        found, waiting = [], 0

        def added() -> pa.Table:
            sums = pa.concat_tables([summary, *found]).group_by(["region", "tag"], use_threads=False).aggregate([("count", "sum")])
            return sums.select(["region", "tag", "count_sum"]).rename_columns(["region", "tag", "count"])

        def reduced(table: pa.Table) -> pa.Table:
            parts = []
            for region, part in table.to_pandas().groupby("region", sort=False):
                # Enough counters that the task's under-count is at most epsilon * entries.
                k = max(1, math.ceil(occurrences[region] / (epsilon * entries[region])))
                counts, cut = _reduce(part["count"], k, math.floor(epsilon * entries[region]) - taken[region])
                taken[region] += cut
                parts.append(part.loc[counts.index].assign(count=counts))
            return pa.Table.from_pandas(pd.concat(parts), table.schema, preserve_index=False) if parts else table

        for batch in batches:
            regions, tags = batch.column("region"), batch.column("tags")
            for region in pc.value_counts(regions).to_pylist():
                entries[region["values"]] += region["counts"]
            one = pa.table({"region": regions.take(pc.list_parent_indices(tags)), "tag": pc.list_flatten(tags)})
            for region in pc.value_counts(one["region"]).to_pylist():
                occurrences[region["values"]] += region["counts"]
            counted = one.group_by(["region", "tag"], use_threads=False).aggregate([([], "count_all")])
            found.append(counted.select(["region", "tag", "count_all"]).rename_columns(["region", "tag", "count"]))
            waiting += counted.num_rows
            if waiting > max(held, summary.num_rows):
                summary = added()
                found, waiting = [], 0
                if summary.num_rows > held:
                    summary = reduced(summary)
        summary = reduced(added())
        yield from summary.append_column("entries", pa.array([0] * summary.num_rows, pa.int64())).to_batches()
        yield pa.RecordBatch.from_pydict(
            {"region": list(entries), "tag": [None] * len(entries), "count": [0] * len(entries), "entries": list(entries.values())},
            pa.schema([("region", pa.string()), ("tag", pa.string()), ("count", pa.int64()), ("entries", pa.int64())]),
        )

    return summarize


def heavy_hitter_tags(landing: DataFrame, share: float = 0.01, epsilon: float = 0.001, held: int = HELD) -> DataFrame:
    """Tags carried by at least ``share`` of a region's entries, from one pass over the entries.

    Each task summarizes its entries' tags per region with Misra-Gries
    counters, as many as keep its under-count within epsilon times its entries
    (tag occurrences / (epsilon * entries)); it reduces them whenever it holds more
    than ``held``, so its memory doesn't follow the number of different tags. Only the
    summaries are stored and added up, so the long tail of rare tags never moves. Estimates are
    low by at most epsilon * N (N = the region's entries), so every tag with a
    true count of at least share * N is reported and none below
    (share - epsilon) * N.
    """
    entries = landing.select("region", normalized_tags(F.col("tags")).alias("tags"))
    summaries = entries.mapInArrow(_partition_summaries(epsilon, held), _SUMMARY).transform(stored_side)
    merged = summaries.groupBy("region", "tag").agg(F.sum("count").alias("count"))
    totals = summaries.groupBy("region").agg(F.sum("entries").alias("n"))
    return (
        merged.where(F.col("tag").isNotNull())
        .join(totals, "region")
        .where(F.col("count") >= (share - epsilon) * F.col("n"))
        .select("region", "tag", F.col("count").alias("entries_est"), (F.col("count") / F.col("n")).alias("share_est"))
    )


# ---------------------------------------------------------------- approximate aggregates


def approx_distinct_videos(entries: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per (region, month): exact entries and a HyperLogLog++ estimate of distinct videos."""
    return entries.groupBy("region", F.date_format("captured_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("video_id", rsd=relative_error).cast("double").alias("videos_est"),
    )


def approx_view_quantiles(entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category_id: exact count and approximate median, p90 and p99 of views (rank error 1/accuracy)."""
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return (
        entries.where(F.col("views").isNotNull())
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("category_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )
