"""The videos most like each video by their tags, rare tags counting most.

Videos are compared by the cosine of their weighted tag sets. Videos with the
same tags are compared once, as one set. Each tag lists its sets, those first
that it matters most to (the ones with the least total weight), and every set is
compared with the heads of its tags' lists, all of one bounded length.

A set behind the head of a tag's list can only be among the best if it shares
another tag with such a list, because the head's sets are at least as similar by
the one tag alone. So pairs of these common tags get lists of their own, which
are far shorter. What lies behind all heads can't be more similar than a bound
that follows from the heads' last entries; the few sets whose best ones are less
similar than that go on with longer heads. Nothing is missed, and common tags
never bring all their sets together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.joins import stored_side
from trendlake.operators.tags import normalized_tags

#: Length of the heads in the first two rounds, and how many times longer they are in each further one.
HEAD, GROWTH = 16, 8


def tag_sets(landing: DataFrame) -> DataFrame:
    """(video_id, tags): each video's tags on any of its entries, sorted."""
    # Most entries of a video have the same text, so few texts are left to split.
    texts = landing.select("video_id", "tags").distinct()
    tagged = texts.select("video_id", F.explode(normalized_tags(F.col("tags"))).alias("tag"))
    return tagged.groupBy("video_id").agg(F.sort_array(F.collect_set("tag")).alias("tags"))


def sum_of_weights(entries: Column | str, start: Column | None = None) -> Column:
    return F.aggregate(entries, F.lit(0.0) if start is None else start, lambda sum_, e: sum_ + e["weight"])


def weighted_sets(videos: DataFrame) -> DataFrame:
    """(set_id, first_video, members, total, weighted): distinct tag sets, numbered in the order of their least video ids.

    A tag's weight is ln(N / n), squared here, for N videos of which n carry it; tags that all
    videos carry have none. ``weighted`` has the tags of several videos, ``total`` counts all.
    Tags are told apart by 64-bit hashes: of ten million, two are equal once in 300,000 times.
    """
    sets = videos.groupBy("tags").agg(F.min("video_id").alias("first_video"), F.count(F.lit(1)).alias("members")).orderBy("first_video")
    hashes = F.transform("tags", lambda tag: F.xxhash64(tag)).alias("tags")
    sets = sets.select(F.monotonically_increasing_id().alias("set_id"), "first_video", "members", hashes).transform(stored_side)
    count = F.lit(float(sets.agg(F.sum("members")).first()[0] or 1))
    carried = sets.select("set_id", "members", F.explode("tags").alias("tag"))
    weights = carried.groupBy("tag").agg(F.sum("members").alias("n")).where("n > 1").select("tag", F.pow(F.log(count / F.col("n")), 2).alias("weight"))
    found = carried.join(weights, "tag").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("weight", "tag"))).alias("weighted"))
    of_one_video = (F.size("tags") - F.size("weighted")) * F.pow(F.log(count), 2)
    weighed = sets.join(found, "set_id").withColumn("total", sum_of_weights("weighted", of_one_video))
    weighed = weighed.withColumn("weighted", F.filter("weighted", lambda e: e["weight"] > 0)).where(F.size("weighted") > 0)
    return weighed.select("set_id", "first_video", "members", "total", "weighted").transform(stored_side)


def listed_by(common: Column) -> Column:
    """The key of the list of sets that have all these tags."""
    return F.xxhash64(F.transform(common, lambda e: e["tag"])).alias("key")


def list_heads(listed: DataFrame, head: int) -> DataFrame:
    """The first ``head`` sets of each list and the one behind them, if any."""
    place = F.row_number().over(Window.partitionBy("key").orderBy("total", "set_id"))
    tags = F.transform("weighted", lambda e: e["tag"]).alias("tags")
    first = listed.withColumn("place", place).where(F.col("place") <= head + 1)
    return first.select("key", "place", F.col("set_id").alias("other_id"), F.col("total").alias("other_total"), F.col("members").alias("others"), tags).transform(stored_side)


def compared(own: DataFrame, heads: DataFrame) -> DataFrame:
    """(set_id, other_id, similarity, others): each set with those at the heads of its lists, once for each list."""
    pairs = own.join(heads, "key").where("set_id <> other_id")
    shared = sum_of_weights(F.filter("weighted", lambda e: F.array_contains("tags", e["tag"])))
    similarity = F.least(shared / F.sqrt(F.col("total") * F.col("other_total")), F.lit(1.0))
    return pairs.select("set_id", "other_id", similarity.alias("similarity"), "others")


def common_pairs(hidden: DataFrame, left: DataFrame) -> DataFrame:
    """(set_id, common): each set's pairs of common tags that it shares with another set, if a set of ``left`` has them."""
    tags = F.col("common")
    pairs = F.flatten(F.transform(tags, lambda a, i: F.transform(F.slice(tags, i + 2, F.size(tags)), lambda b: F.array(a, b))))
    paired = hidden.select("set_id", F.explode(pairs).alias("common")).select("set_id", "common", listed_by(F.col("common")))
    is_left = paired.join(left.withColumn("is_left", F.lit(True)), "set_id", "left")
    wanted = is_left.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("is_left").alias("is_left")).where("n > 1 AND is_left").select("key")
    return paired.join(wanted.transform(stored_side), "key", "left_semi")


def nearest_sets(sets: DataFrame, k: int, head: int = HEAD) -> DataFrame:
    """(set_id, other_id, similarity, others): each set's ``k`` most similar other sets, with the videos that they have."""
    head = max(head, k + 1)
    sets = sets.drop("first_video")
    listed = sets.withColumn("common", F.explode(F.transform("weighted", lambda e: F.array(e)))).withColumn("key", listed_by(F.col("common")))
    own, shared, best, done = listed.where(F.col("members") <= k), 1, None, None
    while True:
        heads = list_heads(listed, head)
        scored = compared(own, heads.where(F.col("place") <= head))
        if best is not None:
            scored = scored.unionByName(best.join(left, "set_id", "left_semi").select(scored.columns))
        rank = F.dense_rank().over(Window.partitionBy("set_id").orderBy(F.desc("similarity"), "other_id"))
        best = scored.withColumn("rank", rank).where(F.col("rank") <= k).dropDuplicates(["set_id", "other_id"]).transform(stored_side)

        # The first set behind a full head tells how little total weight any set there has.
        behind = heads.where(F.col("place") > head).select("key", F.col("other_total").alias("least")).transform(stored_side)
        tags = F.sort_array(F.array_distinct(F.flatten(F.collect_list("common")))).alias("common")
        long = listed.select("key", "set_id", "total", "common").join(behind, "key").groupBy("set_id").agg(F.first("total").alias("total"), F.min("least").alias("least"), tags)
        hidden = long.where(F.size("common") > shared).transform(stored_side)
        weight = sum_of_weights("common")
        bound = weight / F.sqrt(F.col("total") * F.greatest("least", weight))
        kth = best.where(F.col("rank") == k).select("set_id", F.col("similarity").alias("kth"))
        unsure = hidden.join(own.select("set_id").distinct(), "set_id", "left_semi").join(kth, "set_id", "left")
        left = unsure.where(F.coalesce("kth", F.lit(0.0)) < bound * (1 - 1e-9)).select("set_id").transform(stored_side)
        settled = best.join(left, "set_id", "left_anti").drop("rank")
        done = settled if done is None else done.unionByName(settled)
        if not left.limit(1).count():
            return done
        if shared == 1:
            listed, shared = common_pairs(hidden, left).join(sets, "set_id").transform(stored_side), 2
        else:
            head *= GROWTH
        own = listed.join(left, "set_id", "left_semi")


def related_videos(landing: DataFrame, k: int = 10, head: int = HEAD) -> DataFrame:
    """(video_id, related_id, similarity): up to ``k`` other videos most similar to each video, if similar at all.

    Ties go to the smaller id. Videos without tags, or with no tag but those that
    all videos carry, have none.
    """
    videos = tag_sets(landing).transform(stored_side)
    sets = weighted_sets(videos)
    named = videos.join(sets.select("set_id", F.col("first_video").alias("video_id")), "video_id").select("tags", "set_id")
    members = videos.join(named, "tags").select("set_id", "video_id").transform(stored_side)
    first = Window.partitionBy("set_id").orderBy("video_id")
    # Nobody needs more of a set's videos than k besides itself.
    shown = members.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).select(F.col("set_id").alias("other_id"), F.col("video_id").alias("related_id"))
    before = Window.partitionBy("set_id").orderBy(F.desc("similarity"), "other_id").rowsBetween(Window.unboundedPreceding, -1)
    near = nearest_sets(sets, k, head).withColumn("before", F.coalesce(F.sum("others").over(before), F.lit(0))).where(F.col("before") < k)
    same = sets.where("members > 1").select("set_id", F.col("set_id").alias("other_id"), F.lit(1.0).alias("similarity"))
    sides = near.select("set_id", "other_id", "similarity").unionByName(same)
    offers = sides.join(shown, "other_id").select("set_id", "related_id", "similarity")
    order = Window.partitionBy("video_id").orderBy(F.desc("similarity"), "related_id")
    found = members.join(offers, "set_id").where("video_id <> related_id AND similarity > 0").withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("video_id", "related_id", "similarity")
