"""What newly landed entries and renamed categories change in the dashboard summary.

Every amount (the entries of a category that landed together, or one video in a
category) counts under a title from when both have arrived until the title
changes. So it adds to the title's totals at the start of that period and takes
the same away at its end, and only what arrived or was renamed has to be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.joins import stored_side

AMOUNTS = ["entries", "views", "n_views", "likes", "n_likes"]
CATEGORY = ["region", "category_id"]
TITLE = ["region", "category_title"]


def landed_amounts(entries: DataFrame) -> DataFrame:
    """Per category and landing time: entries, sums of views and likes, and how many values these have."""
    return entries.groupBy(*CATEGORY, F.col("landed_at").alias("since")).agg(
        F.count(F.lit(1)).alias("entries"),
        *[f(c).alias(n) for c in ("views", "likes") for f, n in ((lambda x: F.coalesce(F.sum(x), F.lit(0)), c), (F.count, f"n_{c}"))],
    )


def title_periods(titles: DataFrame, versions: DataFrame) -> DataFrame:
    """From when until when each category has a title: the one it had (``since`` NULL), then each new one.

    Documents repeat most titles; a repeated title starts no period.
    """
    order = Window.partitionBy(*CATEGORY).orderBy(F.col("since").asc_nulls_first())
    named = F.struct("category_title")  # a title can be NULL, and differs from none at all
    known = titles.select(*CATEGORY, "category_title", F.lit(None).cast("timestamp").alias("since"))
    renamed = known.unionByName(versions.select(*CATEGORY, "category_title", "since")).withColumn("before", F.lag(named).over(order))
    return renamed.where(~F.col("before").eqNullSafe(named)).drop("before").withColumn("until", F.lead("since").over(order))


def _under_titles(arrived: DataFrame, periods: DataFrame) -> DataFrame:
    """``arrived`` once for each title it counts under, with the period; ``since`` NULL: before these changes."""
    p = periods.withColumnRenamed("since", "titled")
    counted = arrived.join(p, CATEGORY).where(F.col("until").isNull() | F.col("since").isNull() | (F.col("since") < F.col("until")))
    return counted.withColumn("since", F.greatest("since", "titled")).drop("titled")


def _in_and_out(periods: DataFrame, amounts: dict[str, Column]) -> DataFrame:
    """Each period's amounts added when it starts and taken away when it ends."""
    edges = F.inline(F.array(F.struct(F.col("since").alias("changed_at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("changed_at"), F.lit(-1).alias("sign"))))
    moves = periods.select(*TITLE, *[c.alias(n) for n, c in amounts.items()], edges).where(F.col("changed_at").isNotNull())
    return moves.select(*TITLE, "changed_at", *[(F.col(n) * F.col("sign")).alias(n) for n in amounts])


def _video_periods(members: DataFrame, periods: DataFrame) -> DataFrame:
    """When each video counts under a title; overlapping periods of several categories with one title are one."""
    first, last = F.lit(-(2**63)), F.lit(2**63 - 1)
    video = Window.partitionBy(*TITLE, "video_id").orderBy("a", "b")
    spans = _under_titles(members, periods).select(
        *TITLE, "video_id", F.coalesce(F.unix_micros("since"), first).alias("a"), F.coalesce(F.unix_micros("until"), last).alias("b")
    )
    covered = F.max("b").over(video.rowsBetween(Window.unboundedPreceding, -1))
    begins = (covered.isNull() | (covered < F.col("a"))).cast("int")
    runs = spans.withColumn("begins", begins).withColumn("nth", F.sum("begins").over(video))
    merged = runs.groupBy(*TITLE, "video_id", "nth").agg(F.min("a").alias("a"), F.max("b").alias("b"))
    return merged.select(
        *TITLE,
        F.when(F.col("a") != first, F.timestamp_micros("a")).alias("since"),
        F.when(F.col("b") != last, F.timestamp_micros("b")).alias("until"),
    )


def new_members(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Videos that landed in a category for the first time, and when."""
    landed = entries.groupBy(*CATEGORY, "video_id").agg(F.min("landed_at").alias("since"))
    return landed.join(members, [*CATEGORY, "video_id"], "left_anti")


def summary_changes(periods: DataFrame, amounts: DataFrame, totals: DataFrame, fresh: DataFrame, members: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per time and title whose totals changed, with the new totals.

    ``amounts`` and ``fresh`` are what landed; ``totals``, ``members`` and
    ``summary`` what was stored before. Of the stored members only those are
    compared that were renamed or have landed in another category.
    """
    renamed = periods.where(F.col("since").isNotNull()).select(*CATEGORY).distinct()
    before = F.lit(None).cast("timestamp").alias("since")
    moved = totals.join(renamed, CATEGORY, "left_semi").select(*CATEGORY, before, *AMOUNTS)
    sums = _in_and_out(_under_titles(amounts.unionByName(moved), periods), {a: F.col(a) for a in AMOUNTS})

    touched = fresh.select("region", "video_id").union(members.join(renamed, CATEGORY, "left_semi").select("region", "video_id"))
    again = members.join(touched, ["region", "video_id"], "left_semi").select(*CATEGORY, "video_id", before)
    videos = _in_and_out(_video_periods(fresh.unionByName(again), periods), {"videos": F.lit(1)})

    all_amounts = [*AMOUNTS, "videos"]
    moves = sums.unionByName(videos, allowMissingColumns=True).groupBy(*TITLE, "changed_at").agg(*[F.coalesce(F.sum(a), F.lit(0)).alias(a) for a in all_amounts])
    opening = summary.select(*TITLE, F.lit(None).cast("timestamp").alias("changed_at"), *all_amounts)
    order = Window.partitionBy(*TITLE).orderBy(F.col("changed_at").asc_nulls_first())
    running = opening.unionByName(moves).select(*TITLE, "changed_at", *[F.sum(a).over(order).alias(a) for a in all_amounts])
    shown = F.struct("entries", "videos", *[shown_sum(c).alias(c) for c in ("views", "likes")])
    nothing = F.struct(*[F.lit(v).cast("long").alias(c) for c, v in (("entries", 0), ("videos", 0), ("views", None), ("likes", None))])
    compared = running.withColumn("now", shown).withColumn("before", F.coalesce(F.lag("now").over(order), nothing))
    return compared.where(F.col("changed_at").isNotNull() & ~F.col("now").eqNullSafe(F.col("before"))).drop("now", "before")


def shown_sum(column: str) -> Column:
    """A sum as the summary shows it: NULL if no entry has a value."""
    return F.when(F.col(f"n_{column}") > 0, F.col(column))


def update_parts(entries: DataFrame, versions: DataFrame, titles: DataFrame, totals: DataFrame, members: DataFrame, summary: DataFrame) -> dict[str, DataFrame]:
    """What one update adds to each stored part: titles, amounts, members and changes of the summary."""
    entries = entries.where(F.col("category_id").isNotNull())
    periods = stored_side(title_periods(titles, versions))
    amounts = stored_side(landed_amounts(entries))
    fresh = stored_side(new_members(entries, members))
    return {
        "titles": periods.where(F.col("since").isNotNull()).drop("until"),
        "amounts": amounts,
        "members": fresh,
        "changes": summary_changes(periods, amounts, totals, fresh, members, summary),
    }
