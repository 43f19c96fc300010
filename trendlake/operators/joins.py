"""Joins of chart entries to the category dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.session import work_dir

# Largest side (rows) shipped to every task instead of shuffled: at the key sizes
# used here (ids, paths, titles) this stays within tens of megabytes.
BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    ``df`` is computed once and stored; the count and the join both read that
    copy. A larger side is returned without the hint, and the join shuffles.
    """
    stored = stored_side(df)
    if stored.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(stored)
    return stored


def stored_side(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back, for one side of a join.

    Spark then knows its size in bytes and sends it to every task if it is below
    ``spark.sql.autoBroadcastJoinThreshold``; a larger side is shuffled.
    """
    path = work_dir(df.sparkSession, "join-side")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_categories(entries: DataFrame, dimension: DataFrame, how: str = "inner") -> DataFrame:
    """Entries joined to the dimension on (region, category_id).

    The dimension holds one row per (region, category_id), so entries are never
    multiplied; NULL or unmatched category ids drop out of an inner join.
    """
    dim = dimension.select(
        "region", "category_id", "category_title", F.col("assignable").alias("category_assignable")
    )
    return entries.join(broadcast_if_small(dim), ["region", "category_id"], how)


def join_categories_as_of(entries: DataFrame, history: DataFrame, at: str = "captured_at") -> DataFrame:
    """Entries joined to the category version valid at their ``at`` time.

    An equi-join on (region, category_id) with the validity interval as an
    extra condition; the history is small (regions x categories x versions)
    and broadcast after a size check, so entries are never shuffled for it.
    """
    h = history.select(
        F.col("region").alias("h_region"),
        F.col("category_id").alias("h_category_id"),
        "category_title",
        F.col("assignable").alias("category_assignable"),
        "valid_from",
        "valid_to",
    )
    t = F.col(at)
    cond = (
        (F.col("region") == F.col("h_region"))
        & (F.col("category_id") == F.col("h_category_id"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= t))
        & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )
    return entries.join(broadcast_if_small(h), cond, "inner").drop("h_region", "h_category_id", "valid_from", "valid_to")
