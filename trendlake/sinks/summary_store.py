"""The dashboard summary kept as a stored table that each update brings up to date from what arrived since the last.

The store holds, besides the summary's changes, what an update needs to know of
the past: each category's title, amounts and videos. Updates only append, each
under its own number, and count once ``updates`` names them: one that
failed midway is not seen, and the next takes its place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.cleanse import typed_landing_columns
from trendlake.operators.dimension import category_versions
from trendlake.operators.summary_changes import AMOUNTS, CATEGORY, TITLE, shown_sum, update_parts
from trendlake.session import path_exists

_AMOUNT_COLUMNS = ", ".join(f"{a} long" for a in AMOUNTS)
PARTS = {
    "titles": "region string, category_id long, category_title string, since timestamp",
    "amounts": f"region string, category_id long, since timestamp, {_AMOUNT_COLUMNS}",
    "members": "region string, category_id long, video_id string, since timestamp",
    "changes": f"region string, category_title string, changed_at timestamp, {_AMOUNT_COLUMNS}, videos long",
    "updates": "upto timestamp",
}


def _read(spark: SparkSession, path: str, part: str, before: int) -> DataFrame:
    """Rows that updates numbered below ``before`` added to a part of the store."""
    schema = f"{PARTS[part]}, number long"
    folder = f"{path}/{part}"
    rows = spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)
    return rows.where(F.col("number") < before).drop("number")


def _last_update(spark: SparkSession, path: str) -> tuple[int, dt.datetime | None]:
    """Number of the last finished update (-1: none) and the time up to which it read."""
    if not path_exists(spark, f"{path}/updates"):
        return -1, None
    last = spark.read.schema(f"{PARTS['updates']}, number long").parquet(f"{path}/updates").agg(F.max(F.struct("number", "upto")).alias("u")).first().u
    return (-1, None) if last is None else (last.number, last.upto)


def _latest_totals(changes: DataFrame) -> DataFrame:
    values = [*AMOUNTS, "videos"]
    latest = changes.groupBy(*TITLE).agg(F.max_by(F.struct(*values), "changed_at").alias("v"))
    return latest.select(*TITLE, *[f"v.{c}" for c in values])


def update_summary(landing: DataFrame, docs: DataFrame, path: str, upto: dt.datetime) -> bool:
    """Apply the landing rows and category documents that arrived after the last update, up to ``upto``.

    Returns whether anything had arrived; if not, nothing is written.
    """
    spark = landing.sparkSession
    last, since = _last_update(spark, path)

    def arrived(table: DataFrame, time: str) -> DataFrame:
        new = table.where(F.col(time) <= F.lit(upto))
        return new if since is None else new.where(F.col(time) > F.lit(since))

    landing, docs = arrived(landing, "landed_at"), arrived(docs, "written_at")
    if landing.isEmpty() and docs.isEmpty():
        return False
    number = last + 1
    entries = landing.select(*typed_landing_columns(), "region", "landed_at").select(*CATEGORY, "video_id", "views", "likes", "landed_at")
    versions = category_versions(docs).groupBy(*CATEGORY, F.col("written_at").alias("since")).agg(
        F.max_by(F.struct("category_title"), "doc_path").alias("t")
    )
    stored = {part: _read(spark, path, part, number) for part in PARTS}
    added = update_parts(
        entries,
        versions.select(*CATEGORY, "t.category_title", "since"),
        stored["titles"].groupBy(*CATEGORY).agg(F.max_by(F.struct("category_title"), "since").alias("t")).select(*CATEGORY, "t.category_title"),
        stored["amounts"].groupBy(*CATEGORY).agg(*[F.sum(a).alias(a) for a in AMOUNTS]),
        stored["members"].drop("since"),
        _latest_totals(stored["changes"]),
    )
    added["updates"] = spark.createDataFrame([(upto,)], PARTS["updates"]).coalesce(1)
    for part in PARTS:  # the update counts once the last part is written
        columns = [c.split()[0] for c in PARTS[part].split(", ")]
        added[part].select(*columns).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{part}/number={number}")
    return True


def read_summary_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every published change: when a title's totals changed, and its new totals."""
    changes = _read(spark, path, "changes", _last_update(spark, path)[0] + 1)
    return changes.select("changed_at", *TITLE, "entries", shown_sum("views").alias("views"), shown_sum("likes").alias("likes"), "videos")


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary as it stands: entries, views, likes and distinct videos per region and category title."""
    totals = _latest_totals(_read(spark, path, "changes", _last_update(spark, path)[0] + 1)).where(F.col("entries") > 0)
    return totals.select(*TITLE, "entries", shown_sum("views").alias("views"), shown_sum("likes").alias("likes"), "videos")
