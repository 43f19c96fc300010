"""Jobs that store the typed entries in forms made for certain questions: clustered files, month summaries, mapped columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.entries import cast_landing_values
from trendlake.operators.mapping import Mapping, apply_mapping
from trendlake.operators.reach import reach_of_spans, summarize_months
from trendlake.plans.reference_sql_parts import PUBLISHED_AT, flag, whole_number
from trendlake.session import work_dir
from trendlake.sinks.clustered import FILES, write_clustered
from trendlake.sinks.parquet import write_dataset
from trendlake.sources.tables import Tables


def cluster_entries_for_lookups(spark: SparkSession, tables_dir: str, files: int = FILES) -> DataFrame:
    """Store the typed entries clustered by video and capture time, and list what each file holds."""
    path = f"{work_dir(spark, 'clustered')}/entries"
    write_clustered(cast_landing_values(Tables(spark, tables_dir).landing_rows), path, ["video_id", "captured_at"], files)
    stored = spark.read.parquet(path).select(F.col("_metadata.file_name").alias("file"), "video_id", "captured_at")
    return stored.groupBy("file", "video_id", "captured_at").agg(F.count(F.lit(1)).alias("entries"))


def store_month_summaries(entries: DataFrame, path: str) -> None:
    """Store the summaries of all months that ``entries`` has rows in, replacing those stored; other months stay as they are.

    Give all entries of a month that new ones have arrived for.
    """
    write_dataset(summarize_months(entries).repartition("month"), path, "overwrite_partitions", ["month"])


def period_reach_from_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos and view quantiles of every span of months, from one small stored summary for each region and month."""
    path = f"{work_dir(spark, 'month-summaries')}/summaries"
    entries = cast_landing_values(Tables(spark, tables_dir).landing_rows)
    store_month_summaries(entries, path)
    schema = summarize_months(entries).schema
    return reach_of_spans(spark.read.schema(schema).parquet(path))


#: The feed's names and types for the columns that its consumers read.
FEED_MAPPING: list[Mapping] = [
    ("video_id", "string", "video_id", "string"),
    ("channel_title", "string", "channelTitle", "string"),
    ("category_id", "string", "categoryId", "long"),
    ("publish_time", "string", "publishedAt", "timestamp"),
    ("publish_time", "string", "published_text", "string"),
    ("views", "string", "view_count", "long"),
    ("comments_disabled", "string", "comments_disabled", "boolean"),
    ("channel_id", "string", "channelId", "string"),
    ("region", "string", "region", "string"),
]


def apply_column_mapping(spark: SparkSession, tables_dir: str, mappings: list[Mapping] = FEED_MAPPING) -> DataFrame:
    """The landing rows with their columns selected, renamed and retyped by a list of mappings."""
    return apply_mapping(Tables(spark, tables_dir).landing_rows, mappings)


APPLY_COLUMN_MAPPING_SQL = f"""SELECT video_id, channel_title AS "channelTitle", {whole_number("category_id")} AS "categoryId", {PUBLISHED_AT} AS "publishedAt",
       publish_time AS published_text, {whole_number("views")} AS view_count, {flag("comments_disabled")} AS comments_disabled,
       CAST(NULL AS VARCHAR) AS "channelId", region
FROM landing_rows"""
