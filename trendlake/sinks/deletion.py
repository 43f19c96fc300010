"""Deleting videos from the stored cleansed table.

The table is partitioned by region and, below it, by a hash of the video id, so
that a video's rows lie in few files. A deletion reads only ids to find the
partitions that hold doomed rows, records what it will delete, and rewrites those
partitions; all other files stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.schemas import CLEANSED_COLUMNS, CLEANSED_SCHEMA
from trendlake.session import path_exists
from trendlake.sinks.parquet import replace_partitions, write_partitioned

ID_PARTS = 16
PARTITIONS = ["region", "id_part"]
STORED_SCHEMA = T.StructType([*CLEANSED_SCHEMA.fields, T.StructField("id_part", T.IntegerType())])


def with_id_part(rows: DataFrame, parts: int = ID_PARTS) -> DataFrame:
    return rows.withColumn("id_part", F.pmod(F.xxhash64("video_id"), F.lit(parts)).cast("int"))


def write_by_id(cleansed: DataFrame, path: str, mode: str = "append", parts: int = ID_PARTS) -> None:
    """Write cleansed rows so that :func:`delete_videos` finds a video in few files. Use more ``parts`` for larger regions."""
    write_partitioned(with_id_part(cleansed, parts), path, PARTITIONS, mode)


def read_by_id(spark: SparkSession, path: str) -> DataFrame:
    """The 17 cleansed columns of a table written by :func:`write_by_id`."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*CLEANSED_COLUMNS)


def delete_videos(spark: SparkSession, path: str, removed: DataFrame, log: str, deletion: str) -> DataFrame:
    """Delete all rows of the ``removed`` videos (video_id) and return what this deletion has deleted.

    Each deletion has a name. What it deletes is recorded in ``log`` first, as
    (video_id, region, id_part, deleted_entries); run again under its name after a
    failure, it finishes what it recorded. Another deletion of the same videos
    finds none of their rows and changes nothing.
    """
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    record = f"{log}/deletion={deletion}"
    if not path_exists(spark, f"{record}/_SUCCESS"):
        ids = removed.select("video_id").distinct()
        doomed = stored.select("video_id", *PARTITIONS).join(ids, "video_id", "left_semi")
        doomed.groupBy("video_id", *PARTITIONS).agg(F.count(F.lit(1)).alias("deleted_entries")).write.mode("overwrite").parquet(record)
    deleted = spark.read.parquet(record)
    touched = deleted.select(*PARTITIONS).distinct()
    if touched.limit(1).count():
        inside = stored.join(F.broadcast(touched), PARTITIONS, "left_semi")
        kept = inside.join(deleted.select("video_id", *PARTITIONS), ["video_id", *PARTITIONS], "left_anti")
        replace_partitions(kept.select(STORED_SCHEMA.fieldNames()), path, touched)
    return deleted
