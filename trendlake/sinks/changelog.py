"""Keyed tables kept as an append-only change log, with snapshots that bound reads.

Streaming and incremental jobs that update rows by key (running totals, the
latest snapshot per video) append each micro-batch's changed rows under
``batch_id=<n>``; the current table is the newest row per key. Writing a
batch replaces only its own ``batch_id`` partition, so replaying a
micro-batch after a failure rewrites the same rows instead of adding them
twice.

:func:`compact` writes the current rows as a snapshot next to the log
(``<path>.snapshots/upto=<n>``); readers then combine the newest snapshot
with only the log batches after it, so read cost stays bounded while the log
keeps growing. Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.session import path_exists

BATCH_COLUMN = "batch_id"


def write_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Append (idempotently) the changed rows of micro-batch ``batch_id``."""
    (
        changes.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}.snapshots"


def _latest_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> tuple[int | None, DataFrame | None]:
    folder = _snapshots(path)
    if not path_exists(spark, folder):
        return None, None
    full = T.StructType(list(schema.fields) + [T.StructField("upto", T.LongType())])
    snaps = spark.read.schema(full).parquet(folder)
    upto = snaps.select("upto").distinct().agg(F.max("upto")).first()[0]
    if upto is None:
        return None, None
    rows = snaps.where(F.col("upto") == upto).drop("upto").withColumn(BATCH_COLUMN, F.lit(upto).cast("long"))
    return upto, rows


def _log(spark: SparkSession, path: str, schema: T.StructType) -> tuple[int | None, DataFrame]:
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    upto, snapshot = _latest_snapshot(spark, path, schema)
    log = spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)
    if upto is not None:
        log = snapshot.unionByName(log.where(F.col(BATCH_COLUMN) > upto))
    return upto, log


def read_current(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, newest_by: Sequence[str] = (BATCH_COLUMN,)) -> DataFrame:
    """The newest row per key: the newest snapshot plus the log batches after it.

    ``schema`` declares the logged columns, so an empty log reads as an empty table.
    The row logged last is the newest, or the one with the greatest ``newest_by``
    where rows can arrive late.
    """
    _, log = _log(spark, path, schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*newest_by)).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, newest_by: Sequence[str] = (BATCH_COLUMN,)) -> int | None:
    """Snapshot the current rows up to the newest logged batch; returns that batch id.

    Safe to rerun: the snapshot for a given batch id is rewritten whole.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    if not path_exists(spark, path):
        return None
    upto = spark.read.schema(full).parquet(path).agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None:
        return None
    current = read_current(spark, path, keys, schema, newest_by)
    current.write.mode("overwrite").parquet(f"{_snapshots(path)}/upto={int(upto)}")
    return int(upto)
