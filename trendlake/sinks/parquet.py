"""Parquet datasets: the cleansed table and generic dataset writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trendlake.schemas import CLEANSED_SCHEMA

DATASET_MODES = ("append", "overwrite", "overwrite_partitions")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("region",),
    mode: str = "append",
    one_file_per_partition: bool = True,
    max_records_per_file: int = 0,
) -> None:
    """Write Parquet partitioned by ``partition_by``.

    With ``one_file_per_partition`` all rows of a partition value go to one
    task, giving one file per partition per run. For very large partitions set
    it to False: rows are then rebalanced across tasks (AQE splits skewed
    partitions) and ``max_records_per_file`` bounds the file size.
    """
    data = df.repartition(*partition_by) if one_file_per_partition else df.hint("rebalance", *partition_by)
    writer = data.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


def write_dataset(df: DataFrame, path: str, mode: str = "append", partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet dataset in one of three modes.

    append adds files; overwrite replaces the whole dataset; overwrite_partitions
    replaces only the partition values present in ``df`` (all of the data when
    nothing is partitioned). The session's own overwrite mode doesn't matter.
    """
    if mode not in DATASET_MODES:
        raise ValueError(f"mode must be one of {DATASET_MODES}, got {mode!r}")
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode == "overwrite_partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode).option("partitionOverwriteMode", "static")
    writer.parquet(path)


def replace_partitions(rows: DataFrame, path: str, partitions: DataFrame) -> None:
    """Replace the given partitions of the dataset at ``path`` by ``rows``, which may be read from it.

    ``partitions`` has one row and ``path`` one folder for each; those that no row
    belongs to any more are left without rows. All others stay untouched.
    """
    keys = partitions.columns
    emptied = partitions.join(rows.select(*keys).distinct(), keys, "left_anti").collect()
    rows.repartition(*keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)
    none = rows.sparkSession.createDataFrame([], rows.drop(*keys).schema)
    for row in emptied:
        folder = "/".join(f"{k}={row[k]}" for k in keys)
        none.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{folder}")


def read_cleansed(spark: SparkSession, path: str, schema: T.StructType = CLEANSED_SCHEMA) -> DataFrame:
    """Read the cleansed table with its declared 17 columns.

    Columns dropped before writing because they held no value read back as NULL.
    """
    return spark.read.schema(schema).parquet(path)
