"""Catalog tables over landed files: discovery, registration and partition sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trendlake.sinks.landing_csv import READ_OPTIONS


def infer_landing_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> T.StructType:
    """Column types of landed CSV files as a crawler infers them (sampled rows, header names).

    Partition directories (region=<cc>) become columns too.
    """
    options = {k: v for k, v in READ_OPTIONS.items() if k not in ("enforceSchema", "mode")}
    reader = spark.read.options(**options).option("inferSchema", "true").option("samplingRatio", str(sampling_ratio))
    return reader.csv(path).schema


def register_csv_table(
    spark: SparkSession, table: str, path: str, schema: T.StructType, partition_columns: tuple[str, ...] = ("region",)
) -> DataFrame:
    """Create (or replace) an external CSV table over ``path`` and load its existing partitions."""
    data_cols = [f for f in schema.fields if f.name not in partition_columns]
    part_cols = [f for f in schema.fields if f.name in partition_columns]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*data_cols, *part_cols])
    options = ", ".join(f"'{k}' '{v}'" for k, v in READ_OPTIONS.items() if k not in ("mode",))
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING csv OPTIONS ({options}) "
        f"PARTITIONED BY ({', '.join(partition_columns)}) LOCATION '{path}'"
    )
    sync_partitions(spark, table)
    return spark.table(table)


def sync_partitions(spark: SparkSession, table: str) -> None:
    """Add partitions that landed since the last sync to the catalog."""
    spark.catalog.recoverPartitions(table)


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """(column_name, data_type, is_partition) of a catalog table."""
    parts = {c.name for c in spark.catalog.listColumns(table) if c.isPartition}
    rows = [(f.name, f.dataType.simpleString(), f.name in parts) for f in spark.table(table).schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string, is_partition boolean")
