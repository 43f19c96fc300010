"""Access to the stored tables of one data folder (one Parquet dataset per table)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trendlake.session import ensure_utc


class Tables:
    """Lazily read ``<folder>/<name>.parquet`` for each stored table.

    Reading is lazy: a job's plan prunes columns and pushes filters into each
    scan, so a job only reads what it uses.
    """

    def __init__(self, spark: SparkSession, folder: str):
        ensure_utc(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def chart_pages(self) -> DataFrame:
        return self.read("chart_pages")

    @cached_property
    def landing_rows(self) -> DataFrame:
        return self.read("landing_rows")

    @cached_property
    def category_docs(self) -> DataFrame:
        return self.read("category_docs")

    @cached_property
    def arrival_events(self) -> DataFrame:
        return self.read("arrival_events")
