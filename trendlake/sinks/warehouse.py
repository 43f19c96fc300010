"""Loading the curated table into the warehouse used for SQL and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame


def load_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Replace the contents of ``table`` in the database at ``url`` and read it back.

    ``truncate`` keeps the table definition (grants, indexes) while replacing rows.
    Tasks write in parallel, one connection per partition.
    """
    props = dict(properties or {})
    df.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=props)
    return df.sparkSession.read.jdbc(url, table, properties=props)


def load_catalog_table(df: DataFrame, table: str, path: str) -> DataFrame:
    """Replace the contents of catalog table ``table`` (Parquet at ``path``) and read it back."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)
