"""Landing CSV: header CSV files under region=<code>/ directories.

Options are chosen so that every value survives a write and a read byte for
byte (CR, tabs, commas, pipes, backslashes, non-Latin text, outer spaces):
values are quoted with '"' and quotes are doubled; outer white space is never
trimmed; multi-line records are read back whole. An empty field reads as NULL,
and NULL is written as an empty field.

Reading binds columns by header name: the declared schema is checked against
each file's header (``enforceSchema=False``), so a file whose header orders the
columns differently fails instead of silently moving values between columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trendlake.schemas import LANDING_COLUMNS, LANDING_TEXT_SCHEMA

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_landing_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("region",),
    file_per: str | None = None,
    mode: str = "append",
) -> None:
    """Write the 16 landing columns as header CSV partitioned by ``partition_by``.

    ``file_per`` names a column whose every value is written as exactly one
    file (e.g. the batch of a collection run); otherwise Spark's task layout
    decides the file count.
    """
    cols = [*LANDING_COLUMNS, *partition_by]
    data = rows.select(*cols)
    if file_per:
        data = data.repartition(file_per)
    data.write.mode(mode).partitionBy(*partition_by).options(**WRITE_OPTIONS).csv(path)


def read_landing_csv(
    spark: SparkSession,
    path: str,
    partitions: Sequence[str] = ("region",),
    schema: T.StructType = LANDING_TEXT_SCHEMA,
) -> DataFrame:
    """Read landing CSV with the columns declared as text, binding by header name.

    Partition directories (``region=<code>``) become string columns.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(p, T.StringType()) for p in partitions])
    return spark.read.schema(full).options(**READ_OPTIONS).csv(path)
