"""Catalogued Parquet tables that grow new columns as documents add fields or change their types."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.sinks.parquet import DATASET_MODES, write_dataset


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def target_columns(incoming: T.StructType, stored: T.StructType) -> dict[str, str]:
    """The table column that each incoming column goes to.

    A column whose type is not the table's goes to one named after both, such as
    ``views_string`` beside a numeric ``views``. Names are compared without case.
    """
    types = {f.name.lower(): f.dataType.simpleString() for f in stored}
    own = {f.name.lower() for f in incoming}
    targets: dict[str, str] = {}
    for f in incoming:
        kind = f.dataType.simpleString()
        for n in count():
            name = f.name if n == 0 else f"{f.name}_{f.dataType.typeName()}" + (f"_{n}" if n > 1 else "")
            free = n == 0 or (name.lower() not in own and name not in targets.values())
            if free and types.get(name.lower(), kind) == kind:
                targets[f.name] = name
                break
    return targets


def write_catalog_table(df: DataFrame, table: str, path: str, mode: str = "append", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet table ``table`` at ``path`` and return the table.

    Modes: append, overwrite, overwrite_partitions (only the partition values
    present are replaced). A column that the table lacks is added first (old rows
    read it as NULL). So is one for values whose type has changed: they land
    beside the old ones, and no stored value is touched.
    """
    if mode not in DATASET_MODES:
        raise ValueError(f"mode must be one of {DATASET_MODES}, got {mode!r}")
    spark = df.sparkSession
    if spark.catalog.tableExists(table) and mode != "overwrite":
        targets = target_columns(df.schema, spark.table(table).schema)
        named = df.select(*(F.col(_quoted(c)).alias(t) for c, t in targets.items()))
        known = {c.lower() for c in spark.table(table).columns}
        new = [f for f in named.schema if f.name.lower() not in known]
        if new:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'{_quoted(f.name)} {f.dataType.simpleString()}' for f in new)})")
        given = {c.lower() for c in named.columns}
        whole = named.select(
            *((F.col(_quoted(f.name)) if f.name.lower() in given else F.lit(None).cast(f.dataType)).alias(f.name) for f in spark.table(table).schema)
        )
        if mode == "append":
            whole.write.insertInto(table)
        else:
            partitions = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
            write_dataset(whole, path, mode, partitions)
            if partitions:
                spark.catalog.recoverPartitions(table)
    else:
        writer = df.write.format("parquet").option("path", path).option("partitionOverwriteMode", "static").mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)
