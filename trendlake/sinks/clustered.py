"""Tables whose files are clustered by two columns at once, so that a lookup by either opens few of them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.joins import stored_side

FILES = 96
#: Ranges that each column is cut into, as a power of two.
BITS = 10


def value_ranges(df: DataFrame, column: str, bits: int = BITS) -> DataFrame:
    """(value, range): each distinct value's range among 2^``bits`` of about equally many rows, in the order of values.

    The values are counted first; running sums are formed over blocks of sorted
    values, so no task sorts them all.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")).transform(stored_side)
    placed = counts.repartitionByRange(F.col("value")).select("*", F.spark_partition_id().alias("block")).transform(stored_side)
    blocks = placed.groupBy("block").agg(F.sum("n").alias("rows")).withColumn("before", F.sum("rows").over(Window.orderBy("block")) - F.col("rows"))
    inside = F.sum("n").over(Window.partitionBy("block").orderBy(F.asc_nulls_first("value"))) - F.col("n")
    total = max(1, counts.agg(F.sum("n")).first()[0] or 0)
    place = (F.col("before") + F.col("inside")) * (1 << bits) / total
    return placed.withColumn("inside", inside).join(F.broadcast(blocks.select("block", "before")), "block").select("value", F.floor(place).cast("long").alias("range"))


def z_order(columns: Sequence[str], bits: int = BITS) -> Column:
    """Place on a Z-order curve: the bits of all ranges in turn, from the highest down."""
    parts = [F.shiftleft(F.shiftright(F.col(c), b).bitwiseAND(F.lit(1)), len(columns) * b + i) for b in range(bits) for i, c in enumerate(reversed(columns))]
    return reduce(Column.bitwiseOR, parts)


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], files: int = FILES) -> None:
    """Write ``df`` as about ``files`` Parquet files, each with neighbours on a space-filling curve over ``columns``.

    Files hold about equally many rows; only many equal rows can make one larger.
    """
    ranked = df
    for i, c in enumerate(columns):
        ranges = value_ranges(df, c).select(F.col("value").alias(f"_value_{i}"), F.col("range").alias(f"_range_{i}"))
        ranked = ranked.join(ranges.transform(stored_side), F.col(c).eqNullSafe(F.col(f"_value_{i}"))).drop(f"_value_{i}")
    curve = ranked.withColumn("_place", z_order([f"_range_{i}" for i in range(len(columns))]))
    dealt = curve.repartitionByRange(files, "_place", *columns).sortWithinPartitions("_place", *columns)
    dealt.select(*df.columns).write.parquet(path)
