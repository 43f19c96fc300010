"""The rows in which two tables with the same columns differ, without a key.

Each table adds up checksums of its rows by bucket; sums don't depend on the order
of rows. Buckets with equal sums are left alone, and only rows of the others are
counted one against the other. So two copies that hardly differ are compared
nearly without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import stored_side

#: Rows in a bucket, about; and the most buckets, whose sums must be few.
BUCKET_ROWS, MOST_BUCKETS = 100, 1 << 20


def with_bucket(table: DataFrame, columns: list[str], buckets: int) -> DataFrame:
    """Add ``_bucket`` and ``_check``, two independent hashes of a row that tell NULL from other values and where it stands."""
    values = [x for i, c in enumerate(columns) for x in (F.when(F.col(f"`{c}`").isNull(), F.lit(i)).otherwise(-1), F.col(f"`{c}`"))]
    return table.select(*(f"`{c}`" for c in columns), F.pmod(F.xxhash64(*values), F.lit(buckets)).alias("_bucket"), F.xxhash64(F.lit("check"), *values).alias("_check"))


def differing_buckets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Buckets whose rows aren't the same in both tables, by the number and the sum of their checksums."""
    signed = left.select("_bucket", "_check", F.lit(1).alias("side")).unionByName(right.select("_bucket", "_check", F.lit(-1).alias("side")))
    sums = signed.groupBy("_bucket").agg(F.sum("side").alias("rows"), F.sum(F.col("_check").cast("decimal(38,0)") * F.col("side")).alias("checks"))
    return sums.where("rows <> 0 OR checks <> 0").select("_bucket")


def table_differences(left: DataFrame, right: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Each distinct row that the tables hold in different numbers, with ``left_copies`` and ``right_copies``.

    The tables have the same column names and types. NULL equals NULL only, and
    text compares exactly. A changed row shows twice, with its old and its new
    values.
    """
    columns = left.columns
    buckets = min(MOST_BUCKETS, max(1, left.count() // bucket_rows))
    sides = [with_bucket(t.select(*(f"`{c}`" for c in columns)), columns, buckets) for t in (left, right)]
    open_buckets = differing_buckets(*sides).transform(stored_side)
    kept = [s.join(open_buckets, "_bucket", "left_semi").drop("_bucket", "_check") for s in sides]
    both = kept[0].withColumn("_left", F.lit(1)).unionByName(kept[1].withColumn("_left", F.lit(0)))
    counted = both.groupBy(*(f"`{c}`" for c in columns)).agg(F.sum("_left").alias("left_copies"), F.sum(1 - F.col("_left")).alias("right_copies"))
    return counted.where("left_copies <> right_copies")
