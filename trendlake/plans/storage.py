"""Storage jobs: CSV round trip, windowed backfill, incremental warehouse loads, snapshot merges,
catalog discovery and analysts' SQL."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions.casts import capture_time_from_batch
from trendlake.operators.cleanse import typed_landing_columns
from trendlake.operators.dimension import category_dimension
from trendlake.operators.entries import SNAPSHOT_COLUMNS, SNAPSHOT_VALUES, cast_landing_values
from trendlake.operators.joins import join_categories, stored_side
from trendlake.plans.reference_sql_parts import CAPTURED_AT, CLEANSED_CTE, DIMENSION_CTE, TYPED_LANDING
from trendlake.schemas import CLEANSED_COLUMNS, CLEANSED_SCHEMA, DEFAULT_CLEANSED_REGIONS, LANDING_COLUMNS
from trendlake.session import path_exists, work_dir
from trendlake.sinks.changelog import compact, read_current, write_changes
from trendlake.sinks.landing_csv import read_landing_csv, write_landing_csv
from trendlake.sinks.parquet import replace_partitions
from trendlake.sources.catalog import describe_table, infer_landing_schema, register_csv_table, sync_partitions
from trendlake.sources.tables import Tables

# ------------------------------------------------------------------ landing CSV round trip


def landing_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing entries written as header CSV by region and read back by header name."""
    landing = Tables(spark, tables_dir).landing_rows
    path = f"{work_dir(spark, 'landing-csv')}/landing"
    write_landing_csv(landing, path, partition_by=("region",))
    return read_landing_csv(spark, path, partitions=("region",))


# ------------------------------------------------------------------ backfill

BACKFILL_SCHEMA = T.StructType(list(CLEANSED_SCHEMA.fields) + [T.StructField("capture_day", T.DateType())])


def cleansed_by_day(landing: DataFrame, regions=DEFAULT_CLEANSED_REGIONS) -> DataFrame:
    """Cleansed rows with capture_day, the UTC date of the batch's capture stamp."""
    return landing.where(F.col("region").isin(list(regions))).select(
        *typed_landing_columns(), "region", F.to_date(capture_time_from_batch(F.col("source_file"))).alias("capture_day")
    )


def write_cleansed_days(rows: DataFrame, path: str, replace_present_only: bool) -> None:
    """Write rows partitioned by (region, capture_day).

    With ``replace_present_only`` only the (region, day) partitions present in
    ``rows`` are replaced (dynamic partition overwrite); others stay untouched.
    """
    writer = rows.repartition("region", "capture_day").write.partitionBy("region", "capture_day")
    if replace_present_only:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path)


def backfill_window(landing: DataFrame, path: str, from_day: str, to_day: str, regions=DEFAULT_CLEANSED_REGIONS) -> None:
    """Recompute the cleansed partitions of capture days in [from_day, to_day] from landing.

    Partitions of the window that landing has no rows for any more are left
    without rows.
    """
    spark = landing.sparkSession
    inside = F.col("capture_day").between(F.lit(from_day).cast("date"), F.lit(to_day).cast("date"))
    rows = cleansed_by_day(landing, regions).where(inside)
    stored = spark.read.schema(BACKFILL_SCHEMA).parquet(path).where(inside & F.col("region").isin(list(regions)))
    days = [x.select("region", "capture_day") for x in (stored, rows)]
    replace_partitions(rows, path, days[0].union(days[1]).distinct())


def backfill_cleansed_window(
    spark: SparkSession, tables_dir: str, from_day: str = "2025-06-01", to_day: str = "2025-06-30"
) -> DataFrame:
    """Load the cleansed table by day, backfill a window twice, and read the table back."""
    landing = Tables(spark, tables_dir).landing_rows
    path = f"{work_dir(spark, 'backfill')}/cleansed"
    write_cleansed_days(cleansed_by_day(landing), path, replace_present_only=False)
    backfill_window(landing, path, from_day, to_day)
    backfill_window(landing, path, from_day, to_day)
    return spark.read.schema(BACKFILL_SCHEMA).parquet(path)


# ------------------------------------------------------------------ incremental warehouse load

CURATED_COLUMNS = [*CLEANSED_COLUMNS, "category_title", "category_assignable"]


def curated_with_batches(landing: DataFrame, docs: DataFrame, regions=DEFAULT_CLEANSED_REGIONS) -> DataFrame:
    """Curated rows plus the source_file and landed_at of their batch."""
    typed = landing.where(F.col("region").isin(list(regions))).select(
        *typed_landing_columns(), "region", "source_file", "landed_at"
    )
    return join_categories(typed, category_dimension(docs), "inner")


def load_increment(curated: DataFrame, cutoff, warehouse: str, ledger: str, load_id: int, landed: DataFrame | None = None) -> None:
    """One run: load rows of batches landed by ``cutoff`` and not yet recorded in the ledger.

    The batches (source_file, landed_at) are looked up in ``landed``, if given:
    only the new ones are then typed and joined, not the whole history.

    Rows go to the warehouse under load_id=<id>, then the run's batches are
    recorded in the ledger under the same id. Readers only see loads that are
    in the ledger, so a run that stops before recording is invisible and its
    batches are loaded by the next run; rerunning a run id rewrites its own
    partition only.
    """
    spark = curated.sparkSession
    batches = (landed or curated).groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    due = batches.where(F.col("landed_at") <= F.lit(cutoff))
    done = read_ledger(spark, ledger)
    new = due.join(done, "source_file", "left_anti").select("source_file").transform(stored_side)
    rows = curated.join(new, "source_file", "left_semi").select(*CURATED_COLUMNS)
    (
        rows.withColumn("load_id", F.lit(load_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(warehouse)
    )
    (
        new.withColumn("load_id", F.lit(load_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(ledger)
    )


LEDGER_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("load_id", T.LongType())])


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Batches recorded by committed runs (none before the first run)."""
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], "source_file string")
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger).select("source_file").distinct()


def read_warehouse(spark: SparkSession, warehouse: str, ledger: str, schema: T.StructType) -> DataFrame:
    """Rows of committed loads only."""
    full = T.StructType(list(schema.fields) + [T.StructField("load_id", T.LongType())])
    committed = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).select("load_id").distinct()
    return spark.read.schema(full).parquet(warehouse).join(committed, "load_id", "left_semi").drop("load_id")


def warehouse_incremental_load(spark: SparkSession, tables_dir: str, runs: int = 4) -> DataFrame:
    """Load the curated table in ``runs`` successive cut-offs; the last passes the final landing."""
    tables = Tables(spark, tables_dir)
    curated = curated_with_batches(tables.landing_rows, tables.category_docs)
    first, last = tables.landing_rows.agg(F.min("landed_at"), F.max("landed_at")).first()
    out = work_dir(spark, "warehouse")
    warehouse, ledger = f"{out}/warehouse", f"{out}/ledger"
    step = (last - first) / runs
    for i in range(1, runs + 1):
        cutoff = last if i == runs else first + step * i
        load_increment(curated, cutoff, warehouse, ledger, i, tables.landing_rows.where(F.col("region").isin(list(DEFAULT_CLEANSED_REGIONS))))
    schema = curated.select(*CURATED_COLUMNS).schema
    return read_warehouse(spark, warehouse, ledger, schema)


# ------------------------------------------------------------------ snapshot merge

_ORDER = ["captured_at", "region", "batch"]


def batch_snapshots(landing: DataFrame) -> DataFrame:
    """Per (video, batch): the batch's snapshot (per-column maxima) and when the batch landed."""
    entries = landing.select(
        *typed_landing_columns(),
        "region",
        F.col("source_file").alias("batch"),
        capture_time_from_batch(F.col("source_file")).alias("captured_at"),
        "landed_at",
    )
    return entries.groupBy("video_id", "batch").agg(
        F.max("region").alias("region"),
        F.max("captured_at").alias("captured_at"),
        F.min("landed_at").alias("landed_at"),
        *[F.max(c).alias(c) for c in SNAPSHOT_VALUES],
    )


SNAPSHOT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("dislikes", T.LongType()),
        T.StructField("comment_count", T.LongType()),
    ]
)

def merge_batches(snapshots: DataFrame, table: str, number: int) -> None:
    """Merge landed batches' per-video rows, batch after batch as they landed, into the stored table keyed by video_id.

    At its batch's turn a row inserts its video, or replaces the stored row if it is newer
    by capture time; a late batch's older rows change nothing, nor does a batch merged again.
    Batches only meet in the videos that they share, so all videos take their turns at the same
    time and any number of batches is one job. Every insert and replacement is kept in the
    table's change log under this merge's ``number``.
    """
    spark = snapshots.sparkSession
    stored = read_snapshot_table(spark, table).select("*", F.lit(None).cast("timestamp").alias("landed_at"), F.lit(False).alias("arriving"))
    rows = stored.unionByName(snapshots.select(*SNAPSHOT_COLUMNS, "landed_at", F.lit(True).alias("arriving")))
    earlier = Window.partitionBy("video_id").orderBy("arriving", "landed_at", "batch").rowsBetween(Window.unboundedPreceding, -1)
    turns = rows.select("*", F.struct(*_ORDER).alias("place")).withColumn("current", F.max("place").over(earlier))
    changes = turns.where(F.col("arriving") & (F.col("current").isNull() | (F.col("place") > F.col("current"))))
    write_changes(changes.select(*SNAPSHOT_COLUMNS), table, number)
    compact(spark, table, ["video_id"], SNAPSHOT_TABLE_SCHEMA, _ORDER)


def read_snapshot_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored current row of every video."""
    return read_current(spark, table, ["video_id"], SNAPSHOT_TABLE_SCHEMA, _ORDER).select(*SNAPSHOT_COLUMNS)


def merge_latest_snapshot(spark: SparkSession, tables_dir: str, runs: int = 4) -> DataFrame:
    """Merge every landed batch, in landing order, into a stored current-state table in ``runs`` successive cut-offs, then read it."""
    snaps = batch_snapshots(Tables(spark, tables_dir).landing_rows).transform(stored_side)
    batches = snaps.groupBy("batch").agg(F.min("landed_at").alias("landed_at")).transform(stored_side)
    first, last = batches.agg(F.min("landed_at"), F.max("landed_at")).first()
    landed = snaps.drop("landed_at").join(batches, "batch")
    table = f"{work_dir(spark, 'snapshot')}/current"
    cutoffs = [] if first is None else [first + (last - first) / runs * i for i in range(1, runs)]
    for number, (after, until) in enumerate(zip([None, *cutoffs], [*cutoffs, None])):
        due = landed if after is None else landed.where(F.col("landed_at") > F.lit(after))
        merge_batches(due if until is None else due.where(F.col("landed_at") <= F.lit(until)), table, number)
    return read_snapshot_table(spark, table)


# ------------------------------------------------------------------ catalog and SQL


def discover_landing_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land entries as CSV, infer column types like a crawler, register the table and list its columns.

    A new region landing afterwards becomes visible once partitions are synced.
    """
    landing = Tables(spark, tables_dir).landing_rows
    path = f"{work_dir(spark, 'crawl')}/landing"
    regions = [r.region for r in landing.select("region").distinct().orderBy("region").collect()]
    first, rest = regions[:-1] or regions, regions[-1:] if len(regions) > 1 else []
    write_landing_csv(landing.where(F.col("region").isin(first)), path, partition_by=("region",))
    schema = infer_landing_schema(spark, path)
    table = f"landing_{uuid.uuid4().hex[:12]}"
    register_csv_table(spark, table, path, schema)
    if rest:
        write_landing_csv(landing.where(F.col("region").isin(rest)), path, partition_by=("region",))
        sync_partitions(spark, table)
    return describe_table(spark, table)


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Temporary views for analysts: landing, cleansed, category_dimension, curated, entries."""
    tables = Tables(spark, tables_dir)
    dim = category_dimension(tables.category_docs)
    cleansed = tables.landing_rows.where(F.col("region").isin(list(DEFAULT_CLEANSED_REGIONS))).select(*typed_landing_columns(), "region")
    views = {
        "landing": tables.landing_rows,
        "cleansed": cleansed,
        "category_dimension": dim,
        "curated": join_categories(cleansed, dim, "inner").select(*CURATED_COLUMNS),
        "entries": cast_landing_values(tables.landing_rows),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


DEFAULT_ANALYST_SQL = """
SELECT region, category_title, count(*) AS entries, count(DISTINCT video_id) AS videos,
       sum(views) AS views, max(views) AS peak_views
FROM curated
WHERE views >= :min_views
GROUP BY region, category_title
"""


def adhoc_sql(
    spark: SparkSession, tables_dir: str, text: str = DEFAULT_ANALYST_SQL, args: Mapping[str, object] | None = None
) -> DataFrame:
    """Run an analyst's SQL (with named parameters) over the registered views."""
    register_views(spark, tables_dir)
    return spark.sql(text, args=dict(args or {"min_views": 0}))


# ------------------------------------------------------------------ reference SQL (DuckDB)

LANDING_CSV_ROUND_TRIP_SQL = f"SELECT {', '.join(LANDING_COLUMNS)}, region FROM landing_rows"

BACKFILL_CLEANSED_WINDOW_SQL = f"""SELECT {TYPED_LANDING}, region, CAST(timezone('UTC', {CAPTURED_AT}) AS DATE) AS capture_day
FROM landing_rows WHERE region IN ('ca', 'gb', 'us')"""

WAREHOUSE_INCREMENTAL_LOAD_SQL = f"""WITH {CLEANSED_CTE}, {DIMENSION_CTE}
SELECT c.*, d.category_title, d.assignable AS category_assignable
FROM cleansed c JOIN dimension d ON c.region = d.region AND c.category_id = d.category_id"""

ADHOC_SQL_SQL = f"""WITH {CLEANSED_CTE}, {DIMENSION_CTE},
curated AS (SELECT c.*, d.category_title FROM cleansed c JOIN dimension d ON c.region = d.region AND c.category_id = d.category_id)
SELECT region, category_title, count(*) AS entries, count(DISTINCT video_id) AS videos,
       sum(views)::BIGINT AS views, max(views) AS peak_views
FROM curated WHERE views >= 0 GROUP BY region, category_title"""
