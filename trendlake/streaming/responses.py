"""Extraction of landing entries from chart responses as they arrive (a file stream of pages).

Pages of a run arrive in fetch order, possibly hours or weeks after capture and
after later runs. Any page can change what its run contributes: a better copy of
a page replaces another, and a rate-limited (429) response voids the whole run.
So each micro-batch judges anew every landed batch that one of its pages belongs
to, however old, from all pages known by then.

Each micro-batch, processed in ``foreachBatch``:

1. records its pages (metadata, and extracted rows split by capture day) and
   quarantines unusable bodies and id-less items, each under ``batch_id=<n>``;
2. rewrites the landing CSV of the touched batches, each under
   ``region=<cc>/batch=<batch name>/``;
3. records for each touched batch whether it has rows. Files of a batch that has
   none any more stay where they are, but :func:`read_landed` leaves them out.

Work follows the new pages: older metadata and rows are read only for the
capture days of touched batches. Every write replaces only partitions named by
the micro-batch or by its landed batches, so a micro-batch replayed after a
failure rewrites the same files: no row is written twice and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendlake.functions.casts import batch_name
from trendlake.operators.chart_pages import RATE_LIMITED, usefulness, with_parsed_body
from trendlake.operators.extract import landing_values, page_items, quarantined_responses, string_id
from trendlake.operators.joins import stored_side
from trendlake.schemas import LANDING_COLUMNS
from trendlake.session import path_exists
from trendlake.sinks.landing_csv import WRITE_OPTIONS, read_landing_csv
from trendlake.streaming.common import with_trigger

PAGE_COLUMNS = ["page_path", "run_id", "region", "captured_at", "page_token", "http_status", "body"]

META_SCHEMA = T.StructType(
    [
        T.StructField("page_path", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("page_token", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("useful", T.IntegerType()),
        T.StructField("batch", T.StringType()),
        T.StructField("capture_day", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
ROW_SCHEMA = T.StructType(
    [T.StructField("page_path", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in [*LANDING_COLUMNS, "region", "batch"]]
    + [T.StructField("capture_day", T.DateType())]
)
STATUS_SCHEMA = T.StructType(
    [T.StructField("batch", T.StringType()), T.StructField("has_rows", T.BooleanType()), T.StructField("batch_id", T.LongType())]
)


def _write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Replace the partitions of micro-batch ``batch_id`` (optionally split further by ``by``).

    Rows are brought together by ``by`` first, so that not every task writes a file of its own into every partition.
    """
    (
        (df.hint("rebalance", *by) if by else df)
        .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, "batch_id")
        .parquet(path)
    )


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def record_pages(pages: DataFrame, state: str, quarantine: str, batch_id: int) -> None:
    """Keep the micro-batch's page metadata and extracted rows; quarantine what cannot land."""
    batch, day = batch_name(F.col("captured_at"), F.col("region")).alias("batch"), F.to_date("captured_at").alias("capture_day")
    parsed = with_parsed_body(pages.select(*PAGE_COLUMNS))
    meta = parsed.select("page_path", "run_id", "page_token", "http_status", usefulness(parsed).alias("useful"), batch, day)
    _write_batch(meta, f"{state}/pages", batch_id, by=("capture_day",))
    items = page_items(parsed)
    listed = items.where(string_id(F.col("item")).isNotNull() & F.col("item")["statistics"].isNotNull())
    values = landing_values(listed)
    rows = listed.select("page_path", *[values[c].alias(c) for c in LANDING_COLUMNS], F.lower(F.col("region")).alias("region"), batch, day)
    _write_batch(rows, f"{state}/rows", batch_id, by=("capture_day",))
    _write_batch(quarantined_responses(pages.select(*PAGE_COLUMNS)), quarantine, batch_id)


def land_touched_batches(spark: SparkSession, state: str, landing: str, batch_id: int) -> None:
    """Write the landing rows of every batch that micro-batch ``batch_id`` has a page of, and record which have any."""
    known = _read(spark, f"{state}/pages", META_SCHEMA).where(F.col("batch_id") <= batch_id)
    touched = stored_side(known.where(F.col("batch_id") == batch_id).select("capture_day", "batch").distinct())
    pages = known.join(touched, ["capture_day", "batch"], "left_semi")
    limited = pages.where(F.col("http_status") == RATE_LIMITED).select("run_id").distinct()
    kept = (
        pages.join(limited, "run_id", "left_anti")
        .groupBy("run_id", "page_token")
        .agg(F.min(F.struct(-F.col("useful"), "page_path", "capture_day")).alias("best"))
        .select("best.capture_day", "best.page_path")
    )
    # The stored rows are partitioned by capture day, so only the touched days are read.
    rows = _read(spark, f"{state}/rows", ROW_SCHEMA).join(stored_side(kept), ["capture_day", "page_path"], "left_semi")
    (
        rows.select(*LANDING_COLUMNS, "region", "batch")
        .repartition("batch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("region", "batch")
        .options(**WRITE_OPTIONS)
        .csv(landing)
    )
    filled = rows.select("batch", F.lit(True).alias("has_rows")).distinct()
    status = touched.select("batch").join(filled, "batch", "left").select("batch", F.coalesce("has_rows", F.lit(False)).alias("has_rows"))
    _write_batch(status, f"{state}/landed", batch_id)


def read_landed(spark: SparkSession, state: str, landing: str) -> DataFrame:
    """The landing rows as of the last micro-batch, without batches that were voided after they had landed."""
    last = _read(spark, f"{state}/landed", STATUS_SCHEMA).groupBy("batch").agg(F.max_by("has_rows", "batch_id").alias("has_rows"))
    rows = read_landing_csv(spark, landing, partitions=("region", "batch"))
    texts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in LANDING_COLUMNS]
    return rows.join(last.where(~F.col("has_rows")), "batch", "left_anti").select(*texts, "region", "batch")


def start_extract_stream(
    pages: DataFrame, landing: str, quarantine: str, state: str, checkpoint: str, trigger: str = "available"
) -> StreamingQuery:
    """Start the extraction stream over arriving chart responses (see the module notes)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        record_pages(batch, state, quarantine, batch_id)
        land_touched_batches(batch.sparkSession, state, landing, batch_id)

    writer = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return with_trigger(writer, trigger).start()
