"""Readers for raw stored files: chart responses and category documents, one JSON file each.

The stored tables hold one row per stored file with its path and raw body;
these readers build the same rows straight from a storage folder, so the
jobs run unchanged on landed files. Each file is read whole (a JSON document
spans lines), in parallel across files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.session import ensure_utc

# Response paths: responses/region=<CC>/<yyyy-MM-ddTHHmmssZ>/page-NNN[.retryN].json
RESPONSE_PATH = r"region=([A-Za-z]{2})/([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{6}Z)/page-([0-9]+)"
# Document paths: dimension/region=<cc>/<name>.json
DOCUMENT_PATH = r"region=([A-Za-z]{2})/[^/]+$"


def _whole_files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    return (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(root)
        .select(
            F.try_url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B")).alias("file_path"),
            F.col("value").alias("body"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
    )


def relative_path(file_path: F.Column, root: str) -> F.Column:
    """The file path below ``root`` (as stored in the tables)."""
    return F.regexp_replace(file_path, r"^.*?/(responses|dimension)/", r"$1/")


def read_stored_responses(spark: SparkSession, root: str) -> DataFrame:
    """Chart responses under ``root`` as chart_pages-like rows.

    page_path is the path from ``responses/`` on; region, capture time and page
    number come from the path; fetched_at is the file's modification time. A
    run is one region at one capture. The request token of page n is the
    nextPageToken of page n - 1 (NULL for page 0; '#page-<n>' when page n - 1
    names none, so pages stay distinct), and the HTTP status is the error
    body's code, or 200.
    """
    ensure_utc(spark)
    files = _whole_files(spark, root, "*.json")
    path = relative_path(F.col("file_path"), root)
    stamp = F.regexp_extract(path, RESPONSE_PATH, 2)
    region = F.upper(F.regexp_extract(path, RESPONSE_PATH, 1))
    pages = files.select(
        path.alias("page_path"),
        region.alias("region"),
        F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HHmmssX")).alias("captured_at"),
        F.regexp_extract(path, RESPONSE_PATH, 3).cast("int").alias("page_no"),
        F.col("modified_at").alias("fetched_at"),
        F.coalesce(F.get_json_object(F.col("body"), "$.error.code").cast("int"), F.lit(200)).alias("http_status"),
        F.get_json_object(F.col("body"), "$.nextPageToken").alias("next_token"),
        "body",
    ).withColumn("run_id", F.xxhash64("region", "captured_at"))
    previous = (
        pages.where(F.col("next_token").isNotNull())
        .groupBy("run_id", "page_no")
        .agg(F.min("next_token").alias("page_token"))
        .select("run_id", (F.col("page_no") + 1).alias("page_no"), "page_token")
    )
    token = F.when(F.col("page_no") == 0, F.lit(None).cast("string")).otherwise(
        F.coalesce(F.col("page_token"), F.concat(F.lit("#page-"), F.col("page_no").cast("string")))
    )
    return pages.join(previous, ["run_id", "page_no"], "left").select(
        "page_path", "run_id", "region", "captured_at", "fetched_at", token.alias("page_token"), "http_status", "body"
    )


def read_category_documents(spark: SparkSession, root: str) -> DataFrame:
    """Category documents under ``root`` as category_docs-like rows (region from the path)."""
    ensure_utc(spark)
    files = _whole_files(spark, root, "*.json")
    path = relative_path(F.col("file_path"), root)
    return files.select(
        path.alias("doc_path"),
        F.lower(F.regexp_extract(path, DOCUMENT_PATH, 1)).alias("region"),
        F.col("modified_at").alias("written_at"),
        "body",
    )
