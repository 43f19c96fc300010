"""Monitoring jobs: landed-data quality and storage notification checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import landing_quality as quality
from trendlake.operators import notifications as notes
from trendlake.plans.reference_sql_parts import CAPTURED_AT, PUBLISHED_AT, TRENDING_DAY, flag, whole_number
from trendlake.schemas import FLAG_COLUMNS, LANDING_COLUMNS, LONG_COLUMNS
from trendlake.session import work_dir
from trendlake.sources.tables import Tables

# ------------------------------------------------------------------ landing quality


def null_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landing columns are entirely null per region (what the cleanser drops)."""
    return quality.null_field_profile(Tables(spark, tables_dir).landing_rows)


def landing_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values and values that fail typing, per region and column."""
    return quality.landing_quality_report(Tables(spark, tables_dir).landing_rows)


def quarantine_bad_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed value that cannot be typed, written to its own table and read back."""
    bad = quality.quarantine_bad_counts(Tables(spark, tables_dir).landing_rows)
    path = f"{work_dir(spark, 'quarantine')}/bad_values"
    bad.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def duplicate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos listed more than once within one landed batch."""
    return quality.duplicate_entries(Tables(spark, tables_dir).landing_rows)


def late_landed_batches(spark: SparkSession, tables_dir: str, threshold_hours: float = 24.0) -> DataFrame:
    """Batches that landed long after capture, and how many later captures overtook them."""
    return quality.late_landed_batches(Tables(spark, tables_dir).landing_rows, threshold_hours)


def landing_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed partitions and batches per region."""
    return quality.landing_partition_inventory(Tables(spark, tables_dir).landing_rows)


# ------------------------------------------------------------------ notifications


def decode_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per announced object with bucket, decoded key and storage address."""
    return notes.decode_notifications(Tables(spark, tables_dir).arrival_events)


def notification_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications that announce nothing usable, with the reason."""
    return notes.notification_rejects(Tables(spark, tables_dir).arrival_events)


def duplicate_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once."""
    return notes.duplicate_notifications(Tables(spark, tables_dir).arrival_events)


def notification_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced objects matched to stored files."""
    t = Tables(spark, tables_dir)
    return notes.notification_lineage(t.arrival_events, t.landing_rows, t.chart_pages, t.category_docs)


# ------------------------------------------------------------------ reference SQL (DuckDB)

NULL_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT region, '{c}' AS column_name, count({c}) AS non_null, count({c}) > 0 AS kept FROM landing_rows GROUP BY region"
    for c in LANDING_COLUMNS
)

_CHECK_SQL = {
    **{c: whole_number(c) for c in LONG_COLUMNS},
    **{c: flag(c) for c in FLAG_COLUMNS},
    "trending_date": TRENDING_DAY,
    "publish_time": PUBLISHED_AT,
}

LANDING_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT region, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_values, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({e}) IS NULL) AS bad_values FROM landing_rows GROUP BY region"
    for c, e in _CHECK_SQL.items()
)

QUARANTINE_BAD_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file AS batch, region, video_id, '{c}' AS column_name, {c} AS raw_value FROM landing_rows "
    f"WHERE {c} IS NOT NULL AND ({_CHECK_SQL[c]}) IS NULL"
    for c in [*LONG_COLUMNS, *FLAG_COLUMNS]
)

_ALL_LANDING = ", ".join([*LANDING_COLUMNS, "region", "source_file", "landed_at"])

DUPLICATE_ENTRIES_SQL = f"""SELECT source_file, video_id, max(region) AS region, count(*) AS copies,
       count(DISTINCT row({_ALL_LANDING})) = 1 AS identical
FROM landing_rows GROUP BY source_file, video_id HAVING count(*) > 1"""

_BATCHES = f"""b AS (
  SELECT source_file, max(region) AS region, min(landed_at) AS landed_at, {CAPTURED_AT.replace("source_file", "any_value(source_file)")} AS captured_at
  FROM landing_rows GROUP BY source_file
)"""

LATE_LANDED_BATCHES_SQL = f"""WITH {_BATCHES}
SELECT source_file, region, captured_at, landed_at,
       (epoch_us(landed_at) - epoch_us(captured_at)) / 3600000000.0 AS delay_hours,
       (SELECT count(*) FROM b o WHERE o.source_file <> b.source_file AND o.captured_at > b.captured_at AND o.landed_at < b.landed_at) AS overtaken_by
FROM b WHERE (epoch_us(landed_at) - epoch_us(captured_at)) / 3600000000.0 > 24"""

LANDING_PARTITION_INVENTORY_SQL = f"""SELECT region, count(DISTINCT source_file) AS batches, count(*) AS rows,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       min({CAPTURED_AT}) AS first_capture, max({CAPTURED_AT}) AS last_capture
FROM landing_rows GROUP BY region"""

_RECORDS = """msgs AS (
  SELECT event_id, received_at, body,
         CASE WHEN json_valid(body) THEN coalesce(json_type(body) = 'OBJECT', false) ELSE false END AS is_object
  FROM arrival_events
),
recs AS (
  SELECT event_id, received_at, unnest(json_extract(body, '$.Records[*]')) AS record,
         unnest(range(json_array_length(body, '$.Records')::BIGINT)) AS record_index
  FROM msgs WHERE is_object AND json_type(body, '$.Records') = 'ARRAY'
)"""

_KEY = "url_decode(replace(json_extract_string(record, '$.s3.object.key'), '+', ' '))"

DECODE_NOTIFICATIONS_SQL = f"""WITH {_RECORDS}
SELECT event_id, received_at, record_index::INT AS record_index, json_extract_string(record, '$.s3.bucket.name') AS bucket,
       json_extract_string(record, '$.s3.object.key') AS raw_key, {_KEY} AS key,
       's3://' || json_extract_string(record, '$.s3.bucket.name') || '/' || {_KEY} AS uri,
       TRY_CAST(json_extract_string(record, '$.eventTime') AS TIMESTAMPTZ) AS event_time
FROM recs WHERE json_extract_string(record, '$.s3.object.key') IS NOT NULL"""

NOTIFICATION_REJECTS_SQL = f"""WITH {_RECORDS}
SELECT event_id, received_at, NULL::INT AS record_index,
       CASE WHEN NOT is_object THEN 'unreadable'
            WHEN coalesce(json_type(body, '$.Records'), 'NULL') <> 'ARRAY' THEN 'no_records'
            ELSE 'empty_records' END AS reason
FROM msgs
WHERE NOT is_object OR coalesce(json_type(body, '$.Records'), 'NULL') <> 'ARRAY' OR json_array_length(body, '$.Records') = 0
UNION ALL
SELECT event_id, received_at, record_index::INT, 'no_key' FROM recs WHERE json_extract_string(record, '$.s3.object.key') IS NULL"""

DUPLICATE_NOTIFICATIONS_SQL = """SELECT event_id, count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
       min(received_at) = max(received_at) AS same_time
FROM arrival_events GROUP BY event_id HAVING count(*) > 1"""

NOTIFICATION_LINEAGE_SQL = f"""WITH {_RECORDS},
d AS (
  SELECT json_extract_string(record, '$.s3.bucket.name') AS bucket, {_KEY} AS key, received_at
  FROM recs WHERE json_extract_string(record, '$.s3.object.key') IS NOT NULL
),
stored AS (
  SELECT DISTINCT '{notes.LANDING_BUCKET}' AS bucket, '{notes.LANDING_PREFIX}' || source_file AS key FROM landing_rows
  UNION SELECT '{notes.RESPONSES_BUCKET}', page_path FROM chart_pages
  UNION SELECT '{notes.DIMENSIONS_BUCKET}', doc_path FROM category_docs
)
SELECT d.bucket, d.key, count(*) AS announcements, min(received_at) AS first_received,
       CASE d.bucket WHEN '{notes.LANDING_BUCKET}' THEN 'landing' WHEN '{notes.RESPONSES_BUCKET}' THEN 'page'
                     WHEN '{notes.DIMENSIONS_BUCKET}' THEN 'dimension' ELSE 'other' END AS target,
       bool_or(s.key IS NOT NULL) AS found
FROM d LEFT JOIN stored s ON s.bucket = d.bucket AND s.key = d.key
GROUP BY d.bucket, d.key"""
