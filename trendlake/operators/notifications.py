"""Storage notifications: which objects were announced, and what each announcement is worth.

A notification body holds ``Records``; each record names a bucket and a
URL-encoded object key. Messages can be redelivered (same event_id), carry
several records, none, or records without a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.casts import to_utc_instant
from trendlake.functions.urls import decode_object_key
from trendlake.operators.chart_pages import with_parsed_body
from trendlake.schemas import NOTIFICATION_SCHEMA

# Buckets the collection writes to, by the kind of object they hold.
LANDING_BUCKET = "chart-landing-raw-dev"
RESPONSES_BUCKET = "chart-responses-raw-dev"
DIMENSIONS_BUCKET = "chart-dimensions-raw-dev"
# Prefix of landing batch keys in the landing bucket.
LANDING_PREFIX = "raw_statistics/"


def _records(events: DataFrame) -> DataFrame:
    parsed = with_parsed_body(events.select("event_id", "received_at", "body"), NOTIFICATION_SCHEMA, "msg")
    return parsed.where(F.col("is_object")).select(
        "event_id", "received_at", F.posexplode("msg.Records").alias("record_index", "record")
    )


def decode_notifications(events: DataFrame) -> DataFrame:
    """One row per record with a key: bucket, raw and decoded key, storage URI, event time.

    Every record counts (not only the first) and redeliveries give their rows again.
    """
    records = _records(events).where(F.col("record.s3.object.key").isNotNull())
    key = decode_object_key(F.col("record.s3.object.key"))
    bucket = F.col("record.s3.bucket.name")
    return records.select(
        "event_id",
        "received_at",
        F.col("record_index").cast("int").alias("record_index"),
        bucket.alias("bucket"),
        F.col("record.s3.object.key").alias("raw_key"),
        key.alias("key"),
        F.concat(F.lit("s3://"), bucket, F.lit("/"), key).alias("uri"),
        to_utc_instant(F.col("record.eventTime")).alias("event_time"),
    )


def notification_rejects(events: DataFrame) -> DataFrame:
    """Notifications that announce nothing usable, with the reason.

    unreadable: the body is not a JSON object; no_records: no Records array;
    empty_records: Records is empty; no_key: a record without s3.object.key
    (one row per such record, with its index).
    """
    parsed = with_parsed_body(events.select("event_id", "received_at", "body"), NOTIFICATION_SCHEMA, "msg")
    records = F.col("msg.Records")
    event_level = parsed.select(
        "event_id",
        "received_at",
        F.lit(None).cast("int").alias("record_index"),
        F.when(~F.col("is_object"), "unreadable")
        .when(records.isNull(), "no_records")
        .when(F.size(records) == 0, "empty_records")
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    keyless = (
        _records(events)
        .where(F.col("record.s3.object.key").isNull())
        .select("event_id", "received_at", F.col("record_index").cast("int").alias("record_index"), F.lit("no_key").alias("reason"))
    )
    return event_level.unionByName(keyless)


def duplicate_notifications(events: DataFrame) -> DataFrame:
    """Messages delivered more than once: deliveries, first/last delivery, same time or not."""
    return (
        events.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("deliveries") > 1)
        .withColumn("same_time", F.col("first_received") == F.col("last_received"))
    )


def stored_objects(landing: DataFrame, pages: DataFrame, docs: DataFrame) -> DataFrame:
    """(bucket, key) of every stored object: landing batches, responses and category documents."""
    return (
        landing.select(F.lit(LANDING_BUCKET).alias("bucket"), F.concat(F.lit(LANDING_PREFIX), "source_file").alias("key"))
        .unionByName(pages.select(F.lit(RESPONSES_BUCKET).alias("bucket"), F.col("page_path").alias("key")))
        .unionByName(docs.select(F.lit(DIMENSIONS_BUCKET).alias("bucket"), F.col("doc_path").alias("key")))
        .distinct()
        .withColumn("found", F.lit(True))
    )


def notification_lineage(events: DataFrame, landing: DataFrame, pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Each announced (bucket, key): announcements, first delivery, target kind, stored or not."""
    announced = decode_notifications(events).groupBy("bucket", "key").agg(
        F.count(F.lit(1)).alias("announcements"), F.min("received_at").alias("first_received")
    )
    target = (
        F.when(F.col("bucket") == LANDING_BUCKET, "landing")
        .when(F.col("bucket") == RESPONSES_BUCKET, "page")
        .when(F.col("bucket") == DIMENSIONS_BUCKET, "dimension")
        .otherwise("other")
    )
    return announced.join(stored_objects(landing, pages, docs), ["bucket", "key"], "left").select(
        "bucket", "key", "announcements", "first_received", target.alias("target"), F.coalesce("found", F.lit(False)).alias("found")
    )
