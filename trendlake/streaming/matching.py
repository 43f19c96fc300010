"""Announcements matched to response files while both arrive, with the ones that stay alone named."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendlake.operators.notifications import RESPONSES_BUCKET, decode_notifications
from trendlake.streaming.common import with_trigger

WAIT = dt.timedelta(hours=24)
REDELIVERY = dt.timedelta(hours=1)


def first_announcements(events: DataFrame, bucket: str, redelivery: dt.timedelta = REDELIVERY) -> DataFrame:
    """Each (event_id, key) announced in ``bucket`` once, with its first delivery.

    Deliveries of a message form a session, which ends when none can follow any
    more. ``heard_at``, the session's end, is the event time of the rows.
    """
    gap = 2 * redelivery  # a copy that comes exactly at the end of the redelivery time still belongs to its session
    announced = decode_notifications(events).where(F.col("bucket") == bucket)
    session = F.session_window("received_at", f"{int(gap.total_seconds())} seconds").alias("session")
    firsts = announced.groupBy(session, "event_id", "key").agg(F.min("received_at").alias("first_received"))
    return firsts.select("event_id", "key", "first_received", F.window_time("session").alias("heard_at"))


def match_announced_pages(
    events: DataFrame, pages: DataFrame, wait: dt.timedelta = WAIT, redelivery: dt.timedelta = REDELIVERY, bucket: str = RESPONSES_BUCKET
) -> DataFrame:
    """Announcements and stored pages of one path, at most ``wait`` apart, whichever comes first.

    status: matched; missing (an announcement whose page never came); unannounced
    (a page that nothing announced). A row without partner is given only once both
    streams have passed the time in which one could come, and leaves the state then.
    """
    announced = first_announcements(events.withWatermark("received_at", _seconds(redelivery)), bucket, redelivery)
    stored = pages.select("page_path", "fetched_at").withWatermark("fetched_at", _seconds(redelivery))
    apart = F.expr(f"INTERVAL {_seconds(wait)}")
    # The session ends at most this long after the first delivery; the bound lets Spark forget old pages.
    heard_after = F.expr(f"INTERVAL {_seconds(wait + 3 * redelivery)}")
    same = (
        (F.col("key") == F.col("page_path"))
        & F.col("first_received").between(F.col("fetched_at") - apart, F.col("fetched_at") + apart)
        & (F.col("heard_at") >= F.col("fetched_at") - apart)
        & (F.col("heard_at") <= F.col("fetched_at") + heard_after)
    )
    status = F.when(F.col("page_path").isNull(), "missing").when(F.col("key").isNull(), "unannounced").otherwise("matched")
    return announced.join(stored, same, "full_outer").select(
        F.coalesce("key", "page_path").alias("key"),
        "event_id",
        F.col("first_received").alias("received_at"),
        "fetched_at",
        status.alias("status"),
    )


def _seconds(span: dt.timedelta) -> str:
    return f"{int(span.total_seconds())} seconds"


def start_page_matching(
    events: DataFrame,
    pages: DataFrame,
    output: str,
    checkpoint: str,
    wait: dt.timedelta = WAIT,
    redelivery: dt.timedelta = REDELIVERY,
    trigger: str = "available",
) -> StreamingQuery:
    """Append the rows of :func:`match_announced_pages` to a Parquet folder, each exactly once over all restarts."""
    writer = match_announced_pages(events, pages, wait, redelivery).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start(output)


def end_marker(spark: SparkSession, schema: T.StructType, time_column: str, last: dt.datetime, wait: dt.timedelta = WAIT) -> DataFrame:
    """One row that holds nothing but a time well after ``last``: append it to both streams once they have ended.

    Without later rows a stream can't know that the wait of its last ones is over.
    The marker itself never becomes a result.
    """
    after = last + 3 * wait + dt.timedelta(days=1)
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in schema])
    return spark.createDataFrame([tuple(after if f.name == time_column else None for f in schema)], nullable)
