"""Exactly-once delivery of storage notifications that the source may redeliver."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trendlake.streaming.common import with_trigger

DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
_SEEN = T.StructType([T.StructField("first_received", T.TimestampType())])


def _utc(ts) -> pd.Timestamp:
    t = pd.Timestamp(ts)
    return t.tz_localize("UTC") if t.tzinfo is None else t


def _first_delivery(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(list(batches), ignore_index=True)
    if state.exists or rows.empty:
        return
    first = rows.sort_values("received_at", kind="stable").iloc[0]
    state.update((first["received_at"],))
    first_ms = int(_utc(first["received_at"]).timestamp() * 1000)
    state.setTimeoutTimestamp(max(first_ms, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame([{"event_id": key[0], "received_at": first["received_at"], "body": first["body"]}])


def start_notification_dedup(
    events: DataFrame, output: str, checkpoint: str, redelivery_window: str = "1 hour", trigger: str = "available"
) -> StreamingQuery:
    """Forward each message once: the first (least received_at) delivery of every event_id.

    Seen ids are remembered until the watermark (``redelivery_window`` behind
    the newest delivery) passes them; later copies are dropped. Output is an
    append-only Parquet folder committed exactly once per micro-batch.
    """
    firsts = (
        events.select("event_id", "received_at", "body")
        .withWatermark("received_at", redelivery_window)
        .groupBy("event_id")
        .applyInPandasWithState(_first_delivery, DEDUP_SCHEMA, _SEEN, "append", GroupStateTimeout.EventTimeTimeout)
    )
    writer = firsts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start(output)
