"""Announcements and pages that arrive on two streams; all messages and paths are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from trendlake.operators.notifications import RESPONSES_BUCKET
from trendlake.streaming.common import file_stream
from trendlake.streaming.matching import end_marker, start_page_matching

EVENTS = "event_id string, received_at timestamp, body string"
PAGES = "page_path string, fetched_at timestamp"
DAY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def message(*keys: str, bucket: str = RESPONSES_BUCKET) -> str:
    return json.dumps({"Records": [{"s3": {"bucket": {"name": bucket}, "object": {"key": k}}} for k in keys]})


def test_each_is_matched_once_or_named_after_the_wait(spark, tmp_path):
    events, pages, out = (str(tmp_path / n) for n in ("events", "pages", "out"))

    def sitting(new_events, new_pages) -> dict:
        for rows, schema, folder in ((new_events, EVENTS, events), (new_pages, PAGES, pages)):
            if rows:
                spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        schemas = [spark.createDataFrame([], s).schema for s in (EVENTS, PAGES)]
        start_page_matching(file_stream(spark, events, schemas[0]), file_stream(spark, pages, schemas[1]), out, str(tmp_path / "checkpoint")).awaitTermination()
        rows = spark.read.parquet(out).collect()
        found = {(r.key, r.event_id): (r.status, r.received_at, r.fetched_at) for r in rows}
        assert len(found) == len(rows)
        return {k: v[0] for k, v in found.items()}

    early = sitting(
        [
            ("first", at(0), message("page first", "page first", "never came")),
            ("other", at(0), message("elsewhere", bucket="another")),
            ("broken", at(0), "{"),
            ("exact", at(1), message("a day later")),
            ("late", at(1), message("over a day later")),
        ],
        [("page first", at(-5)), ("unheard of", at(0)), ("announced later", at(1))],
    )
    assert set(early.values()) <= {"matched"}  # no wait is over yet
    sitting(
        [("first", at(1), message("page first", "page first", "never came")), ("after", at(20), message("announced later")), ("twice", at(20), message("announced later"))],
        [("a day later", at(25)), ("over a day later", at(25.001))],
    )
    empty = [spark.createDataFrame([], s).schema for s in (EVENTS, PAGES)]
    for folder, schema, column in ((events, empty[0], "received_at"), (pages, empty[1], "fetched_at")):
        end_marker(spark, schema, column, at(26)).write.mode("append").parquet(folder)
    final = sitting([], [])
    assert final == {
        ("page first", "first"): "matched",
        ("never came", "first"): "missing",
        ("a day later", "exact"): "matched",
        ("over a day later", "late"): "missing",
        ("over a day later", None): "unannounced",
        ("unheard of", None): "unannounced",
        ("announced later", "after"): "matched",
        ("announced later", "twice"): "matched",
    }
    assert sitting([], []) == final
