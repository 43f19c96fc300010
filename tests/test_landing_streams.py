"""Streams over made-up landing entries keep exact counts, whatever order batches land in."""

from __future__ import annotations

import datetime as dt

from trendlake.sinks.changelog import read_current
from trendlake.streaming.common import file_stream
from trendlake.streaming.landing import SNAPSHOT_SCHEMA, read_daily_entries, start_daily_entries, start_latest_snapshot

LARGE = 9007199254740993  # not a double


def entry(video: str, stamp: str, views: str | None, landed: dt.datetime):
    return {"video_id": video, "views": views, "region": "us", "source_file": f"region=us/{stamp}_US_videos.csv", "landed_at": landed}


def test_latest_snapshot_and_daily_entries(spark, sf0001, tmp_path):
    schema = spark.read.parquet(f"{sf0001}/landing_rows.parquet").schema
    at = lambda day: dt.datetime(2025, 1, day)
    arrivals = [
        [("a", "250105000000", str(LARGE), at(5)), ("a", "250105000000", None, at(5)), ("b", "250105000000", "1", at(5))],
        [("a", "250103000000", "7", at(8)), ("b", "250106000000", None, at(8)), ("a", "250105000000", "3", at(8))],
    ]
    folder = str(tmp_path / "arrivals")
    for part in arrivals:
        rows = [tuple(entry(*e).get(f.name) for f in schema.fields) for e in part]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        for start, name in ((start_latest_snapshot, "latest"), (start_daily_entries, "daily")):
            start(file_stream(spark, folder, schema, 1), str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")).awaitTermination()
    latest = read_current(spark, str(tmp_path / "latest"), ["video_id"], SNAPSHOT_SCHEMA).collect()
    assert {(r.video_id, r.batch[10:16], r.views) for r in latest} == {("a", "250105", LARGE), ("b", "250106", None)}
    daily = read_daily_entries(spark, str(tmp_path / "daily")).collect()
    assert {(r.day.day, r.entries, r.videos, r.late_entries) for r in daily} == {(3, 1, 1, 1), (5, 4, 2, 1), (6, 1, 1, 1)}
