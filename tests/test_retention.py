"""Removed videos are found, deleted and recorded; files without them stay as they are."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tests.conftest import assert_same_rows
from trendlake.operators.removals import removed_videos
from trendlake.plans.retention import PURGE_REMOVED_VIDEOS_SQL, purge_removed_videos
from trendlake.schemas import CLEANSED_SCHEMA
from trendlake.sinks.deletion import delete_videos, read_by_id, write_by_id


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same_rows(purge_removed_videos(spark, folder), folder, PURGE_REMOVED_VIDEOS_SQL)


def test_which_videos_are_removed(spark):
    at = lambda day: dt.datetime(2025, 3, day)
    item = lambda name, *statistics: {"id": name} | ({"statistics": statistics[0]} if statistics else {})
    pages = [
        (at(1), [item("back"), item("gone", {"viewCount": "1"}), item("empty"), item("tie", None)]),
        (at(2), [item("gone"), item("back", {"viewCount": 2}), item("empty", {}), item("null", None), item("landed"), item("odd", 3), 7, item(5)]),
        (at(2), [item("tie"), item("split"), item("split", {})]),
    ]
    rows = [(f"p{i}", t, json.dumps({"items": items})) for i, (t, items) in enumerate(pages)] + [("bad", at(9), '{"items": [{"id": "tie"}')]
    landing = [("landed", "region=us/250303000000_US_videos.csv"), ("tie", "region=us/250301000000_US_videos.csv"), ("old", "unreadable")]
    found = removed_videos(
        spark.createDataFrame(rows, "page_path string, captured_at timestamp, body string"), spark.createDataFrame(landing, "video_id string, source_file string")
    )
    assert {(r.video_id, r.removed_at) for r in found.collect()} == {("gone", at(2)), ("null", at(2)), ("tie", at(2))}


def data_files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_deletion_touches_few_files_and_can_be_resumed(spark, tmp_path):
    path, log = str(tmp_path / "table"), str(tmp_path / "log")
    rows = [(f"v{i}", *[None] * 15, region) for i in range(60) for region in ("us", "gb") for _ in range(1 + i % 2)] + [("alone", *[None] * 15, "ca")]
    write_by_id(spark.createDataFrame(rows, CLEANSED_SCHEMA), path)
    before = data_files(path)
    removed = spark.createDataFrame([("v1",), ("v1",), ("alone",), ("never seen",)], "video_id string")
    deleted = delete_videos(spark, path, removed, log, "first")
    counts = {("v1", "us", 2), ("v1", "gb", 2), ("alone", "ca", 1)}
    assert {(r.video_id, r.region, r.deleted_entries) for r in deleted.collect()} == counts
    left = sorted(r.video_id + r.region for r in read_by_id(spark, path).collect())
    assert left == sorted(r[0] + r[-1] for r in rows if r[0] not in ("v1", "alone"))
    after = data_files(path)
    assert len(before - after) == 3
    # The same deletion again rewrites the same partitions at most; another one finds nothing.
    assert {(r.video_id, r.region, r.deleted_entries) for r in delete_videos(spark, path, removed, log, "first").collect()} == counts
    after = data_files(path)
    assert delete_videos(spark, path, removed, log, "second").count() == 0
    assert data_files(path) == after and read_by_id(spark, path).count() == len(left)
