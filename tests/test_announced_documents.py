"""Conversion of announced objects, and fixes to single jobs, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from trendlake.operators.landing_quality import late_landed_batches
from trendlake.operators.similarity import normalize_title
from trendlake.plans.storage import backfill_window, cleansed_by_day, write_cleansed_days


def event(*objects):
    return json.dumps({"Records": [{"s3": {"bucket": {"name": b}, "object": {"key": k}}} for b, k in objects]})


def test_batches_that_landed_before_their_stamp_overtake(spark):
    at = lambda day, hour=0: dt.datetime(2025, 1, day, hour)
    rows = [("us", "region=us/250102000000_US_videos.csv", at(5)), ("us", "region=us/250109000000_US_videos.csv", at(3)), ("us", "region=us/250103000000_US_videos.csv", at(3, 2))]
    found = late_landed_batches(spark.createDataFrame(rows, "region string, source_file string, landed_at timestamp")).collect()
    assert [(r.source_file[10:16], r.overtaken_by) for r in found] == [("250102", 2)]


def test_titles_lose_all_outer_white_space(spark):
    row = spark.createDataFrame([("\tA  b\n",)], "t string").select(normalize_title("t")).first()
    assert row[0] == "a b"


def test_backfill_clears_days_that_landing_lost(spark, sf0001, tmp_path):
    landing, path = spark.read.parquet(f"{sf0001}/landing_rows.parquet"), str(tmp_path / "cleansed")
    rows = cleansed_by_day(landing).cache()
    write_cleansed_days(rows, path, replace_present_only=False)
    day, other = [r.capture_day for r in rows.select("capture_day").distinct().orderBy("capture_day").limit(2).collect()]
    stamp = day.strftime("%y%m%d")
    backfill_window(landing.where(f"source_file NOT LIKE '%/{stamp}%'"), path, str(day), str(day))
    left = spark.read.parquet(path)
    assert left.where(f"capture_day = '{day}'").count() == 0 and left.count() == rows.where(f"capture_day <> '{day}'").count() and other != day
