"""The stored summary follows landed entries and renamed categories; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from trendlake.plans import upkeep
from trendlake.schemas import LANDING_COLUMNS
from trendlake.sinks.summary_store import read_summary, read_summary_changes, update_summary


def test_changes_equal_a_full_computation_at_each_time(spark, sf0001):
    assert_same_rows(upkeep.category_summary_changes(spark, sf0001), sf0001, upkeep.CATEGORY_SUMMARY_CHANGES_SQL)


def test_changes_on_odd_rows(spark, odd):
    assert_same_rows(upkeep.category_summary_changes(spark, odd), odd, upkeep.CATEGORY_SUMMARY_CHANGES_SQL)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, hour, tzinfo=dt.timezone.utc)


def landed(spark, rows):
    """(hour, video, category, views) as landing rows of one region."""
    given = spark.createDataFrame([("us", at(h), v, c, n) for h, v, c, n in rows], "region string, landed_at timestamp, video_id string, category_id string, views string")
    return given.select("*", *[F.lit(None).cast("string").alias(c) for c in LANDING_COLUMNS if c not in given.columns])


def documents(spark, versions):
    """(hour, titles by id) as category documents of one region."""
    rows = [
        (f"doc{h}", "us", at(h), json.dumps({"items": [{"id": i, "snippet": {"title": t, "assignable": True}} for i, t in titles.items()]}))
        for h, titles in versions
    ]
    return spark.createDataFrame(rows, "doc_path string, region string, written_at timestamp, body string")


@pytest.mark.parametrize("cuts", [[23], list(range(1, 9))])
def test_titles_that_merge_and_part(spark, tmp_path, cuts):
    landing = landed(spark, [(1, "a", "1", "10"), (2, "b", "2", None), (4, "a", "2", "5"), (4, "c", "9", "1"), (6, "a", "1", "10")])
    docs = documents(spark, [(2, {"1": "Music", "2": "Film"}), (3, {"1": "Music", "2": "Music"}), (5, {"2": "Film"}), (7, {"1": "Music"})])
    store = str(tmp_path / "store")
    for hour in cuts:
        update_summary(landing, docs, store, at(hour))
    seen = {(r.changed_at.astimezone(dt.timezone.utc).hour, r.category_title): (r.entries, r.views, r.videos) for r in read_summary_changes(spark, store).collect()}
    assert seen == {
        (2, "Music"): (1, 10, 1),
        (2, "Film"): (1, None, 1),
        (3, "Music"): (2, 10, 2),
        (3, "Film"): (0, None, 0),
        (4, "Music"): (3, 15, 2),  # a is in both categories of this title and counts once
        (5, "Music"): (1, 10, 1),
        (5, "Film"): (2, 5, 2),
        (6, "Music"): (2, 20, 1),
    }
    assert {(r.category_title, r.entries) for r in read_summary(spark, store).collect()} == {("Music", 2), ("Film", 2)}
    assert not update_summary(landing, docs, store, at(23))
