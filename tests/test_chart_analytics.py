"""Chart analytics jobs against their DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows
from trendlake.operators.chart_history import daily_views
from trendlake.plans import chart_analytics as jobs

NAMES = [
    "cast_landing_values",
    "dedupe_chart_entries",
    "video_chart_history",
    "video_streaks",
    "new_and_dropped_entries",
    "view_growth_between_captures",
    "daily_view_series",
    "rolling_view_average",
    "latest_video_snapshot",
    "publish_to_trend_lag",
    "region_capture_cadence",
    "channel_first_appearance",
    "cross_region_reach",
    "region_overlap",
    "channel_leaderboard",
    "top_videos_per_region_month",
    "category_rank_per_region",
    "uncategorized_entries",
    "region_category_rollup",
    "engagement_rates",
    "disabled_features_share",
    "monthly_category_share",
    "publish_hour_distribution",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, getattr(jobs, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, getattr(jobs, f"{name.upper()}_SQL"))


def test_daily_views_between_captures(spark):
    at = lambda *time: dt.datetime(2025, 1, *time)
    rows = [("a", at(1), 100), ("a", at(1), 90), ("a", at(1, 12), 160), ("a", at(4, 12), 100), ("a", at(5), 50), ("b", at(2, 1), 5), ("b", at(2, 23), 9),
            ("c", at(3), 7), ("d", at(1, 18), 0), ("d", at(2, 18), 10), ("d", None, 10), ("d", at(4, 6), None), ("e", at(1, 18), 10), ("e", at(2, 6), 30)]
    found = {(r.video_id, r.day.day): (r.views, r.snapshots) for r in daily_views(spark.createDataFrame(rows, "video_id string, captured_at timestamp, views long")).collect()}
    assert found == {("a", 1): (100, 2), ("a", 2): (150, 0), ("a", 3): (130, 0), ("a", 4): (110, 1), ("a", 5): (50, 1), ("c", 3): (7, 1), ("e", 2): (20, 1)}
