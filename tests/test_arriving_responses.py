"""Chart responses with made-up bodies: copies, odd items, invalid text and pages that arrive late."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from trendlake.operators.chart_pages import with_parsed_body

PAGES = "page_path string, run_id long, region string, captured_at timestamp, fetched_at timestamp, page_token string, http_status int, body string"
START = dt.datetime(2025, 3, 1)


def body(*ids: str) -> str:
    return json.dumps({"items": [{"id": i, "statistics": {}} for i in ids]})


def page(path: str, run: int, text: str, token: str | None = None, status: int = 200, late_days: int = 0):
    captured = START + dt.timedelta(hours=run)
    return (path, run, "US", captured, captured + dt.timedelta(days=late_days), token, status, text)


def ids(rows) -> list[str]:
    return sorted(r.video_id for r in rows.collect())


@pytest.mark.parametrize(
    "text, valid",
    [
        ('{"a": 1}', True),
        (' {"a": {"b": [1]}} \n', True),
        ('{"items": ["x"]}', True),
        ('{"a": 1} xyz', False),
        ('{"a": 1}}', False),
        ('{"a": 1}]', False),
        ('{"a": 1},{"b": 2}', False),
        ("{'items': []}", False),
        ('{"a": NaN}', False),
        ("[1]", False),
        ("null", False),
        ("", False),
    ],
)
def test_only_one_valid_object_is_a_response(spark, text, valid):
    assert with_parsed_body(spark.createDataFrame([(text,)], "body string")).first().is_object is valid
