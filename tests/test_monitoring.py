"""Monitoring jobs against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from trendlake.plans import monitoring as jobs

NAMES = [
    "null_field_profile",
    "landing_quality_report",
    "quarantine_bad_counts",
    "duplicate_entries",
    "late_landed_batches",
    "landing_partition_inventory",
    "decode_notifications",
    "notification_rejects",
    "duplicate_notifications",
    "notification_lineage",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, getattr(jobs, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, getattr(jobs, f"{name.upper()}_SQL"))
