"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from trendlake.operators.cleanse import cleanse
from trendlake.operators.dimension import category_dimension
from trendlake.operators.joins import join_categories
from trendlake.plans import JOBS
from trendlake.sinks.landing_csv import read_landing_csv, write_landing_csv
from trendlake.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_filter_prunes_landing_partitions(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="trendlake-prune-"), "landing")
    write_landing_csv(Tables(spark, sf001).landing_rows, path)
    typed = cleanse(read_landing_csv(spark, path))
    formatted = spark.sparkContext._jvm.PythonSQLUtils.explainString(typed._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [" in formatted and "IN (ca,gb,us)" in formatted


def test_dimension_join_is_broadcast(spark, sf001):
    tables = Tables(spark, sf001)
    joined = join_categories(cleanse(tables.landing_rows), category_dimension(tables.category_docs))
    assert "BroadcastHashJoin" in _plan(joined)


def test_no_row_at_a_time_python_in_any_job(spark, sf0001):
    for name, job in JOBS.items():
        plan = _plan(job(spark, sf0001))
        assert "BatchEvalPython" not in plan, name


def test_scans_read_only_needed_columns(spark, sf001):
    tables = Tables(spark, sf001)
    plan = _plan(tables.landing_rows.groupBy("region").agg(F.count("video_id")))
    assert "ReadSchema: struct<video_id:string,region:string>" in plan


def test_top_k_jobs_limit_groups_before_the_shuffle(spark, sf001):
    for name in ["channel_leaderboard", "top_videos_per_region_month"]:
        plan = _plan(JOBS[name](spark, sf001))
        assert "WindowGroupLimit" in plan and "Partial" in plan, name


def test_snapshot_jobs_use_partial_aggregation_not_windows_over_entries(spark, sf001):
    plan = _plan(JOBS["latest_video_snapshot"](spark, sf001))
    assert "Window" not in plan
    assert "partial_max_by" in plan or "partial_max" in plan
