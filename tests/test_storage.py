"""Storage jobs against reference SQL, plus write-mode and failure cases."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from trendlake.plans import chart_analytics
from trendlake.plans import storage as jobs

NAMES = ["landing_csv_round_trip", "backfill_cleansed_window", "warehouse_incremental_load", "adhoc_sql"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, data):
    folder = request.getfixturevalue(data)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, getattr(jobs, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_merged_snapshot_table_equals_latest_snapshot(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same_rows(jobs.merge_latest_snapshot(spark, folder), folder, chart_analytics.LATEST_VIDEO_SNAPSHOT_SQL)


def test_discover_landing_schema_registers_all_regions(spark, sf001):
    cols = {r.column_name: r for r in jobs.discover_landing_schema(spark, sf001).collect()}
    assert cols["region"].is_partition
    assert set(cols) >= {"video_id", "title", "views", "description", "region"}


def test_incremental_load_survives_a_run_that_stopped_before_recording(spark, sf001):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from trendlake.sources.tables import Tables

    tables = Tables(spark, sf001)
    curated = jobs.curated_with_batches(tables.landing_rows, tables.category_docs)
    first, last = tables.landing_rows.agg(F.min("landed_at"), F.max("landed_at")).first()
    root = tempfile.mkdtemp(prefix="trendlake-incremental-")
    warehouse, ledger = os.path.join(root, "w"), os.path.join(root, "l")
    middle = first + (last - first) / 2
    jobs.load_increment(curated, middle, warehouse, ledger, load_id=1)
    # A second run writes its rows but stops before recording its batches.
    due = curated.where(F.col("landed_at") <= F.lit(last)).join(jobs.read_ledger(spark, ledger), "source_file", "left_anti")
    due.select(*jobs.CURATED_COLUMNS).withColumn("load_id", F.lit(2).cast("long")).write.mode("append").partitionBy("load_id").parquet(warehouse)
    schema = curated.select(*jobs.CURATED_COLUMNS).schema
    assert jobs.read_warehouse(spark, warehouse, ledger, schema).count() < curated.count()
    jobs.load_increment(curated, last, warehouse, ledger, load_id=3)
    jobs.load_increment(curated, last, warehouse, ledger, load_id=4)
    result = jobs.read_warehouse(spark, warehouse, ledger, schema)
    assert result.count() == curated.count()
    assert result.exceptAll(curated.select(*jobs.CURATED_COLUMNS)).count() == 0


def test_change_log_compaction_keeps_the_current_rows(spark):
    import os
    import tempfile

    from pyspark.sql import types as T

    from trendlake.sinks.changelog import compact, read_current, write_changes

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    path = os.path.join(tempfile.mkdtemp(prefix="trendlake-log-"), "log")
    write_changes(spark.createDataFrame([("a", 1), ("b", 1)], schema), path, 0)
    write_changes(spark.createDataFrame([("a", 2)], schema), path, 1)
    write_changes(spark.createDataFrame([("a", 2)], schema), path, 1)
    assert compact(spark, path, ["k"], schema) == 1
    write_changes(spark.createDataFrame([("b", 5), ("c", 1)], schema), path, 2)
    got = sorted(tuple(r) for r in read_current(spark, path, ["k"], schema).collect())
    assert got == [("a", 2), ("b", 5), ("c", 1)]
    assert compact(spark, path, ["k"], schema) == 2
    assert sorted(tuple(r) for r in read_current(spark, path, ["k"], schema).collect()) == got


SNAPSHOTS = "video_id string, region string, batch string, captured_at timestamp, title string, channel_title string, category_id long, views long, likes long, dislikes long, comment_count long, landed_at timestamp"


def test_merging_many_batches_takes_no_more_jobs_and_changes_only_older_rows(spark, tmp_path):
    import datetime as dt

    def snapshot(video, captured, landed, views):
        start = dt.datetime(2025, 1, 1)
        at = start + dt.timedelta(hours=captured)
        return (video, "us", f"b{captured:03}", at, "t", "c", 1, views, 0, 0, 0, start + dt.timedelta(hours=landed))

    def jobs_of(name, rows, number):
        spark.sparkContext.setJobGroup(name, name)
        jobs.merge_batches(spark.createDataFrame(rows, SNAPSHOTS), table, number)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    def stored():
        return {r.video_id: r.views for r in jobs.read_snapshot_table(spark, table).collect()}

    table = str(tmp_path / "few")
    few = jobs_of("few batches", [snapshot("a", 5, 5, 5), snapshot("a", 3, 6, 3), snapshot("b", 5, 5, 50)], 0)
    assert stored() == {"a": 5, "b": 50}
    log = spark.read.parquet(table)
    assert sorted((r.video_id, r.batch) for r in log.collect()) == [("a", "b005"), ("b", "b005")]  # the late batch b003 changed nothing
    jobs.merge_batches(spark.createDataFrame([snapshot("a", 5, 5, 5), snapshot("b", 4, 9, 40), snapshot("c", 1, 9, 10)], SNAPSHOTS), table, 1)
    assert stored() == {"a": 5, "b": 50, "c": 10}
    assert spark.read.parquet(table).count() == 3

    table = str(tmp_path / "many")
    assert jobs_of("many batches", [snapshot("a", i, i, i) for i in range(200)], 0) <= few + 2
    assert stored() == {"a": 199}
    assert spark.read.parquet(table).count() == 200  # each batch replaced the row of the one before
