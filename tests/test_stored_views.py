"""Clustered files, month summaries, mapped columns and table differences."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from trendlake.operators.entries import cast_landing_values
from trendlake.operators.mapping import apply_mapping
from trendlake.operators.reach import reach_of_spans
from trendlake.operators.table_diff import table_differences
from trendlake.plans import stored_views as jobs
from trendlake.sinks.clustered import write_clustered


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_lookups_open_few_files(spark, request, data):
    folder = request.getfixturevalue(data)
    entries = cast_landing_values(spark.read.parquet(f"{folder}/landing_rows.parquet"))
    rows = jobs.cluster_entries_for_lookups(spark, folder).collect()
    found = defaultdict(int)
    for r in rows:
        found[r.video_id, r.captured_at] += r.entries
    assert found == {(r.video_id, r.captured_at): r["count"] for r in entries.groupBy("video_id", "captured_at").count().collect()}
    total = sum(found.values())
    files = defaultdict(list)
    for r in rows:
        files[r.file].append(r)
    if total >= 5000:
        assert len(files) >= 64 and max(sum(r.entries for r in f) for f in files.values()) <= 0.05 * total
        for column in ("video_id", "captured_at"):
            known = [[r[column] for r in f if r[column] is not None] for f in files.values()]
            ranges = [(min(values), max(values)) for values in known if values]
            opened = sum(r.entries * sum(a <= r[column] <= b for a, b in ranges) for r in rows if r[column] is not None)
            assert opened <= 0.3 * total * len(files), column


def test_clustered_table_keeps_all_rows(spark, tmp_path):
    rows = [(f"v{i % 7}" if i % 5 else None, i // 3, "x") for i in range(200)] + [("v1", 1, "x")] * 50
    table = spark.createDataFrame(rows, "a string, b int, c string").repartition(3)
    write_clustered(table, str(tmp_path / "t"), ["a", "b"], 8)
    assert sorted(map(str, spark.read.parquet(str(tmp_path / "t")).collect())) == sorted(map(str, table.collect()))
    write_clustered(table.limit(0), str(tmp_path / "none"), ["a", "b"], 8)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_reach_of_spans_is_within_its_errors(spark, request, data):
    folder = request.getfixturevalue(data)
    entries = cast_landing_values(spark.read.parquet(f"{folder}/landing_rows.parquet")).where("captured_at IS NOT NULL")
    listed = entries.select("region", F.date_format("captured_at", "yyyy-MM").alias("month"), "video_id", "views").collect()
    rows = jobs.period_reach_from_summaries(spark, folder).collect()
    months = defaultdict(set)
    for r in listed:
        months[r.region].add(r.month)
        months["all"].add(r.month)
    assert len(rows) == sum(len(m) * (len(m) + 1) // 2 for m in months.values())
    for row in rows:
        inside = [r for r in listed if row.region in (r.region, "all") and row.first_month <= r.month <= row.last_month]
        videos, views = len({r.video_id for r in inside}), sorted(r.views for r in inside if r.views is not None)
        assert row.entries == len(inside) and abs(row.videos_est - videos) <= 0.05 * videos
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if not views:
                assert value is None
                continue
            least, most = views.index(value) + 1, len(views) - views[::-1].index(value)
            rank = math.ceil(q * len(views))
            assert least - 0.01 * len(views) <= rank <= most + 0.01 * len(views)


def test_new_entries_change_their_own_month_only(spark, tmp_path):
    at = lambda month, day: dt.datetime(2025, month, day)
    schema, path = "region string, captured_at timestamp, video_id string, views long", str(tmp_path / "months")
    january = [("us", at(1, 2), "a", 1), ("gb", at(1, 3), "a", 3)]
    february = [("us", at(2, 2), "b", 5)]
    jobs.store_month_summaries(spark.createDataFrame(january + february, schema), path)
    before = {f.name: f.stat().st_mtime_ns for f in (tmp_path / "months" / "month=2025-01").iterdir()}
    for _ in range(2):
        jobs.store_month_summaries(spark.createDataFrame([*february, ("us", at(2, 9), "a", None), ("us", at(2, 9), "c", 9)], schema), path)
    assert before == {f.name: f.stat().st_mtime_ns for f in (tmp_path / "months" / "month=2025-01").iterdir()}
    stored = spark.read.option("spark.sql.sources.partitionColumnTypeInference.enabled", "false").parquet(path).withColumn("month", F.date_format("month", "yyyy-MM"))
    found = {(r.region, r.first_month[-2:], r.last_month[-2:]): (r.entries, round(r.videos_est), r.p50, r.p99) for r in reach_of_spans(stored).collect()}
    assert found == {
        ("us", "01", "01"): (1, 1, 1, 1), ("us", "01", "02"): (4, 3, 5, 9), ("us", "02", "02"): (3, 3, 5, 9), ("gb", "01", "01"): (1, 1, 3, 3),
        ("all", "01", "01"): (2, 1, 1, 3), ("all", "01", "02"): (5, 3, 3, 9), ("all", "02", "02"): (3, 3, 5, 9),
    }


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_mapping_matches_reference_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same_rows(jobs.apply_column_mapping(spark, folder), folder, jobs.APPLY_COLUMN_MAPPING_SQL)


def test_mapping_between_other_types(spark):
    table = spark.createDataFrame([(1.5, "7", 300), (None, "x", 4)], "a double, `b.c` string, d int")
    found = apply_mapping(table, [("d", "int", "small", "tinyint"), ("b.c", "string", "n", "int"), ("A", "double", "text", "string"), ("none", "int", "none", "date")])
    assert [tuple(r) for r in found.collect()] == [(None, 7, "1.5", None), (4, None, None, None)] and found.columns == ["small", "n", "text", "none"]


def test_differences_of_tables(spark):
    left = [("a", 1, None), ("a", 1, None), ("b", None, "x"), ("c", 2, ""), ("same", 0, "é")] + [(f"r{i}", i, "y") for i in range(500)]
    right = [("a", 1, None), ("b", None, "x"), ("b", None, "x"), ("c", 2, None), ("same", 0, "é"), ("B", None, "x")] + [(f"r{i}", i, "y") for i in range(500)]
    frames = [spark.createDataFrame(rows, "k string, `n.m` int, t string").repartition(3) for rows in (left, right)]
    found = {tuple(r) for r in table_differences(*frames, bucket_rows=5).collect()}
    assert found == {("a", 1, None, 2, 1), ("b", None, "x", 1, 2), ("c", 2, "", 1, 0), ("c", 2, None, 0, 1), ("B", None, "x", 0, 1)}
    assert {(*r[:3], r[4], r[3]) for r in map(tuple, table_differences(*reversed(frames)).collect())} == found
    assert table_differences(frames[0], frames[0]).count() == 0 == table_differences(frames[0].limit(0), frames[0].limit(0)).count()
