"""Tag jobs against reference SQL, and the approximate jobs against their stated error bounds."""

from __future__ import annotations

import math

import pytest

from tests.conftest import assert_same_rows, duckdb_rows
from trendlake.plans import tag_analytics as jobs
from trendlake.plans.reference_sql_parts import ENTRIES_CTE


@pytest.mark.parametrize("name", ["tag_frequency", "tag_cooccurrence", "rising_tags"])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, data):
    folder = request.getfixturevalue(data)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, getattr(jobs, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_heavy_hitters_within_bounds(spark, request, data):
    folder = request.getfixturevalue(data)
    _, exact = duckdb_rows(folder, jobs.HEAVY_HITTER_TAGS_EXACT_SQL)
    truth = {(r, t): (c, n) for r, t, c, n in exact}
    got = {(r.region, r.tag): r for r in jobs.heavy_hitter_tags(spark, folder).collect()}
    for key, (count, n) in truth.items():
        if count >= 0.01 * n:
            assert key in got, key
    for key, row in got.items():
        count, n = truth[key]
        assert count >= 0.009 * n, key
        assert abs(row.entries_est - count) <= 0.001 * n, key
        assert row.share_est == pytest.approx(row.entries_est / n)


def test_heavy_hitters_small_summary_keeps_bounds(spark):
    from trendlake.operators.tags import heavy_hitter_tags

    rows = [("us", f"v{i}", "a|b" if i % 2 else "a|c") for i in range(200)] + [("us", "w", f"rare{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "region string, video_id string, tags string").repartition(4)
    got = {r.tag: r.entries_est for r in heavy_hitter_tags(df, share=0.2, epsilon=0.05).collect()}
    n = len(rows)
    assert abs(got["a"] - 200) <= 0.05 * n and abs(got["b"] - 100) <= 0.05 * n and abs(got["c"] - 100) <= 0.05 * n
    assert not any(t.startswith("rare") for t in got)


def test_heavy_hitters_hold_few_counters_while_rare_tags_arrive():
    import pyarrow as pa

    from trendlake.operators import tags

    sizes, reduce = [], tags._reduce

    def watched(counts, k, most):
        sizes.append(len(counts))
        return reduce(counts, k, most)

    # Every entry has a tag of its own; half of them also have a common one.
    n, size = 40_000, 500
    entries = [["common", f"rare{i}"] if i % 2 else [f"rare{i}"] for i in range(n)]
    batches = [pa.RecordBatch.from_pydict({"region": ["us"] * size, "tags": entries[i : i + size]}) for i in range(0, n, size)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tags, "_reduce", watched)
        rows = [r for out in tags._partition_summaries(0.01, 2_000)(iter(batches)) for r in out.to_pylist()]
    assert max(sizes) < 6_000
    assert sum(r["entries"] for r in rows) == n
    assert n / 2 - 0.01 * n <= next(r["count"] for r in rows if r["tag"] == "common") <= n / 2


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, data):
    folder = request.getfixturevalue(data)
    sql = f"""WITH {ENTRIES_CTE} SELECT region, strftime(timezone('UTC', captured_at), '%Y-%m') AS month,
              count(*) AS entries, count(DISTINCT video_id) AS videos FROM entries GROUP BY ALL"""
    _, exact = duckdb_rows(folder, sql)
    got = {(r.region, r.month): r for r in jobs.approx_distinct_videos(spark, folder).collect()}
    assert len(got) == len(exact)
    for region, month, entries, videos in exact:
        row = got[(region, month)]
        assert row.entries == entries
        assert abs(row.videos_est - videos) <= 0.05 * videos


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_view_quantiles_within_rank_error(spark, request, data):
    folder = request.getfixturevalue(data)
    sql = f"WITH {ENTRIES_CTE} SELECT category_id, list_sort(list(views)) FROM entries WHERE views IS NOT NULL GROUP BY ALL"
    _, exact = duckdb_rows(folder, sql)
    got = {r.category_id: r for r in jobs.approx_view_quantiles(spark, folder).collect()}
    assert len(got) == len(exact)
    for category, values in exact:
        row = got[category]
        n = len(values)
        assert row.n == n
        for q, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (category, q)
