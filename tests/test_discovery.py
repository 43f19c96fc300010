"""Discovery jobs against brute-force versions and their stated accuracy bounds."""

from __future__ import annotations

import itertools
import re
import statistics

import pytest

from tests.conftest import duckdb_rows
from trendlake.plans import chart_analytics
from trendlake.plans import discovery as jobs
from trendlake.plans.reference_sql_parts import ENTRIES_CTE

WHITE = re.compile(r"[ \t\n\x0b\f\r]+")


def _shingles(title: str) -> frozenset:
    text = WHITE.sub(" ", title.lower().strip(" "))
    words = text.split(" ")
    if len(words) < 3:
        return frozenset([text])
    return frozenset(" ".join(words[i : i + 3]) for i in range(len(words) - 2))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_near_duplicates_match_brute_force(spark, request, data):
    folder = request.getfixturevalue(data)
    cols, rows = duckdb_rows(folder, chart_analytics.LATEST_VIDEO_SNAPSHOT_SQL)
    titles = {r[0]: _shingles(r[cols.index("title")]) for r in rows if r[cols.index("title")] not in (None, "None")}
    truth = {}
    for a, b in itertools.combinations(sorted(titles), 2):
        j = len(titles[a] & titles[b]) / len(titles[a] | titles[b])
        if j >= 0.7:
            truth[(a, b)] = j
    got = {(r.video_a, r.video_b): r.similarity for r in jobs.near_duplicate_titles(spark, folder).collect()}
    for pair, sim in got.items():
        assert pair in truth and sim == pytest.approx(truth[pair])
    strong = [p for p, j in truth.items() if j >= 0.8]
    assert sum(p in got for p in strong) >= 0.9 * len(strong)


def test_near_duplicates_on_made_up_titles(spark):
    from trendlake.operators.similarity import near_duplicate_pairs

    rows = [
        ("a", "Big  Cat Video Part One"),
        ("b", "big cat video part one "),
        ("c", "Big cat video part two"),
        ("d", "Short"),
        ("e", "short"),
        ("f", "Something else entirely here"),
    ]
    got = {(r.video_a, r.video_b): r.similarity for r in near_duplicate_pairs(spark.createDataFrame(rows, "video_id string, title string")).collect()}
    assert got == {("a", "b"): 1.0, ("d", "e"): 1.0}


def _union_find_groups(folder):
    cols, rows = duckdb_rows(
        folder,
        """SELECT channel_title, tags FROM landing_rows WHERE channel_title IS NOT NULL""",
    )
    tags_of = {}
    for channel, tags in rows:
        s = tags_of.setdefault(channel, set())
        if tags is not None and tags != "[none]":
            for t in tags.split("|"):
                t = t.strip(" \t\n\x0b\f\r").lower()
                if t:
                    s.add(t)
    carriers = {}
    for c, ts in tags_of.items():
        for t in ts:
            carriers.setdefault(t, set()).add(c)
    uncommon = {t for t, cs in carriers.items() if len(cs) <= 20}
    parent = {c: c for c in tags_of}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    shared = {}
    for t in uncommon:
        for a, b in itertools.combinations(sorted(carriers[t]), 2):
            shared[(a, b)] = shared.get((a, b), 0) + 1
    for (a, b), n in shared.items():
        if n >= 2:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for c in tags_of:
        members.setdefault(find(c), []).append(c)
    return {c: (min(ms), len(ms)) for ms in members.values() for c in ms}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_channel_groups_match_union_find(spark, request, data):
    folder = request.getfixturevalue(data)
    want = _union_find_groups(folder)
    got = {r.channel_title: (r.group_id, r.group_size) for r in jobs.related_channel_groups(spark, folder).collect()}
    assert got == want


def test_components_on_a_long_path(spark):
    from trendlake.operators.graph import connected_components

    n = 300
    names = [f"c{i:04d}" for i in range(n)]
    vertices = spark.createDataFrame([(v,) for v in names] + [("zz-alone",)], "vertex string")
    edges = spark.createDataFrame([(names[i], names[i + 1]) for i in range(n - 1)], "src string, dst string")
    comp = {r.vertex: r.component for r in connected_components(vertices, edges).collect()}
    assert all(comp[v] == "c0000" for v in names) and comp["zz-alone"] == "zz-alone"


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_category_prediction_beats_majority(spark, request, data):
    folder = request.getfixturevalue(data)
    rows = jobs.predict_category_from_text(spark, folder).collect()
    assert rows and all(0.0 <= r.confidence <= 1.0 for r in rows)
    truth = {r.video_id: r.category_id for r in jobs_truth(spark, folder)}
    held = [r for r in rows if r.held_out]
    assert held
    accuracy = sum(truth[r.video_id] == r.predicted_category_id for r in held) / len(held)
    counts = {}
    for r in held:
        counts[truth[r.video_id]] = counts.get(truth[r.video_id], 0) + 1
    majority = max(counts.values()) / len(held)
    assert accuracy >= majority + 0.15, (accuracy, majority)


def jobs_truth(spark, folder):
    from trendlake.operators.entries import cast_landing_values, latest_snapshot
    from trendlake.sources.tables import Tables

    return latest_snapshot(cast_landing_values(Tables(spark, folder).landing_rows)).select("video_id", "category_id").collect()


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_forecast_no_worse_than_repeating_previous(spark, request, data):
    folder = request.getfixturevalue(data)
    rows = jobs.forecast_next_capture_views(spark, folder).collect()
    assert rows
    _, prev = duckdb_rows(
        folder,
        f"""WITH {ENTRIES_CTE},
        s AS (SELECT region, video_id, batch, max(captured_at) AS captured_at, max(views) AS views FROM entries GROUP BY ALL HAVING max(views) IS NOT NULL),
        o AS (SELECT *, lag(views) OVER w AS prev, row_number() OVER w AS n, count(*) OVER (PARTITION BY region, video_id) AS c
              FROM s WINDOW w AS (PARTITION BY region, video_id ORDER BY captured_at ASC NULLS FIRST, batch))
        SELECT region, video_id, views, prev FROM o WHERE n = c AND c >= 3""",
    )
    naive = {(r, v): p for r, v, _, p in prev}
    assert len(naive) == len(rows)
    ours = [abs(r.predicted_views - r.actual_views) / r.actual_views for r in rows if r.actual_views > 0]
    base = [abs(naive[(r.region, r.video_id)] - r.actual_views) / r.actual_views for r in rows if r.actual_views > 0]
    assert statistics.median(ours) <= statistics.median(base)


def test_long_path_is_one_component(spark):
    """A path whose vertices are in the least helpful order."""
    from trendlake.operators.graph import connected_components

    path = [0, *range(1000, 0, -1)]
    edges = spark.createDataFrame(list(zip(path, path[1:])), "src int, dst int")
    vertices = spark.range(1002).selectExpr("CAST(id AS int) AS vertex")
    found = connected_components(vertices, edges).groupBy("component").count().collect()
    assert {(r["component"], r["count"]) for r in found} == {(0, 1001), (1001, 1)}
