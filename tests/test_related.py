"""Related videos equal a comparison of all pairs, however common their tags are."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from trendlake.operators import related
from trendlake.operators.related import related_videos, tag_sets


def assert_most_similar(found, tags: dict[str, set[str]], k: int) -> None:
    """Every video has its k most similar others, ties either way, with exact similarities."""
    carried = Counter(t for own in tags.values() for t in own)
    weight = {t: math.log(len(tags) / n) ** 2 for t, n in carried.items()}
    total = {v: sum(weight[t] for t in own) for v, own in tags.items()}
    rows = defaultdict(dict)
    for row in found.collect():
        assert row.related_id not in rows[row.video_id]
        rows[row.video_id][row.related_id] = row.similarity
    for v, own in tags.items():
        all_others = {u: sum(weight[t] for t in own & other) / math.sqrt(total[v] * total[u]) for u, other in tags.items() if u != v and total[v] * total[u]}
        best = sorted((s for s in all_others.values() if s > 0), reverse=True)[:k]
        assert sorted(rows[v].values(), reverse=True) == pytest.approx(best), v
        assert all(s == pytest.approx(all_others[u]) for u, s in rows[v].items())
    assert set(rows) <= set(tags)


@pytest.mark.parametrize("head", [2, 128])
def test_common_tags_and_equal_sets(spark, head):
    r = random.Random(3)
    rare = [f"tag {i}" for i in range(60)]
    rows = [(f"v{i}", "us", "|".join({"Music", *r.sample(rare, r.randint(0, 3)), *(["live"] if i % 3 else [])})) for i in range(150)]
    rows += [(f"same{i}", "gb", "one|two") for i in range(20)] + [("v1", "gb", " NEW |music"), ("none", "us", "[none]"), ("null", "us", None), ("alone", "us", "only")]
    landing = spark.createDataFrame(rows, "video_id string, region string, tags string")
    tags = defaultdict(set)
    for video, _, text in rows:
        if text not in (None, "[none]"):
            tags[video] |= {t.strip().lower() for t in text.split("|")}
    assert_most_similar(related_videos(landing, 4, head), tags, 4)
    assert related_videos(landing.limit(0)).count() == 0
    assert related_videos(landing.where("video_id LIKE 'same%'")).count() == 0


@pytest.mark.parametrize("kinds, carried, heads", [(40, 2, [16, 16]), (10, 5, None)])
def test_common_tags_that_meet(spark, monkeypatch, kinds, carried, heads):
    """Sets with two common tags are found by both at once, without going through all that have either."""
    r = random.Random(5)
    tags = {f"v{i}": {*(f"common {t}" for t in r.sample(range(kinds), carried)), *(f"own {i} {n}" for n in range(r.randint(0, 9)))} for i in range(600)}
    landing = spark.createDataFrame([(v, "us", "|".join(own)) for v, own in tags.items()], "video_id string, region string, tags string")
    lengths, list_heads = [], related.list_heads
    monkeypatch.setattr(related, "list_heads", lambda listed, head: lengths.append(head) or list_heads(listed, head))
    assert_most_similar(related_videos(landing, 5), tags, 5)
    assert heads is None or lengths == heads


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_stored_videos(spark, request, data):
    landing = spark.read.parquet(f"{request.getfixturevalue(data)}/landing_rows.parquet")
    assert_most_similar(related_videos(landing), {r.video_id: set(r.tags) for r in tag_sets(landing).collect()}, 10)
