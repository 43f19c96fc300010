"""Documents with made-up bodies whose items differ in shape."""

from __future__ import annotations

import json

from trendlake.operators.dimension import convert_category_docs, validate_category_docs

DOCS = "doc_path string, region string, written_at timestamp, body string"


def documents(spark, *items):
    return spark.createDataFrame([(f"d{n}", "us", None, x if isinstance(x, str) else json.dumps({"items": x})) for n, x in enumerate(items)], DOCS)


def test_equal_names_from_different_documents_share_a_column(spark):
    docs = documents(spark, [{"a.b": 1}], [{"a": {"b": 2}}], [{"a": 7}], "not json")
    flat = convert_category_docs(docs).orderBy("doc_path")
    assert [(r["a.b"], r["a"]) for r in flat.select("`a.b`", "a").collect()] == [(1, None), (2, None), (None, 7)]


def test_names_like_types_are_kept(spark):
    flat = convert_category_docs(documents(spark, [{"AVOID": 1, "VOID": None, "OBJECT<": "x", "deep": {"VOID": [{"OBJECT": None}]}, "e": {}}, 5]))
    assert set(flat.columns) == {"doc_path", "region", "written_at", "item_index", "AVOID", "VOID", "OBJECT<", "deep.VOID", "e"}
    row = flat.first()
    assert (row["AVOID"], row["VOID"], row["OBJECT<"]) == (1, None, "x") and row["deep.VOID"][0]["OBJECT"] is None and flat.count() == 1


def test_collisions_are_found_whatever_other_items_hold(spark):
    docs = documents(spark, [{"a.b": 1, "a": {"b": 2}}, {"a": 5}], [{"a.b": 1}, {"a": {"b": 2}}], [{"a": {"b": {"c": None}, "b.c": 1}}], {"x": 1})
    assert {r.doc_path: r.status for r in validate_category_docs(docs).collect()} == {"d0": "collision", "d1": "ok", "d2": "collision", "d3": "no_items"}


def test_differing_types_survive(spark):
    flat = convert_category_docs(documents(spark, [{"id": 1}, {"id": "x"}, {"id": {"k": True}}]))
    assert [str(r["id"].toPython()) for r in flat.where("id IS NOT NULL").orderBy("item_index").collect()] == ["1", "x"]
    assert flat.where("`id.k`").count() == 1
