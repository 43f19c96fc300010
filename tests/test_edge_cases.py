"""Edge cases on small rows built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions.casts import to_flag, to_whole_number
from trendlake.functions.urls import decode_object_key
from trendlake.operators import cleanse, dimension
from trendlake.operators.joins import join_categories
from trendlake.schemas import LANDING_COLUMNS
from trendlake.sinks.catalog_table import write_catalog_table
from trendlake.sinks.landing_csv import read_landing_csv, write_landing_csv
from trendlake.sinks.parquet import write_dataset

CAPTURED = dt.datetime(2024, 1, 31, 1, 2, 3)
PAGE_COLUMNS = "page_path string, run_id bigint, region string, captured_at timestamp, fetched_at timestamp, page_token string, http_status int, body string"

# A made-up chart page with one item per edge case.
EDGE_PAGE = {
    "items": [
        {
            "id": "full",
            "snippet": {
                "title": 'A "B"\nC',
                "categoryId": "10",
                "tags": ["x", "y|z"],
                "description": " p,q\rr\\ ",
                "thumbnails": {"default": {"url": "t.jpg"}},
            },
            "statistics": {"viewCount": "3000000000", "likeCount": "7", "dislikeCount": "2", "commentCount": "0"},
        },
        {"id": "no_stats", "snippet": {"title": "gone"}},
        {"id": "empty_stats", "statistics": {}},
        {"id": "likes_only", "snippet": {"title": "é日本", "tags": [], "thumbnails": {}}, "statistics": {"viewCount": "5", "likeCount": "9"}},
        {"id": "bad_count", "statistics": {"viewCount": "n/a", "dislikeCount": "1", "commentCount": "4"}},
        {"id": "nulls", "snippet": {"title": None, "tags": None}, "statistics": {"viewCount": 12, "likeCount": 3, "dislikeCount": None}},
        {"id": "null_stats", "statistics": None},
        {"snippet": {"title": "no id"}, "statistics": {}},
    ]
}


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_COLUMNS)


def _page(path, run, body, token=None, status=200, region="US"):
    text = body if isinstance(body, str) else json.dumps(body)
    return (path, run, region, CAPTURED, CAPTURED, token, status, text)


def test_strict_casts(spark):
    df = spark.createDataFrame([("True", " 12 "), ("", "12.5"), (" FALSE ", "+7"), ("yes", "99999999999999999999"), (None, None)], "b string, n string")
    got = [tuple(r) for r in df.select(to_flag(F.col("b")), to_whole_number(F.col("n"))).collect()]
    assert got == [(True, 12), (None, None), (False, 7), (None, None), (None, None)]


def test_url_keys(spark):
    df = spark.createDataFrame([("a+b%3Dc%2B%C3%A9",), ("100%zz+a%3D",), ("x%",)], "k string")
    assert [r[0] for r in df.select(decode_object_key(F.col("k"))).collect()] == ["a b=c+é", "100%zz a=", "x%"]


def test_drop_null_fields(spark):
    schema = "a string, b string, s struct<x: string, y: string>, region string"
    df = spark.createDataFrame([(None, "1", (None, "y"), "us"), (None, None, (None, None), "us")], schema)
    out = cleanse.drop_null_fields(df, keep=["region"])
    assert out.columns == ["b", "s", "region"] and out.schema["s"].dataType.fieldNames() == ["y"] and out.count() == 2
    empty = spark.createDataFrame([], schema)
    assert cleanse.drop_null_fields(empty).schema == empty.schema


def test_resolve_choice(spark):
    df = spark.createDataFrame([('1',), ('"1"',), ("null",)], "j string").select(F.parse_json("j").alias("v"))
    rows = cleanse.resolve_choice(df).collect()
    assert [tuple(r.v) if r.v is not None else None for r in rows] == [(1, None), (None, "1"), None]
    plain = spark.createDataFrame([("1",), ("2",)], "j string").select(F.parse_json("j").alias("v"))
    resolved = cleanse.resolve_choice(plain)
    assert resolved.schema["v"].dataType == T.LongType() and [r.v for r in resolved.collect()] == [1, 2]


def test_flatten_documents_and_collisions(spark):
    docs = spark.createDataFrame(
        [
            ("d/region=us/a.json", "us", CAPTURED, json.dumps({"kind": "k", "items": [{"id": "1", "snippet": {"title": "Film"}}, {"id": "2", "l": [1, 2]}]})),
            ("d/region=us/b.json", "us", CAPTURED, json.dumps({"items": [{"a.b": 1, "a": {"b": 2}}]})),
            ("d/region=us/c.json", "us", CAPTURED, json.dumps({"kind": "no items"})),
            ("d/region=us/d.json", "us", CAPTURED, '{"items": ['),
        ],
        "doc_path string, region string, written_at timestamp, body string",
    )
    status = {r.doc_path: r.status for r in dimension.validate_category_docs(docs).collect()}
    assert status == {"d/region=us/a.json": "ok", "d/region=us/b.json": "collision", "d/region=us/c.json": "no_items", "d/region=us/d.json": "unreadable"}
    flat = dimension.convert_category_docs(docs)
    assert flat.count() == 2 and {"id", "snippet.title", "l"} <= set(flat.columns) and "kind" not in flat.columns


def test_loading_categories_twice_does_not_multiply_facts(spark):
    doc = json.dumps({"items": [{"id": "1", "snippet": {"title": "Film"}}]})
    docs = spark.createDataFrame(
        [("d/region=us/v1.json", "us", CAPTURED, doc), ("d/region=us/v2.json", "us", CAPTURED + dt.timedelta(days=1), doc)],
        "doc_path string, region string, written_at timestamp, body string",
    )
    facts = spark.createDataFrame([("us", 1), ("us", 1), ("us", None)], "region string, category_id bigint")
    joined = join_categories(facts, dimension.category_dimension(docs), "left")
    assert joined.count() == 3


def test_write_modes_and_schema_growth(spark):
    root = tempfile.mkdtemp(prefix="trendlake-modes-")
    three = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    one = spark.createDataFrame([(9,)], "x int")
    for mode, expected in [("append", 4), ("overwrite", 1), ("overwrite_partitions", 1)]:
        path = os.path.join(root, mode)
        write_dataset(three, path, "append")
        write_dataset(one, path, mode)
        assert spark.read.parquet(path).count() == expected, mode
    table = "trendlake_growth_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    write_catalog_table(three, table, os.path.join(root, "t"), "append")
    grown = write_catalog_table(spark.createDataFrame([(4, "new")], "x int, y string"), table, os.path.join(root, "t"), "append")
    rows = sorted((r.x, r.y) for r in grown.collect())
    assert rows == [(1, None), (2, None), (3, None), (4, "new")]
    mixed = write_catalog_table(spark.createDataFrame([("a", 5), (None, 6)], "x string, y int"), table, os.path.join(root, "t"), "append")
    assert mixed.columns == ["x", "y", "x_string", "y_integer"]
    assert sorted(map(str, mixed.where("y_integer IS NOT NULL OR x = 4").collect())) == [
        "Row(x=4, y='new', x_string=None, y_integer=None)", "Row(x=None, y=None, x_string='a', y_integer=5)", "Row(x=None, y=None, x_string=None, y_integer=6)"
    ]
    again = write_catalog_table(spark.createDataFrame([("b",)], "x string"), table, os.path.join(root, "t"), "append")
    assert again.columns == mixed.columns and again.where("x_string = 'b'").count() == 1
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_write_modes_do_not_affect_each_other(spark, tmp_path):
    """Replacing partitions of a catalog table leaves the session as it is, and overwriting replaces all partitions."""
    table, path, name = str(tmp_path / "t"), str(tmp_path / "d"), "trendlake_modes_test"
    both = spark.createDataFrame([(1, "x"), (2, "y")], "v int, k string")
    only = spark.createDataFrame([(3, "x"), (4, "z")], "v int, k string")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    write_catalog_table(both, name, table, partition_by=["k"])
    replaced = write_catalog_table(only, name, table, "overwrite_partitions")
    assert sorted(map(tuple, replaced.collect())) == [(2, "y"), (3, "x"), (4, "z")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_dataset(both, path, "append", ["k"])
    write_dataset(only, path, "overwrite", ["k"])
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(3, "x"), (4, "z")]
    assert sorted(map(tuple, write_catalog_table(only, name, table, "overwrite", ["k"]).collect())) == [(3, "x"), (4, "z")]
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_landing_csv_binds_by_header(spark):
    root = tempfile.mkdtemp(prefix="trendlake-csv-")
    values = ["v1", "24.31.01", ' "t",\r x ', "c", "10", "2024", "a|b", " 12 ", "1", "2", "3", "u", "True", "False", None, "d\\e\t"]
    df = spark.createDataFrame([tuple(values) + ("us",)], ", ".join(f"{c} string" for c in [*LANDING_COLUMNS, "region"]))
    write_landing_csv(df, os.path.join(root, "ok"))
    back = read_landing_csv(spark, os.path.join(root, "ok")).first()
    assert list(back) == values + ["us"]
    swapped = os.path.join(root, "swapped", "region=us")
    os.makedirs(swapped)
    header = [*LANDING_COLUMNS]
    header[2], header[3] = header[3], header[2]
    with open(os.path.join(swapped, "f.csv"), "w") as f:
        f.write(",".join(header) + "\n" + ",".join(["x"] * 16) + "\n")
    with pytest.raises(Exception):
        read_landing_csv(spark, os.path.join(root, "swapped")).collect()
