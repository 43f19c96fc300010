"""Flattening of JSON items into dot-named columns.

Each item becomes one row; nested objects become columns named by their path
joined with ``sep`` (``snippet.title``); arrays stay whole. An item's fields are
found in the item itself, so one item's shape never hides another's values:
fields of equal name share a column, and if their JSON types differ the column
holds variants. Only column names and types reach the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import DataType

#: A quoted field name, which stays as it is, or a type name where a type stands.
TYPE_NAMES = re.compile(r"`(?:[^`]|``)*`|(?:^|(?<=: )|(?<=ARRAY<))(OBJECT(?=<)|VOID(?=[,>]|$))")


def is_object(value: Column) -> Column:
    """Whether a variant is an object."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def _is_nested(value: Column) -> Column:
    return is_object(value) & (F.schema_of_variant(value) != "OBJECT<>")


def with_fields(items: DataFrame, item: str = "item", sep: str = ".") -> DataFrame:
    """Replace the variant column ``item`` by ``fields``: (name, column, value) of each leaf, arrays and empty objects included.

    ``name`` joins the path with dots, ``column`` with ``sep``. Every pass opens
    one level of nesting, until no item has another; pass stored items.
    """

    def opened(field: Column) -> Column:
        inside = F.map_entries(F.try_variant_get(field["value"], "$", "map<string,variant>"))
        joined = lambda name, by, key: F.when(name == "", key).otherwise(F.concat(name, F.lit(by), key))
        parts = F.transform(
            inside,
            lambda e: F.struct(
                joined(field["name"], ".", e["key"]).alias("name"), joined(field["column"], sep, e["key"]).alias("column"), e["value"].alias("value")
            ),
        )
        return F.when(_is_nested(field["value"]), parts).otherwise(F.array(field))

    whole = F.struct(F.lit("").alias("name"), F.lit("").alias("column"), F.col(item).alias("value"))
    found = items.select("*", F.array(whole).alias("fields")).drop(item)
    while found.where(F.exists("fields", lambda f: _is_nested(f["value"]))).limit(1).count():
        found = found.withColumn("fields", F.flatten(F.transform("fields", opened)))
    return found.withColumn("fields", F.filter("fields", lambda f: f["name"] != ""))


def has_collision() -> Column:
    """Whether two of an item's ``fields`` have one dot-joined name."""
    return F.size(F.array_distinct(F.transform("fields", lambda f: f["name"]))) < F.size("fields")


def spark_type(schema: str) -> DataType:
    """The Spark type for a variant schema's text; a value that was always null is text."""
    ddl = TYPE_NAMES.sub(lambda m: {"OBJECT": "STRUCT", "VOID": "STRING", None: m[0]}[m[1]], schema)
    return T.VariantType() if "STRUCT<>" in ddl else T.DataType.fromDDL(ddl)


def _value_of(column: str) -> Column:
    return F.get(F.filter("fields", lambda f: f["column"] == column), F.lit(0))["value"]


def flatten_fields(items: DataFrame, keep: list[str], as_variant: bool = False) -> DataFrame:
    """One column for each column name in ``fields``.

    Columns take the merged JSON type of their values, or stay variants with
    ``as_variant`` (a stable type when outputs written at different times are
    read together).
    """
    fields = items.select(F.explode("fields").alias("f")).groupBy("f.column").agg(F.schema_of_variant_agg("f.value").alias("schema"))
    columns = []
    for name, schema in sorted(map(tuple, fields.collect())):
        value = _value_of(name)
        kind = T.VariantType() if as_variant else spark_type(schema or "VOID")
        columns.append((value if isinstance(kind, T.VariantType) else F.try_variant_get(value, "$", kind.simpleString())).alias(name))
    return items.select(*keep, *columns)
