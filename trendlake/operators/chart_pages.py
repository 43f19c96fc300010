"""Parsing of stored chart responses and selection of the pages a run contributes.

A collection run fetches one region's chart in pages; each stored response is
one ``chart_pages`` row. A retried fetch is stored again under another path
(a copy: same run and page token), and a run that hit the rate limit (HTTP
429) ended early, so its pages are discarded as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.operators.joins import stored_side
from trendlake.schemas import PAGE_IDS_SCHEMA, PAGE_SCHEMA

RATE_LIMITED = 429

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def items_one_by_one(body: Column, items: T.ArrayType) -> Column:
    """The items of a body whose ``items`` array doesn't fit its type as a whole; elements other than objects become empty ones.

    One element of another type would otherwise hide all items of its page.
    """
    elements = F.try_variant_get(F.try_parse_json(body), "$.items", "array<variant>")
    objects = F.transform(elements, lambda e: F.when(F.schema_of_variant(e).startswith("OBJECT"), F.to_json(e)).otherwise("{}"))
    return F.from_json(F.concat(F.lit("["), F.array_join(objects, ","), F.lit("]")), items, _JSON_OPTIONS)


def with_parsed_body(pages: DataFrame, schema: T.StructType = PAGE_SCHEMA, name: str = "page") -> DataFrame:
    """Add the parsed body as ``name`` and the flag ``is_object``; drop the raw body.

    The body is parsed as the first of two elements of an array: text after the object
    then makes the array unreadable, gives it another element or ends it before the second, so one parse
    yields both the fields and whether the body is one JSON object. It is
    produced by a one-row generator: filters on the parsed value then stay above
    it instead of being pushed below with the parse copied into them.
    """
    wrapped = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(",{}]")), T.ArrayType(schema), _JSON_OPTIONS)
    fenced = pages.select("*", F.inline(F.array(F.struct(wrapped.alias(name)))))
    only = F.get(F.col(name), F.lit(0))
    is_object = F.coalesce((F.size(name) == 2) & only.isNotNull(), F.lit(False))
    value = only
    items = schema["items"].dataType if "items" in schema.names else None
    if items is not None and isinstance(items.elementType, T.StructType):
        value = value.withField("items", F.coalesce(only["items"], F.when(is_object, items_one_by_one(F.col("body"), items))))
    checked = F.struct(F.when(is_object, value).alias(name), is_object.alias("is_object"))
    return fenced.select(*[F.col(c) for c in pages.columns if c != "body"], F.inline(F.array(checked)))


def usefulness(parsed_pages: DataFrame, name: str = "page") -> Column:
    """2 for a response with an items array, 1 for another JSON object, 0 for an unreadable body."""
    return F.when(~F.col("is_object"), 0).when(F.col(name)["items"].isNull(), 1).otherwise(2)


def discarded_page_paths(pages: DataFrame) -> DataFrame:
    """page_path of every stored response that contributes no entries.

    * A copy: among responses with equal run_id and page_token (NULL equal to
      NULL) one is kept, a readable one with items if there is any, then the one
      with the least page_path. Bodies are read only where copies exist.
    * A run that holds a rate-limited (429) response gives nothing.
    """
    meta = pages.select("page_path", "run_id", "page_token", "http_status")
    copied = (
        meta.groupBy("run_id", "page_token")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.col("run_id").alias("g_run"), F.col("page_token").alias("g_token"))
    )
    same = (F.col("run_id") == F.col("g_run")) & F.col("page_token").eqNullSafe(F.col("g_token"))
    copies = with_parsed_body(pages.select("page_path", "run_id", "page_token", "body").join(stored_side(copied), same, "left_semi"), PAGE_IDS_SCHEMA)
    best = Window.partitionBy("run_id", "page_token").orderBy(F.desc("useful"), "page_path")
    losers = (
        copies.select("page_path", "run_id", "page_token", usefulness(copies).alias("useful"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") > 1)
        .select("page_path")
    )
    limited_runs = meta.where(F.col("http_status") == RATE_LIMITED).select("run_id").distinct()
    limited = meta.join(limited_runs, "run_id", "left_semi").select("page_path")
    return losers.unionByName(limited)


def without_discarded(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """``rows`` taken from ``pages`` (with their page_path), less those of copies and rate-limited runs.

    The discarded paths are stored first, so that Spark knows their size when it
    chooses the join. If they are many, it shuffles ``rows``: give the parsed
    entries rather than raw bodies.
    """
    return rows.join(stored_side(discarded_page_paths(pages)), "page_path", "left_anti")
