"""Category documents -> validated, flattened category items -> region/category lookup.

Category documents are small JSON files per region; several versions of a
region's list can exist. A document is usable when it is a JSON object with an
``items`` array and no item flattens to two fields of one name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.casts import to_whole_number
from trendlake.operators.chart_pages import with_parsed_body
from trendlake.operators.flatten import flatten_fields, has_collision, is_object, with_fields
from trendlake.operators.joins import stored_side
from trendlake.schemas import CATEGORY_DOC_SCHEMA

DOC_META = ["doc_path", "region", "written_at"]


def _doc_items(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = with_parsed_body(docs.select(*DOC_META, "body"), CATEGORY_DOC_SCHEMA, "doc")
    items = parsed.where(F.col("is_object") & F.col("doc.items").isNotNull()).select(
        *DOC_META, F.posexplode("doc.items").alias("item_index", "item")
    )
    return parsed, items


def validate_category_docs(docs: DataFrame) -> DataFrame:
    """Status of every document: unreadable, no_items, collision or ok, and its item count."""
    parsed, items = _doc_items(docs)
    fields = with_fields(stored_side(items.select("doc_path", "item")))
    return _status(parsed, fields)


def _status(parsed: DataFrame, fields: DataFrame) -> DataFrame:
    colliding_docs = fields.where(has_collision()).select("doc_path").distinct()
    n_items = F.size(F.col("doc.items"))
    return (
        parsed.join(colliding_docs.withColumn("collides", F.lit(True)), "doc_path", "left")
        .select(
            "doc_path",
            "region",
            F.when(~F.col("is_object"), "unreadable")
            .when(F.col("doc.items").isNull(), "no_items")
            .when(F.col("collides").isNotNull(), "collision")
            .otherwise("ok")
            .alias("status"),
            F.when(F.col("is_object") & F.col("doc.items").isNotNull(), n_items).cast("int").alias("items"),
        )
    )


def valid_category_items(docs: DataFrame) -> DataFrame:
    """Items (as variants) of the documents whose status is 'ok' (collisions judged by dot-flattening)."""
    stored = stored_side(_doc_items(docs)[1])
    colliding = with_fields(stored.select("doc_path", "item")).where(has_collision()).select("doc_path").distinct()
    return stored.join(colliding, "doc_path", "left_anti")


def convert_documents(docs: DataFrame, sep: str = ".", as_variant: bool = False) -> tuple[DataFrame, DataFrame]:
    """(status of each document, flat table of the valid documents' items), from one parse of the documents.

    The table has the document's columns and one per field name; items that
    aren't objects give no row. ``sep`` only names the columns: which documents
    are valid is decided by dot-flattening, as documents are validated.
    """
    parsed, items = _doc_items(docs)
    fields = with_fields(stored_side(items.where(is_object(F.col("item")))), sep=sep)
    status = stored_side(_status(parsed, fields))
    valid = fields.join(status.where(F.col("status") == "ok").select("doc_path"), "doc_path", "left_semi")
    return status, flatten_fields(valid, [*DOC_META, "item_index"], as_variant)


def convert_category_docs(docs: DataFrame, sep: str = ".", as_variant: bool = False) -> DataFrame:
    """Flat table of the valid documents' items: document columns plus one per field name."""
    return convert_documents(docs, sep, as_variant)[1]


def category_dimension(docs: DataFrame) -> DataFrame:
    """One current row per (region, category_id): the newest document wins.

    The winning document has the latest written_at, ties broken by the greater
    doc_path; within it the first item with that id. Ids that do not spell a
    whole number are dropped. The result is bounded by regions x categories.
    """
    items = valid_category_items(docs).select(
        F.lower("region").alias("region"),
        "doc_path",
        "written_at",
        "item_index",
        to_whole_number(F.try_variant_get("item", "$.id", "string")).alias("category_id"),
        F.try_variant_get("item", "$.snippet.title", "string").alias("category_title"),
        F.try_variant_get("item", "$.snippet.assignable", "boolean").alias("assignable"),
    )
    order = Window.partitionBy("region", "category_id").orderBy(
        F.col("written_at").desc(), F.col("doc_path").desc(), F.col("item_index").asc()
    )
    return (
        items.where(F.col("category_id").isNotNull())
        .withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") == 1)
        .select("region", "category_id", "category_title", "assignable", "doc_path")
    )


def category_versions(docs: DataFrame) -> DataFrame:
    """The row that each valid document gives a (region, category_id): its first item with that id."""
    items = valid_category_items(docs).select(
        F.lower("region").alias("region"),
        "doc_path",
        "written_at",
        "item_index",
        to_whole_number(F.try_variant_get("item", "$.id", "string")).alias("category_id"),
        F.try_variant_get("item", "$.snippet.title", "string").alias("category_title"),
        F.try_variant_get("item", "$.snippet.assignable", "boolean").alias("assignable"),
    ).where(F.col("category_id").isNotNull())
    first_in_doc = Window.partitionBy("region", "category_id", "doc_path").orderBy("item_index")
    return items.withColumn("_n", F.row_number().over(first_in_doc)).where(F.col("_n") == 1).drop("_n")


def category_dimension_history(docs: DataFrame) -> DataFrame:
    """Every version of each (region, category_id) with its validity interval.

    Versions come from the valid documents in (written_at, doc_path) order; a
    version is valid from its document's written_at until the next version's
    (valid_to NULL for the current one). The first version is valid from the
    beginning (valid_from NULL), so no entry is left without a title. Within a
    document, the first item with the id counts.
    """
    versions = category_versions(docs)
    order = Window.partitionBy("region", "category_id").orderBy("written_at", "doc_path")
    return versions.select(
        "region",
        "category_id",
        "category_title",
        "assignable",
        "doc_path",
        F.when(F.row_number().over(order) > 1, F.col("written_at")).alias("valid_from"),
        F.lead("written_at").over(order).alias("valid_to"),
        F.lead("written_at").over(order).isNull().alias("is_current"),
    )


def category_title_changes(docs: DataFrame) -> DataFrame:
    """Each rename of a category between consecutive versions of its region's documents.

    One row per (region, category_id) and new version whose title differs from
    the previous version's (NULL-safe): old and new title, and when the new
    title took effect (its document's written_at).
    """
    history = category_dimension_history(docs)
    order = Window.partitionBy("region", "category_id").orderBy(F.col("valid_from").asc_nulls_first(), "doc_path")
    with_previous = history.select(
        "region",
        "category_id",
        F.lag("category_title").over(order).alias("old_title"),
        F.col("category_title").alias("new_title"),
        F.col("valid_from").alias("changed_at"),
        F.row_number().over(order).alias("_n"),
    )
    return with_previous.where((F.col("_n") > 1) & ~F.col("old_title").eqNullSafe(F.col("new_title"))).drop("_n")
