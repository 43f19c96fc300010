"""Landing text -> typed cleansed entries (the cleanser), and its generic steps.

* :func:`select_regions` keeps the cleansed regions; on a region-partitioned
  source it becomes a partition filter, so other regions are never read.
* :func:`type_landing` applies the 17-column mapping with strict, non-throwing
  casts (text copied unchanged, counts to BIGINT, flags to BOOLEAN).
* :func:`drop_null_fields` drops columns and struct fields that hold no value
  at all, learnt in one aggregate pass over every leaf.
* :func:`resolve_choice` turns a column whose values have several JSON types
  into a struct with one field per observed type.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions.casts import to_flag, to_whole_number
from trendlake.schemas import DEFAULT_CLEANSED_REGIONS, FLAG_COLUMNS, LANDING_COLUMNS, LONG_COLUMNS


def select_regions(landing: DataFrame, regions: Iterable[str] = DEFAULT_CLEANSED_REGIONS) -> DataFrame:
    """Keep the listed (lower-case) regions."""
    return landing.where(F.col("region").isin(list(regions)))


def typed_landing_columns() -> list[Column]:
    """The 16 landing columns typed as the cleansed table declares them."""
    out = []
    for name in LANDING_COLUMNS:
        if name in LONG_COLUMNS:
            out.append(to_whole_number(F.col(name)).alias(name))
        elif name in FLAG_COLUMNS:
            out.append(to_flag(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return out


def type_landing(landing: DataFrame) -> DataFrame:
    """The 17 cleansed columns: typed landing columns, then region."""
    return landing.select(*typed_landing_columns(), F.col("region"))


def cleanse(landing: DataFrame, regions: Iterable[str] = DEFAULT_CLEANSED_REGIONS) -> DataFrame:
    """Select the cleansed regions and type them (repeats kept)."""
    return type_landing(select_regions(landing, regions))


# ---------------------------------------------------------------- null fields


def _leaves(dtype: T.DataType, path: list[str]) -> list[list[str]]:
    if isinstance(dtype, T.StructType) and dtype.fields:
        out: list[list[str]] = []
        for f in dtype.fields:
            out.extend(_leaves(f.dataType, path + [f.name]))
        return out
    return [path]


def _leaf_column(path: list[str]) -> Column:
    c = F.col(f"`{path[0]}`")
    for part in path[1:]:
        c = c[part]
    return c


def null_leaves(df: DataFrame, keep: Iterable[str] = ()) -> list[list[str]]:
    """Paths of columns and struct leaves that are NULL in every row.

    One aggregate job counts the non-null values of every leaf at once (the
    counts are partial-aggregated per task, so only one row per task moves).
    Nothing is reported for an empty input.
    """
    keep = set(keep)
    leaves = [p for f in df.schema.fields if f.name not in keep for p in _leaves(f.dataType, [f.name])]
    if not leaves:
        return []
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(_leaf_column(p)).alias(f"__c{i}") for i, p in enumerate(leaves)],
    ).first()
    if counts is None or counts["__rows"] == 0:
        return []
    return [p for i, p in enumerate(leaves) if counts[f"__c{i}"] == 0]


def drop_null_fields(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Drop every column and struct field without a single non-null value.

    Rows are never dropped; ``keep`` (e.g. partition columns) is never dropped;
    a struct whose fields are all dropped goes as a whole.
    """
    paths = null_leaves(df, keep)
    top = {p[0] for p in paths if len(p) == 1}
    nested: dict[str, list[list[str]]] = {}
    for p in paths:
        if len(p) > 1:
            nested.setdefault(p[0], []).append(p[1:])
    out = df.drop(*top)
    for name, subs in nested.items():
        field_type = df.schema[name].dataType
        remaining = [p for p in _leaves(field_type, [name]) if p[1:] not in subs]
        if not remaining:
            out = out.drop(name)
            continue
        col = F.col(f"`{name}`")
        for sub in subs:
            col = col.dropFields(".".join(sub))
        out = out.withColumn(name, col)
    return out


# ---------------------------------------------------------------- choice


def _variant_type_name(v: Column) -> Column:
    """Coarse JSON type of a variant value: long, double, string, boolean or NULL."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | (s == "VOID"), F.lit(None).cast("string"))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("long"))
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "STRING", F.lit("string"))
        .otherwise(F.lit("other"))
    )


_CHOICE_TYPES = {"long": "bigint", "double": "double", "string": "string", "boolean": "boolean", "other": "string"}


def choice_struct(v: Column, types: Iterable[str]) -> Column:
    """A struct with one field per listed JSON type; the field of the value's type is set."""
    kind = _variant_type_name(v)
    fields = []
    for t in types:
        target = _CHOICE_TYPES[t]
        value = F.to_json(v) if t == "other" else F.try_variant_get(v, "$", target)
        fields.append(F.when(kind == t, value).cast(target).alias(t))
    return F.when(kind.isNotNull(), F.struct(*fields))


def observed_types(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """The JSON types each variant column holds, learnt in one aggregate pass."""
    row = df.agg(*[F.collect_set(_variant_type_name(F.col(c))).alias(c) for c in columns]).first()
    order = ["long", "double", "string", "boolean", "other"]
    return {c: [t for t in order if t in (row[c] or [])] for c in columns}


def resolve_choice(df: DataFrame, columns: list[str] | None = None, always_struct: bool = False) -> DataFrame:
    """Resolve variant columns: one observed type gives a plain column, several a struct.

    With ``always_struct`` the struct form is kept even for a single type.
    """
    columns = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.VariantType)]
    if not columns:
        return df
    seen = observed_types(df, columns)
    out = df
    for c in columns:
        types = seen[c]
        if len(types) == 1 and not always_struct:
            out = out.withColumn(c, F.try_variant_get(F.col(c), "$", _CHOICE_TYPES[types[0]]))
        else:
            out = out.withColumn(c, choice_struct(F.col(c), types or ["string"]))
    return out
