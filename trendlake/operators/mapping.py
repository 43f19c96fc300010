"""Column mappings given as a parameter: select, rename and retype a table's columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.casts import to_flag, to_utc_instant, to_whole_number

#: (source column, source type, target column, target type)
Mapping = tuple[str, str, str, str]

#: How landed text becomes each type; other casts are Spark's own, without errors.
FROM_TEXT: dict[str, Callable[[Column], Column]] = {"long": to_whole_number, "boolean": to_flag, "timestamp": to_utc_instant, "string": lambda text: text}


def apply_mapping(table: DataFrame, mappings: Sequence[Mapping]) -> DataFrame:
    """Exactly the target columns, in the order of ``mappings``; one row for each of ``table``.

    A value that doesn't fit its source or target type gives NULL, as does a
    source column that the table lacks. One source may feed several targets.
    """
    names = {c.lower(): c for c in table.columns}

    def value(source: str, kind: str, target: str) -> Column:
        if source.lower() not in names:
            return F.lit(None).cast(target)
        column = F.col(f"`{names[source.lower()]}`").try_cast(kind)
        return FROM_TEXT[target](column) if kind == "string" and target in FROM_TEXT else column.try_cast(target)

    return table.select(*(value(source, kind, target).alias(name) for source, kind, name, target in mappings))
