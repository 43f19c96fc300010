"""Run Python code over the texts of a DataFrame, one bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text bytes that a task works on at once; a longer text is worked on alone.
SLICE_BYTES = 4 << 20

#: Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 length of each text; null counts as empty."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes; null becomes empty."""
    return pc.fill_null(texts, "").cast(pa.binary()).to_pylist()


def as_texts(texts: pa.Array) -> list[str]:
    """Each text as a string; null becomes empty."""
    return pc.fill_null(texts, "").to_pylist()


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each part holds about ``limit`` bytes of text."""
    if not batch.num_rows:
        return
    part = np.cumsum(byte_lengths(batch.column(text))) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for first, last in zip(edges, edges[1:]):
        yield batch.slice(first, last - first)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, to be handed to Python a few MB at a time: texts differ so much in length that a number of rows bounds nothing.

    Lowers the session's limit of bytes for a batch, if it is higher.
    """
    spark, name = docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name)) > 2 * SLICE_BYTES:
        spark.conf.set(name, f"{2 * SLICE_BYTES}b")
    return docs


def add_columns(
    docs: DataFrame,
    text: str,
    fields: Sequence[T.StructField],
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    keep: Sequence[str],
    reads: Sequence[str] = (),
) -> DataFrame:
    """The ``keep`` columns of ``docs`` and, per row, the columns that ``compute`` returns for a slice.

    ``compute`` sees the kept columns, the text and the columns that ``reads`` names. Runs inside the scan's tasks, with no shuffle. A kept column whose name is
    also a new column's is replaced by the new one.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in keep if c.lower() not in new]
    needed = in_small_batches(docs).select(*dict.fromkeys([*kept, text, *reads]))
    schema = T.StructType([*(needed.schema[c] for c in kept), *fields])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *compute(part)], names=names)

    return needed.mapInArrow(run, schema)
