"""Write a corpus as binary token files and read it back.

A token file holds the ids of consecutive documents as one array, without gaps,
then where each document starts and the documents' ids, both Elias-Fano coded:
a few bits a document instead of a table of 64-bit offsets, and still any
document's place can be looked up alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.llm import elias_fano
from trendlake.llm.text_batches import as_texts, in_small_batches, slices
from trendlake.llm.word_encoding import WORD_TOKENIZER, read_definition, tokenizer_file, word_encoder
from trendlake.session import work_dir

END_ID = 1
#: The end of each file: bytes a token id takes, documents without an id (they come first), and the sizes of the parts.
FOOTER = np.dtype([("width", "<i8"), ("unnamed", "<i8"), ("id_bytes", "<i8"), ("start_bytes", "<i8"), ("doc_bytes", "<i8")])
#: Bytes of ids read from a file at once.
READ_BYTES = 8 << 20


class TokenFile:
    """A token file that is open for reading."""

    def __init__(self, path: str) -> None:
        system, name = FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        end = self.file.size() - FOOTER.itemsize
        self.width, self.unnamed, ids, starts, docs = (int(x) for x in np.frombuffer(self.file.read_at(FOOTER.itemsize, end), FOOTER)[0])
        self.n_tokens = ids // self.width
        self.starts = elias_fano.Sequence(self.file.read_at(starts, ids))
        self.doc_ids = elias_fano.Sequence(self.file.read_at(docs, ids + starts))

    def ids(self, first: int, last: int) -> np.ndarray:
        """Token ids from position ``first`` to before ``last``."""
        data = self.file.read_at((last - first) * self.width, first * self.width)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")

    def document(self, i: int) -> np.ndarray:
        """The ids of the file's i-th document, found through the coded starts."""
        return self.ids(self.starts[i], self.starts[i + 1] if i + 1 < len(self.starts) else self.n_tokens)

    def close(self) -> None:
        self.file.close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text, end each document with ``end_id`` and write files in ascending order of ``doc_id`` to ``folder``.

    Returns the manifest: ``shard`` (files in order), ``path``, ``n_docs``,
    ``n_tokens``. Null texts are empty documents; documents without an id come
    first; rows that repeat an id stay separate documents. A file gets its name
    from the attempt that wrote it and counts only if the manifest names it, so
    repeated or lost tasks leave no half-written or double documents. ``folder``
    is a URI that every worker can write to.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer))
    width = 2 if max(*word_encoder(definition.value).tokenizer.get_vocab().values(), end_id) < 1 << 16 else 4
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        system, base = FileSystem.from_uri(folder)
        shard = TaskContext.get().partitionId()
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex}.bin"
        lengths, names, unnamed = [], [], 0
        file = None
        for batch in batches:
            for part in slices(batch, "text"):
                if file is None:
                    system.create_dir(base, recursive=True)
                    file = system.open_output_stream(f"{base}/{name}")
                encoded = [encoder.encode(x) + end for x in as_texts(part.column("text"))]
                lengths.append(np.array([len(x) // 4 for x in encoded]))
                names.append(part.column("doc_id").drop_null().to_numpy())
                unnamed += part.column("doc_id").null_count
                file.write(np.frombuffer(b"".join(encoded), "<u4").astype(f"<u{width}").tobytes())
        if file is None:
            return
        sizes = np.concatenate(lengths)
        starts = elias_fano.encode(np.cumsum(sizes) - sizes)
        ids = elias_fano.encode(np.concatenate(names))
        total = int(sizes.sum())
        file.write(starts + ids + np.array((width, unnamed, total * width, len(starts), len(ids)), FOOTER).tobytes())
        file.close()
        row = {"shard": [shard], "path": [f"{folder}/{name}"], "n_docs": [len(sizes)], "n_tokens": [total]}
        yield pa.RecordBatch.from_pydict(row, pa.schema([("shard", pa.int64()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = (
        in_small_batches(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    )
    manifest = f"{folder}/manifest"
    ordered.mapInArrow(write, "shard long, path string, n_docs long, n_tokens long").write.parquet(manifest)
    return spark.read.parquet(manifest)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files that ``manifest`` names: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit numbers.
    """
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("path", F.coalesce(before, F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                starts = np.append(file.starts.values(), file.n_tokens)
                names = pa.array([None] * file.unnamed + file.doc_ids.values().tolist(), pa.int64())
                parts = starts[:-1] * file.width // READ_BYTES
                edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
                for a, b in zip(edges, edges[1:]):
                    ids = file.ids(int(starts[a]), int(starts[b])).tobytes()
                    cuts = ((starts[a : b + 1] - starts[a]) * 4).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [
                            names.slice(a, b - a),
                            pa.array(starts[a:b] + row["base"]),
                            pa.array(np.diff(starts[a : b + 1])),
                            pa.array([ids[x:y] for x, y in zip(cuts, cuts[1:])], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                file.close()

    spread = files.repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def corpus_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, then list each document's place, length and checksum as read back from them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    manifest = write_token_files(docs, work_dir(spark, "token-files"), tokenizer_file(WORD_TOKENIZER))
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
