"""Group near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; near-duplicates differ in few of them.
The eight bytes of a fingerprint, each with its position, are indexed: two
fingerprints that differ in at most three bits agree in at least five of the
eight. Each list of the index holds the fingerprints that agree in four given
positions, and the positions are chosen so that every such pair meets in at
least one list. There the pair's shared bytes are tallied, pairs below the
guaranteed minimum are discarded, and the others' bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.text_batches import add_columns, as_bytes
from trendlake.operators.graph import connected_components
from trendlake.operators.joins import stored_side
from trendlake.session import work_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints compared with each other at once; longer index lists are cut into blocks of about this size.
LIST_BLOCK = 1024

#: Positions of four bytes that an index list fixes. Any three positions are
#: left out together by one of these sets, so a pair with up to three unequal
#: bytes shares a list.
POSITIONS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]

shingle_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: each bit is 1 if it is set in over half of their XXH64 hashes.

    Words are split at ASCII white space, with A-Z in lower case. A text of
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(shingle_hash, grams), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keep: Sequence[str], text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns and each text's ``fingerprint`` as a signed 64-bit number."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        values = np.array([fingerprint(x, shingle) for x in as_bytes(batch.column(text))], np.uint64)
        return [pa.array(values.view(np.int64))]

    return add_columns(docs, text, [T.StructField("fingerprint", T.LongType())], compute, keep)


def near_pairs(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs (i < j) of fingerprints that differ in at most ``bits`` bits."""
    values = values.view(np.uint64)
    differing = values[:, None] ^ values[None, :]
    shared = (differing.view(np.uint8).reshape(*differing.shape, 8) == 0).sum(axis=2, dtype=np.uint8)
    i, j = np.nonzero(np.triu(shared >= 8 - bits, 1))
    near = np.bitwise_count(differing[i, j]) <= bits
    return i[near], j[near]


def joined(values: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what the near pairs of one index list connect, at most one for each member."""
    root = list(range(len(values)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for i, j in zip(*(x.tolist() for x in near_pairs(values, bits))):
        a, b = find(i), find(j)
        if a != b:
            root[max(a, b)] = min(a, b)
            yield int(values[i]), int(values[j])


def links(distinct: DataFrame, bits: int = MAX_BITS, block: int = LIST_BLOCK) -> DataFrame:
    """(src, dst): links between distinct ``fingerprint`` values that connect all pairs within ``bits`` bits (at most 3).

    A list of the index that is longer than ``block`` is cut into blocks, and
    each pair of blocks is compared by a task of its own, so no task gathers a
    long list.
    """
    if not 0 <= bits <= 3:
        raise ValueError("the index finds pairs that differ in at most 3 bits")
    masks = [sum(0xFF << (8 * p) for p in positions) for positions in POSITIONS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = distinct.select(
        "fingerprint",
        F.explode(
            F.array(*(F.struct(F.lit(n).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for n, m in enumerate(signed)))
        ).alias("key"),
    ).select("fingerprint", "key.mask", "key.bytes")
    shared = entries.groupBy("mask", "bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    lists = (
        entries.join(shared, ["mask", "bytes"])
        .select("mask", "bytes", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .groupBy("mask", "bytes", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            values, edges = members.flatten().to_numpy(), members.offsets.to_numpy() - members.offsets[0].as_py()
            found = [link for a, b in zip(edges, edges[1:]) for link in joined(values[a:b], bits)]
            columns = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["src", "dst"])

    return lists.mapInArrow(compare, "src long, dst long").distinct()


def group_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE_WORDS,
    bits: int = MAX_BITS,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document.

    Documents are linked if their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest id that can be reached over links, a
    document's own included. Exact copies share a fingerprint and are compared
    once, however many there are. Texts without words, null ones included, have
    fingerprint 0 and are linked with each other. Documents without an id take
    part; a group of only such documents has no component id. Rows that repeat
    an id each keep a row.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "fingerprints")
    fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), ["doc_id"], "text", shingle).write.parquet(path)
    marked = spark.read.parquet(path)
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    near = links(distinct, bits).transform(stored_side)
    ends = near.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    components = connected_components(ends, near).withColumnRenamed("vertex", "fingerprint")
    named = distinct.join(components, "fingerprint")
    least = named.groupBy("component").agg(F.min("first").alias("reached"))
    reached = named.join(least, "component").select("fingerprint", "reached")
    groups = distinct.join(reached, "fingerprint", "left").select("fingerprint", F.coalesce("reached", "first").alias("component_id"))
    # Stored on its own, so that Spark can split the fingerprint of a large group of copies in the join.
    groups = groups.transform(stored_side)
    return marked.join(groups, "fingerprint").select(F.col("doc_id").alias(doc_id), "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates that it belongs to."""
    groups = group_near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
