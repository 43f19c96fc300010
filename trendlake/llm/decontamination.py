"""Find passages of benchmark items inside documents, so that test questions don't end up in training data.

Benchmark items are cut into windows of consecutive words, and every window is
searched in every document at once with Wu-Manber multi-pattern search: a table
of shifts, indexed by the block of bytes at the current position, skips
positions where no window can end; at the others the block's hash names the few
windows that can stand there, and comparing the bytes confirms them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.text_batches import add_columns, as_bytes, split_words
from trendlake.session import work_dir

WINDOW_WORDS = 13
#: Benchmark text compiled into one set of search tables; more text is searched in further passes.
BLOCK_BYTES = 8 << 20

#: A stretch of text that is searched by one cursor; many cursors advance together.
STRETCH = 1024
MIX = np.uint64(0x9E3779B97F4A7C15)


def spaced(words: Sequence[bytes]) -> bytes:
    """Words with one space before, between and after them, so that matches start and end at word edges."""
    return b" " + b" ".join(words) + b" " if words else b""


def last_bytes(buffer: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes before each end, as one number. ``buffer`` starts with 8 bytes of padding."""
    words = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    return words[ends] >> np.uint64(64 - 8 * size)


class ShiftTables:
    """Search tables for patterns of similar length.

    Only the first ``m`` bytes of each pattern, ``m`` being the shortest one's
    length, take part in the shifts.
    """

    def __init__(self, patterns: list[bytes], numbers: list[int]) -> None:
        self.m = m = min(map(len, patterns))
        self.block = 8 if m >= 16 else 3
        heads = np.frombuffer(b"".join(bytes(8) + p[:m] for p in patterns), np.uint8).copy()
        starts = np.arange(len(patterns)) * (m + 8)
        longest = m - self.block + 1
        self.bits = np.uint64(64 - min(22, max(12, int(4 * longest * len(patterns)).bit_length())))
        self.shifts = np.full(1 << (64 - int(self.bits)), longest, np.int32)
        for end in range(self.block, m + 1):
            np.minimum.at(self.shifts, self.hashed(heads, starts + end), m - end)
        suffixes = self.hashed(heads, starts + m)
        order = np.argsort(suffixes, kind="stable")
        self.suffixes = suffixes[order]
        self.patterns = [patterns[i] for i in order]
        self.numbers = np.array(numbers)[order]

    def hashed(self, buffer: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ((last_bytes(buffer, ends, self.block) * MIX) >> self.bits).astype(np.int64)

    def possible_ends(self, buffer: np.ndarray, length: int) -> np.ndarray:
        """Where the first ``m`` bytes of a pattern may end: positions that the shift table doesn't skip."""
        at = np.arange(self.m, length + 1, STRETCH)
        until = np.minimum(at + STRETCH, length + 1)
        found = []
        while len(at):
            shift = self.shifts[self.hashed(buffer, at)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            on = at < until
            at, until = at[on], until[on]
        return np.sort(np.concatenate(found)) if found else at

    def search(self, buffer: np.ndarray, text: bytes) -> Iterator[tuple[int, int]]:
        """(start, pattern number) of each occurrence in ``text``, which ``buffer`` holds after its padding."""
        ends = self.possible_ends(buffer, len(text))
        suffixes = self.hashed(buffer, ends)
        first, last = (np.searchsorted(self.suffixes, suffixes, side) for side in ("left", "right"))
        for end, a, b in zip((ends - self.m).tolist(), first.tolist(), last.tolist()):
            for k in range(a, b):
                if text.startswith(self.patterns[k], end):
                    yield end, self.numbers[k]


class PassageIndex:
    """Windows of a bounded block of benchmark items, ready to be broadcast."""

    def __init__(self, items: Sequence[tuple[int, bytes]], window: int) -> None:
        owners: dict[bytes, set[int]] = defaultdict(set)
        size: dict[bytes, int] = {}
        for item, text in items:
            words = split_words(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                pattern = spaced(words[i : i + window])
                size[pattern] = min(window, len(words))
                owners[pattern] |= {item} - {None}
        patterns = list(owners)
        self.items = [sorted(owners[p]) for p in patterns]
        self.words = np.array([size[p] for p in patterns], np.int64)
        by_length: dict[int, list[int]] = defaultdict(list)
        for n, p in enumerate(patterns):
            by_length[min(len(p).bit_length(), 7)].append(n)
        self.tables = [ShiftTables([patterns[n] for n in group], group) for group in by_length.values()]

    def occurrences(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int, int]]:
        """(text number, first word, pattern number) of each window found in texts given as words."""
        lines = [spaced(words) for words in texts]
        text = b"\n".join(lines)
        buffer = np.frombuffer(bytes(8) + text, np.uint8)
        found = [hit for table in self.tables for hit in table.search(buffer, text)]
        if not found:
            return
        starts, numbers = np.array(found, np.int64).T
        begins = np.cumsum([0, *(len(x) + 1 for x in lines[:-1])])
        rows = np.searchsorted(begins, starts, "right") - 1
        spaces = np.flatnonzero(buffer[8:] == 32)
        first = np.searchsorted(spaces, starts) - np.searchsorted(spaces, begins[rows])
        yield from zip(rows.tolist(), first.tolist(), numbers.tolist())


FOUND = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.LongType())),
    T.StructField("hit_words", T.ArrayType(T.ArrayType(T.IntegerType()))),
]


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges of words, end exclusive, with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def blocks_of_items(benchmark: DataFrame, item_id: str, text: str, limit: int) -> Iterator[list[tuple[int, bytes]]]:
    """Items in blocks of about ``limit`` bytes; the driver holds one block at a time."""
    block, held = [], 0
    for row in benchmark.select(F.col(item_id), F.col(text)).dropna(subset=[text]).toLocalIterator():
        block.append((row[0], row[1].encode()))
        held += len(block[-1][1])
        if held >= limit:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per document, the words that lie in a passage of ``window`` words shared with a benchmark item.

    Returns the ``keep`` columns of ``docs`` with ``n_words``, ``n_hit`` (words
    inside a shared passage), ``item_ids`` (items having one, ascending) and
    ``hit_words`` (ranges [first, end) of word positions). An item of fewer
    words is one passage. Texts and items that are null or hold no word match
    nothing; items without an id mark words but aren't listed; repeated
    documents and items are judged alike; a kept column named as a result
    column is replaced.

    Documents are searched where they are read, without a shuffle. Each block of
    benchmark text is broadcast; if there are several, results are written
    between the passes, so that a worker holds one block at a time.
    """
    spark = docs.sparkSession
    blocks = blocks_of_items(benchmark, item_id, item_text, block_bytes)
    block, found = next(blocks, []), []
    while True:
        following = next(blocks, None)
        columns = keep if following is None else [*dict.fromkeys([*keep, text])]
        docs = _search_block(docs, PassageIndex(block, window), columns, text, found)
        if following is None:
            return docs
        path = work_dir(spark, "passages")
        docs.write.parquet(path)
        docs, block, found = spark.read.parquet(path), following, ["hit_words", "item_ids"]


def _search_block(
    docs: DataFrame, index: PassageIndex, keep: Sequence[str], text: str, found: Sequence[str]
) -> DataFrame:
    """One pass over the documents, which adds to what earlier passes ``found``."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        tables = shared.value
        texts = [split_words(x) for x in as_bytes(batch.column(text))]
        ranges = [[tuple(r) for r in x] for x in batch.column("hit_words").to_pylist()] if found else [[] for _ in texts]
        items = [set(x) for x in batch.column("item_ids").to_pylist()] if found else [set() for _ in texts]
        for row, first, number in tables.occurrences(texts):
            ranges[row].append((first, first + int(tables.words[number])))
            items[row].update(tables.items[number])
        ranges = [merged(x) for x in ranges]
        return [
            pa.array([len(x) for x in texts], pa.int64()),
            pa.array([sum(b - a for a, b in x) for x in ranges], pa.int64()),
            pa.array([sorted(x) for x in items], pa.list_(pa.int64())),
            pa.array([[list(r) for r in x] for x in ranges], pa.list_(pa.list_(pa.int32()))),
        ]

    return add_columns(docs, text, FOUND, compute, keep, reads=found)


def is_contaminated(share: int = 20) -> F.Column:
    """Whether at least one word in ``share`` lies in a shared passage."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's overlap with the benchmark and whether it counts as contaminated."""
    found = find_passages(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    )
    names = F.sort_array(F.transform("item_ids", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
