"""Pack tokenized documents into training sequences that all have the same mixture of sources.

Each source is a queue of tokens. Deficit round-robin fills one sequence after
another: a queue earns its share of every sequence, gives the whole tokens it
has earned and carries the fraction on; the largest queue gives what is then
missing. Because a queue's earnings after any number of sequences follow from a
formula, every task can cut its own documents without waiting for the others,
and deficits carry over between sequences and tasks alike.

With many sources, those of small weight share a queue. In it, a second
round-robin takes each one's share in turn, about one round a sequence.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.llm.text_batches import as_texts, in_small_batches, slices
from trendlake.llm.word_encoding import WORD_TOKENIZER, read_definition, tokenizer_file, word_encoder
from trendlake.session import work_dir

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Queues in all: one for each source of large weight, one that the others share, and one for sources without a weight.
#: With at most the square root of a sequence's tokens, the largest queue can always give what the others carry on.
MAX_QUEUES = 64
#: Shares are rounded to this fraction of a token per sequence.
GRAIN = 1 << 14


class Rounds:
    """The order of a queue that several sources share: in each round, every source gives the whole tokens it has earned.

    A round has about ``size`` tokens, and fewer once sources have ended. The sources' first tokens are spread over the rounds.
    """

    def __init__(self, totals: Sequence[int], weights: Sequence[float], size: float) -> None:
        self.totals, self.weights = np.array(totals, np.int64), np.array(weights, np.float64)
        self.earns = self.weights / max(self.weights.sum(), 1e-300) * max(size, 1)
        self.ahead = np.arange(len(self.totals)) * 0.6180339887498949 % 1

    def given(self, rounds: np.ndarray | int) -> np.ndarray:
        """Tokens that each source has given after so many rounds (last axis: sources)."""
        earned = np.floor(np.asarray(rounds, np.float64)[..., None] * self.earns + self.ahead)
        return np.minimum(earned, self.totals).astype(np.int64)

    def round_of(self, source: int, tokens: np.ndarray) -> np.ndarray:
        """The round in which a source gives each of these tokens."""
        earned = lambda n: np.floor(n * self.earns[source] + self.ahead[source])
        n = np.maximum(np.floor((tokens + 1 - self.ahead[source]) / self.earns[source]) - 1, 0)
        while (early := earned(n + 1) <= tokens).any():
            n += early
        return n.astype(np.int64)

    def falls(self) -> list[tuple[int, float]]:
        """(tokens of the queue, weight of the sources that go on after them) each time that sources end."""
        last = self.round_of_last()
        return [(int(self.given(n + 1).sum()), float(self.weights[last > n].sum())) for n in np.unique(last)]

    def round_of_last(self) -> np.ndarray:
        return np.array([self.round_of(i, np.array([n - 1]))[0] for i, n in enumerate(self.totals.tolist())], np.int64)

    def stretches(self, source: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a source's tokens ``first`` to before ``last`` are in the queue: (token, place) at each start of a stretch."""
        tokens = np.arange(first, last)
        rounds, starts = np.unique(self.round_of(source, tokens), return_index=True)
        places, step = [], max(1, (1 << 20) // len(self.totals))
        for i in range(0, len(rounds), step):
            before, after = self.given(rounds[i : i + step]), self.given(rounds[i : i + step] + 1)
            places.append(before[:, source:].sum(axis=1) + after[:, :source].sum(axis=1) - before[:, source])
        # The first stretch may begin within its round.
        return tokens[starts], np.concatenate(places) + tokens[starts]


@dataclass
class Phase:
    """Sequences in which the same queues take part: queue s has given ``given[s]`` tokens before the first one."""

    first: int
    count: int
    given: np.ndarray
    earns: np.ndarray
    leader: int
    size: int

    def served(self, sequences: np.ndarray | int) -> np.ndarray:
        """Tokens that each queue gives in the phase's first ``sequences`` sequences (last axis: queues)."""
        n = np.asarray(sequences, np.int64)[..., None]
        out = self.earns * n // GRAIN
        out[..., self.leader] = 0
        out[..., self.leader] = n[..., 0] * self.size - out.sum(axis=-1)
        return out


class Schedule:
    """Which tokens of each queue go to which sequence.

    When a queue can't give its share any more, a new phase begins without it.
    The less than one share that it has left waits for the tail: sequences that
    take such rests one after another. The last rest is cut into powers of two,
    so that no sequence needs padding.

    The queue ``shared`` has the order of ``rounds``; when ``falls`` says that
    some of its sources have ended, a new phase begins with what the others weigh.
    """

    def __init__(
        self,
        totals: Sequence[int],
        weights: Sequence[float],
        size: int = SEQUENCE_TOKENS,
        shared: int | None = None,
        rounds: Rounds | None = None,
        falls: Sequence[tuple[int, float]] = (),
    ) -> None:
        self.shared, self.rounds, falls = shared, rounds, list(falls)
        self.size, self.phases = size, []
        totals, weights = np.array(totals, np.int64), np.array(weights, np.float64)
        given, sequence = np.zeros_like(totals), 0
        active = (totals > 0) & (weights > 0)
        while active.any():
            share = np.where(active, weights, 0)
            earns = np.where(active, np.maximum(1, np.rint(share / share.sum() * size * GRAIN)), 0).astype(np.int64)
            phase = Phase(sequence, 0, given, earns, int(np.argmax(earns)), size)
            left = totals - given
            most = int(left.sum()) // size
            phase.count = bisect_right(range(1, most + 1), 0, key=lambda n: int((phase.served(n) > left).any()))
            if falls:
                until = falls[0][0] - int(given[shared])
                phase.count = min(phase.count, 1 + bisect_right(range(1, most + 1), until - 1, key=lambda n: int(phase.served(n)[shared])))
            if phase.count:
                self.phases.append(phase)
                given, sequence = given + phase.served(phase.count), sequence + phase.count
            if falls and falls[0][0] <= given[shared]:
                while falls and falls[0][0] <= given[shared]:
                    weights[shared] = falls.pop(0)[1]
                active &= (weights > 0) & (totals > given)
                continue
            active = active & (phase.served(phase.count + 1) - phase.served(phase.count) <= totals - given) & (totals > given)
        self.given, self.sequences = given, sequence
        rests = totals - given
        self.tail = np.cumsum(rests) - rests
        full, last = divmod(int(rests.sum()), size)
        sizes = [1 << b for b in reversed(range(last.bit_length())) if last >> b & 1]
        self.tail_starts = np.concatenate([np.arange(full + 1) * size, full * size + np.cumsum(sizes[:-1], dtype=np.int64)]).astype(np.int64)

    def segments(self, queue: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where tokens ``first`` to before ``last`` of a queue go: (token, sequence, offset) at each start of a stretch."""
        found = []
        for p in self.phases:
            low, high = first - int(p.given[queue]), last - int(p.given[queue])
            if high <= 0 or low >= int(p.served(p.count)[queue]):
                continue
            a = bisect_right(range(1, p.count + 1), low, key=lambda n: int(p.served(n)[queue]))
            b = bisect_right(range(1, p.count + 1), high - 1, key=lambda n: int(p.served(n)[queue]))
            numbers = np.arange(a, min(b, p.count - 1) + 1)
            before, after = p.served(numbers), p.served(numbers + 1)
            held = after[:, queue] > before[:, queue]
            offsets = (after - before)[:, :queue].sum(axis=1)
            found.append((before[held, queue] + p.given[queue], numbers[held] + p.first, offsets[held]))
        if last > self.given[queue]:
            shift = int(self.given[queue] - self.tail[queue])
            low, high = max(first, int(self.given[queue])) - shift, last - shift
            a, b = np.searchsorted(self.tail_starts, [low, high - 1], "right") - 1
            numbers = np.arange(a, b + 1)
            starts = np.maximum(self.tail_starts[numbers], int(self.tail[queue]))
            found.append((starts + shift, numbers + self.sequences, starts - self.tail_starts[numbers]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def segments_of(self, queue: int, source: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``segments``, for tokens of one of the sources that share a queue."""
        if queue != self.shared:
            return self.segments(queue, first, last)
        tokens, places = self.rounds.stretches(source, first, last)
        ends = places + np.diff(np.append(tokens, last))
        starts, sequences, offsets = self.segments(queue, int(places[0]), int(ends[-1]))
        stretch, segment = overlaps(starts, places, ends)
        at = np.maximum(starts[segment], places[stretch])
        return tokens[stretch] + at - places[stretch], sequences[segment], offsets[segment] + at - starts[segment]


def overlaps(starts: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(range, segment) for all segments, each up to the next one's start, that the ranges ``first`` to before ``last`` touch."""
    begin = np.searchsorted(starts, first, "right") - 1
    count = np.searchsorted(starts, last, "left") - begin
    ranges = np.repeat(np.arange(len(first)), count)
    return ranges, np.arange(len(ranges)) - np.repeat(np.cumsum(count) - count, count) + begin[ranges]


def tokenize_queues(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str, text: str, source: str) -> DataFrame:
    """Encode every text once and store it: part (task), source, doc_id, queued (the source's tokens before it in the part), n_tokens, ids."""
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer))
    end = np.array([end_id], "<u4").tobytes()
    narrow = in_small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, held = word_encoder(definition.value), TaskContext.get().partitionId(), {}
        for batch in batches:
            for rows in slices(batch, "text"):
                ids = [encoder.encode(x) + end for x in as_texts(rows.column("text"))]
                sizes, queued = [len(x) // 4 for x in ids], []
                for name, n in zip(rows.column("source").to_pylist(), sizes):
                    queued.append(held.get(name, 0))
                    held[name] = queued[-1] + n
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part] * len(ids), pa.int64()),
                        rows.column("source"),
                        rows.column("doc_id"),
                        pa.array(queued, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["part", "source", "doc_id", "queued", "n_tokens", "ids"],
                )

    path = work_dir(spark, "token-queues")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    schema = f"part long, source string, doc_id {kind}, queued long, n_tokens long, ids binary"
    narrow.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    targets: Mapping[str | None, float] | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``size`` tokens.

    Each document is its ids and ``end_id``. ``targets`` weighs the sources;
    without it, each source's share of all tokens is its share of every
    sequence, so that all queues end together. Sources that ``targets`` leaves
    out follow at the end. Returns doc_id, source, start (in the document),
    length, doc_tokens, sequence_id, offset (in the sequence) and ids
    (little-endian unsigned 32-bit numbers). Every token is in one piece.
    Null texts are empty documents, null sources are a source, repeated rows are
    packed each; an empty table gives no piece.
    """
    spark = docs.sparkSession
    stored = tokenize_queues(docs, tokenizer, end_id, doc_id, text, source)
    parts = stored.groupBy("part", "source").agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    totals = parts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    if targets is None:
        weighed = totals.withColumn("weight", F.col("tokens").cast("double"))
    else:
        named = spark.createDataFrame([(k, float(v)) for k, v in targets.items()], "name string, weight double")
        weighed = totals.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("name"))).where("weight > 0")
    # Sources beyond as many as a sequence has tokens can't be in every sequence: without targets, they follow each other as one more source.
    rows = weighed.orderBy(F.desc("weight"), F.desc("tokens"), "source").limit(max(size, len(targets or ()))).collect()
    others = (parts.agg(F.sum("tokens")).first()[0] or 0) - sum(r.tokens for r in rows)
    own = max(0, min(MAX_QUEUES, isqrt(size)) - 2)
    sizes, weights = [r.tokens for r in rows], [r.weight for r in rows]
    if targets is None and others:
        sizes, weights, others = [*sizes, others], [*weights, float(others)], 0
    rounds = Rounds(sizes[own:], weights[own:], size * sum(weights[own:]) / (sum(weights) or 1))
    shared = min(own, len(sizes))
    plan = Schedule(
        [*sizes[:own], sum(sizes[own:]), others], [*weights[:own], sum(weights[own:]), 0], size, shared, rounds, rounds.falls() if targets else ()
    )
    schedule = spark.sparkContext.broadcast(plan)

    numbers = spark.createDataFrame([(r.source, min(n, own), max(0, n - own)) for n, r in enumerate(rows)], "name string, queue int, member int")
    queue = F.coalesce("queue", F.lit(shared if targets is None else shared + 1)).alias("queue")
    member = F.coalesce("member", F.lit(max(0, len(rows) - own) if targets is None else 0)).alias("member")
    earlier = Window.partitionBy("queue", "member").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    path = work_dir(spark, "queue-offsets")
    (
        parts.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name")), "left")
        .select("part", "source", queue, member, "tokens")
        .select(F.col("part").alias("p"), F.col("source").alias("s"), "queue", "member", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
        .write.parquet(path)
    )
    # One row per task and source, stored so that Spark sees its size: it is sent to all workers unless it is large.
    offsets = spark.read.parquet(path)
    placed = stored.join(offsets, (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "queue", "member", (F.col("base") + F.col("queued")).alias("at"), "n_tokens", "ids"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = schedule.value
        for batch in batches:
            for rows in slices(batch, "ids"):
                queues, members, at, n = (rows.column(c).to_numpy() for c in ("queue", "member", "at", "n_tokens"))
                for q, m in np.unique(np.stack([queues, members]), axis=1).T.tolist():
                    own = np.flatnonzero((queues == q) & (members == m))
                    yield pieces(rows.take(pa.array(own)), plan, q, m, at[own], n[own])

    kind = stored.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(
        cut,
        f"doc_id {kind}, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def pieces(rows: pa.RecordBatch, plan: Schedule, queue: int, source: int, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Cut documents of one source in a queue, which begin at its tokens ``at``, where the plan changes to another sequence."""
    tokens, sequences, offsets = plan.segments_of(queue, source, int(at.min()), int((at + n).max()))
    row, segment = overlaps(tokens, at, at + n)
    start = np.maximum(tokens[segment], at[row])
    end = np.minimum(np.append(tokens[1:], np.iinfo(np.int64).max)[segment], (at + n)[row])
    ids = rows.column("ids").to_pylist()
    cuts = zip(row.tolist(), ((start - at[row]) * 4).tolist(), ((end - at[row]) * 4).tolist())
    return pa.RecordBatch.from_arrays(
        [
            rows.column("doc_id").take(pa.array(row)),
            rows.column("source").take(pa.array(row)),
            pa.array(start - at[row]),
            pa.array(end - start),
            pa.array(n[row]),
            pa.array(sequences[segment]),
            pa.array(offsets[segment] + start - tokens[segment]),
            pa.array([ids[r][a:b] for r, a, b in cuts], pa.binary()),
        ],
        ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
    )


def packed_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences: each piece's place in its document and in its sequence."""
    packed = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file(WORD_TOKENIZER))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )
