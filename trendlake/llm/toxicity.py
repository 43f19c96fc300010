"""Score documents for toxicity with a small convolutional network over hashed word embeddings.

A word's embedding is the mean of those of its hashed features: the word and its
beginnings, so that other endings of a known stem are recognized. Filters over
one, two and three words look for telling phrases, max pooling keeps each
filter's strongest response anywhere in the text, and a logistic layer weighs
them. The network is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.text_batches import add_columns, as_bytes, split_words

#: Labelled documents of each class that are taken for training, and the longest text (in bytes) among them.
SAMPLE_PER_CLASS = 2000
SAMPLE_BYTES = 1 << 15
#: One in so many of them calibrates thresholds instead.
CALIBRATION = 5

#: Lengths in bytes of the word beginnings that are features beside the whole word.
STEMS = (4, 5, 6)
FEATURES = 1 << 16
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 5

#: The score from which a document counts as toxic. Each language's threshold is moved to this score.
REJECT = 0.7
#: Words whose vectors a worker remembers; beyond it the cache starts anew.
CACHED_WORDS = 400_000


def word_features(word: bytes) -> list[int]:
    """Hashes of a word and of its beginnings."""
    return [zlib.crc32(word), *(zlib.crc32(word[:n], n) for n in STEMS if len(word) > n - 1)]


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Each row beside those that follow it, padded with zeros at the end."""
    padded = np.concatenate([words, np.zeros((width - 1, words.shape[1]), words.dtype)])
    return np.concatenate([padded[i : i + len(words)] for i in range(width)], axis=1)


@dataclass
class Network:
    """The trained network, small enough to be sent to every worker.

    ``rows`` maps feature hashes to rows of ``embeddings``; ``speech`` maps
    frequent words to their log-probabilities in each of ``languages``.
    """

    rows: dict[int, int]
    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    speech: dict[bytes, np.ndarray] = field(default_factory=dict)
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def word_vector(self, word: bytes) -> np.ndarray:
        known = [r for r in map(self.rows.get, word_features(word)) if r is not None]
        return self.embeddings[known].mean(axis=0) if known else np.zeros(DIMENSIONS)


def pooled(net: Network, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response (0 at least) over a text's word vectors, and where it is."""
    responses = [windows(words, k) @ f for k, f in zip(WIDTHS, net.filters)]
    at = np.concatenate([r.argmax(axis=0) for r in responses])
    return np.maximum(np.concatenate([r.max(axis=0) for r in responses]), 0), at


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


def telling_features(texts: Sequence[list[bytes]], toxic: np.ndarray) -> tuple[dict[int, int], np.ndarray]:
    """The features that occur most unevenly in the two classes, and how far each deviates from an even spread (-1 to 1)."""
    seen, bad = Counter(), Counter()
    for words, y in zip(texts, toxic):
        found = {f for w in set(words) for f in word_features(w)}
        seen.update(found)
        if y:
            bad.update(found)
    features = [f for f, n in seen.items() if n > 1]
    n = np.array([seen[f] for f in features], float)
    expected = n * toxic.mean()
    deviation = (np.array([bad[f] for f in features]) - expected) / np.sqrt(expected + 1)
    best = np.argsort(-np.abs(deviation), kind="stable")[:FEATURES]
    return {features[i]: r for r, i in enumerate(best)}, np.clip(deviation[best] / 8, -1, 1)


def train(texts: Sequence[list[bytes]], toxic: np.ndarray, seed: int = 7) -> Network:
    """Fit the network by stochastic gradient steps scaled by Adagrad.

    The first dimension of an embedding starts as the feature's deviation
    between the classes and the first filter of each width starts by reading it,
    the rest starts at random.
    """
    random = np.random.default_rng(seed)
    rows, deviation = telling_features(texts, toxic)
    embeddings = random.normal(0, 0.02, (len(rows), DIMENSIONS))
    embeddings[:, 0] = deviation
    filters = [random.normal(0, 0.1, (k * DIMENSIONS, FILTERS)) for k in WIDTHS]
    weights = random.normal(0, 0.1, len(WIDTHS) * FILTERS)
    for k, f in enumerate(filters):
        f[::DIMENSIONS, 0] = 1
        weights[k * FILTERS] = 1
    net = Network(rows, embeddings, filters, weights, -1.0)
    number = {w: i for i, w in enumerate({w for words in texts for w in words})}
    # Each word's features as rows of embeddings; the added last row, for features that aren't known, stays zero.
    none = len(rows)
    table = np.concatenate([embeddings, np.zeros((1, DIMENSIONS))])
    features = np.full((len(number), 1 + len(STEMS)), none)
    for w, i in number.items():
        known = [r for r in map(rows.get, word_features(w)) if r is not None]
        features[i, : len(known)] = known
    parts = np.maximum((features != none).sum(axis=1, keepdims=True), 1)
    numbered = [np.array([number[w] for w in words], np.int64) for words in texts]
    squares = [np.full_like(x, 1e-2) for x in (table, *filters, weights)]
    balance = np.where(toxic, 0.5 / max(toxic.mean(), 1e-9), 0.5 / max(1 - toxic.mean(), 1e-9))

    def step(value: np.ndarray, square: np.ndarray, gradient: np.ndarray, where: object = ...) -> None:
        square[where] += gradient**2
        value[where] -= 0.05 * gradient / np.sqrt(square[where])

    for _ in range(EPOCHS):
        for i in random.permutation(len(texts)):
            words = numbered[i]
            if not len(words):
                continue
            vectors = table[features[words]].sum(axis=1) / parts[words]
            response, at = pooled(net, vectors)
            error = balance[i] * (sigmoid(response @ weights + net.bias) - toxic[i])
            back = (error * weights * (response > 0)).reshape(len(WIDTHS), FILTERS)
            step(weights, squares[-1], error * response + 1e-4 * weights)
            net.bias -= 0.02 * error
            for k, width in enumerate(WIDTHS):
                places = at[k * FILTERS : (k + 1) * FILTERS, None] + np.arange(width)
                inside = places < len(words)
                places = np.minimum(places, len(words) - 1)
                seen = (vectors[places] * inside[..., None]).reshape(FILTERS, -1)
                push = (back[k] * filters[k]).T.reshape(FILTERS, width, DIMENSIONS) * inside[..., None]
                step(filters[k], squares[1 + k], (back[k, :, None] * seen).T)
                touched = features[words[places]]
                step(table, squares[0], np.repeat(push[..., None, :], touched.shape[-1], axis=-2), touched)
            table[none] = 0
    net.embeddings = table[:none]
    return net


def learn_languages(net: Network, texts: Sequence[list[bytes]], languages: Sequence[str | None], words: int = 2000) -> list[str]:
    """Let the network tell languages apart by their frequent words; returns the languages."""
    names = sorted({x for x in languages if x is not None})
    counts = [Counter() for _ in names]
    for text, name in zip(texts, languages):
        if name is not None:
            counts[names.index(name)].update(text)
    frequent = {w for c in counts for w, _ in c.most_common(words)}
    totals = np.array([sum(c.values()) + len(frequent) for c in counts], float)
    net.speech = {w: np.log((np.array([c[w] for c in counts]) + 1) / totals) for w in frequent}
    net.shifts = np.zeros(max(1, len(names)))
    return names


class Scorer(dict):
    """Maps a word to its row in a table of word vectors that grows as a worker meets words."""

    def __init__(self, net: Network) -> None:
        super().__init__()
        self.net, self.size = replace(net, filters=[f.astype(np.float32) for f in net.filters]), len(net.shifts)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.table = np.zeros((1024, DIMENSIONS + self.size), np.float32)

    def __missing__(self, word: bytes) -> int:
        row = self[word] = len(self)
        if row >= len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row, :DIMENSIONS] = self.net.word_vector(word)
        if word in self.net.speech:
            self.table[row, DIMENSIONS:] = self.net.speech[word]
        return row

    def evidence(self, words: list[bytes]) -> tuple[float, int]:
        """The network's output for a whole text, before thresholds, and the language its words are most likely from."""
        if not words:
            return self.net.bias, 0
        if len(self) > CACHED_WORDS:
            self.forget()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        vectors = self.table[rows]
        response, _ = pooled(self.net, vectors[:, :DIMENSIONS])
        return float(response @ self.net.weights + self.net.bias), int(vectors[:, DIMENSIONS:].sum(axis=0).argmax())

    def score(self, words: list[bytes]) -> float:
        output, language = self.evidence(words)
        return float(sigmoid(output - self.net.shifts[language] + logit(REJECT)))


def threshold(outputs: np.ndarray, toxic: np.ndarray) -> float:
    """The output that separates the classes with the best F1; half-way between the neighbours on both sides."""
    order = np.argsort(-outputs, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    best = int(np.argmax(f1))
    ranked = outputs[order]
    return float((ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2)


def calibrate(net: Network, texts: Sequence[list[bytes]], toxic: np.ndarray, least: int = 10) -> None:
    """Set each language's threshold on documents that weren't trained on; one with few of a class takes that of all."""
    scorer = Scorer(net)
    found = [scorer.evidence(words) for words in texts]
    outputs, spoken = np.array([x[0] for x in found]), np.array([x[1] for x in found])
    if not len(texts) or not toxic.any():
        return
    net.shifts[:] = threshold(outputs, toxic)
    for n in range(len(net.shifts)):
        own = spoken == n
        if min(toxic[own].sum(), (~toxic[own]).sum()) >= least:
            net.shifts[n] = threshold(outputs[own], toxic[own])


def fit(rows: Iterable[tuple[str, str | None, int]]) -> Network:
    """Train and calibrate on (text, language, toxic) rows."""
    rows = list(rows)
    texts = [split_words(r[0].encode()) for r in rows]
    toxic = np.array([bool(r[2]) for r in rows], bool)
    held = np.arange(len(rows)) % CALIBRATION == 0
    pick = lambda mask: ([t for t, m in zip(texts, mask) if m], toxic[mask])
    if not toxic[~held].any():
        return Network({}, np.zeros((0, DIMENSIONS)), [np.zeros((k * DIMENSIONS, FILTERS)) for k in WIDTHS], np.zeros(len(WIDTHS) * FILTERS), -5.0)
    net = train(*pick(~held))
    learn_languages(net, texts, [r[1] for r in rows])
    calibrate(net, *pick(held))
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", per_class: int = SAMPLE_PER_CLASS) -> list:
    """Up to ``per_class`` labelled documents of each class as (text, lang, toxic) rows, in an order that ids alone decide.

    The ids are chosen from the labels before any text is read. Texts over
    SAMPLE_BYTES are left out, so the driver's share is bounded.
    """
    order = (F.xxhash64(F.col(doc_id)), F.col(doc_id))
    picked = [labels.where(F.col("toxic") == y).select(doc_id, "toxic").orderBy(*order).limit(per_class) for y in (0, 1)]
    texts = docs.where(F.octet_length("text") <= SAMPLE_BYTES).select(doc_id, "text", "lang")
    rows = texts.join(F.broadcast(picked[0].unionByName(picked[1])), doc_id)
    return rows.orderBy(*order, "text").select("text", "lang", "toxic").collect()


def score_toxicity(docs: DataFrame, network: Network, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7 on) for every whole text.

    The score depends on the text alone; the language that decides the threshold
    is recognized from its words. Null texts and texts without words get the
    score of no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        scorer = worker_scorer(shared.value)
        scores = [scorer.score(split_words(x)) for x in as_bytes(batch.column(text))]
        return [pa.array(scores, pa.float64()), pa.array([int(s >= REJECT) for s in scores], pa.int32())]

    return add_columns(docs, text, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())], compute, keep)


_scorers: dict[int, Scorer] = {}


def worker_scorer(network: Network) -> Scorer:
    """The worker's scorer for a broadcast network, whose word vectors last over the slices of a task."""
    if id(network) not in _scorers:
        _scorers.clear()
        _scorers[id(network)] = Scorer(network)
        _scorers[id(network)].source = network
    return _scorers[id(network)]


def fold(doc_id: str = "doc_id") -> F.Column:
    """One of three parts that a document falls into by its id; part 1 is held out from training."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 3


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Network:
    """A network trained on labelled documents outside the held-out part."""
    return fit(labelled_sample(docs, labels.where(fold() != 1)))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score, and whether it was held out from training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    network = train_on_labels(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_toxicity(docs, network).select("doc_id", (fold() == 1).alias("held_out"), "score", "predicted")
