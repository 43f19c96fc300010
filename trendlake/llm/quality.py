"""Score documents for quality with a sparse ensemble of rules over text statistics.

Small decision trees are boosted on labelled documents. Every path from a tree's
root is a rule: a conjunction of bounds on statistics, such as "over a tenth of
the characters are symbols, and fewer than half of the words differ". A logistic
model with a lasso penalty then weighs all rules at once and leaves most of them
out. The remaining ones are compiled into a column expression, as the statistics
are, so documents are scored by Spark alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.toxicity import fold

#: Labelled documents that are taken for training.
SAMPLE = 10_000
#: One in so many of them chooses the strength of the penalty instead.
VALIDATION = 5

TREES = 60
DEPTH = 3
#: Documents in a leaf, at least.
LEAF = 5
SHRINKAGE = 0.2
#: Bounds that a tree may choose from for each statistic.
BOUNDS = 48
PENALTIES = (0.03, 0.01, 0.003, 0.001, 0.0003)

#: A document is good from this score on.
ACCEPT = 0.5


def share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def text_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> tuple[DataFrame, list[str]]:
    """The ``keep`` columns, renamed ``kept_0`` and so on, with statistics of each whole text; and the statistics' names.

    Null texts count as empty, and all statistics of an empty text are 0 but ``line_variety``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    without = lambda kinds: F.length(F.regexp_replace("whole", f"[{kinds}]+", ""))
    kept = [f"kept_{i}" for i in range(len(keep))]
    counted = (
        docs.select(*(F.col(c).alias(k) for c, k in zip(keep, kept)), whole.alias("whole"))
        .select("*", F.array_remove(F.split("whole", r"\s+"), "").alias("words"), F.split("whole", r"\n+").alias("lines"))
        .select(
            *kept,
            F.length("whole").alias("characters"),
            without(r"^\p{L}").alias("letters"),
            without(r"^\p{Lu}").alias("capitals"),
            without("^0-9").alias("digits"),
            without(r"\p{L}\p{N}\s.,;:'’\"()?-").alias("symbols"),
            F.size("words").alias("words"),
            F.size(F.array_distinct("words")).alias("different_words"),
            F.size("lines").alias("lines"),
            F.size(F.array_distinct("lines")).alias("different_lines"),
        )
    )
    statistics = {
        "word_count": F.col("words").cast("double"),
        "word_length": share(F.col("letters"), F.col("words")),
        "letter_share": share(F.col("letters"), F.col("characters")),
        "capital_share": share(F.col("capitals"), F.col("letters")),
        "digit_share": share(F.col("digits"), F.col("characters")),
        "symbol_share": share(F.col("symbols"), F.col("characters")),
        "word_variety": share(F.col("different_words"), F.col("words")),
        "line_variety": share(F.col("different_lines"), F.col("lines")),
        "line_length": share(F.col("words"), F.col("lines")),
    }
    return counted.select(*kept, *(c.alias(n) for n, c in statistics.items())), list(statistics)


#: A bound on one statistic: (its number, whether values above the bound fulfil it, the bound).
Condition = tuple[int, bool, float]
Rule = tuple[Condition, ...]


@dataclass
class RuleModel:
    """Weighted rules over named statistics; their weights and ``bias`` add up to the log-odds of good quality."""

    statistics: list[str]
    rules: list[tuple[Rule, float]]
    bias: float

    def score(self) -> Column:
        """The score (0 to 1) as an expression over the columns of statistics."""
        holds = lambda rule: reduce(and_, ((F.col(self.statistics[s]) > b) if above else (F.col(self.statistics[s]) <= b) for s, above, b in rule))
        odds = sum((F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.rules), F.lit(self.bias))
        return 1 / (1 + F.exp(-odds))


def fulfilled(values: np.ndarray, rule: Rule) -> np.ndarray:
    return np.logical_and.reduce([(values[:, s] > b) == above for s, above, b in rule])


def simplified(path: Rule) -> Rule:
    """A path's conditions in order, with the tightest bound of each statistic and direction."""
    tightest = {}
    for s, above, b in path:
        known = tightest.get((s, above), b)
        tightest[s, above] = max(b, known) if above else min(b, known)
    return tuple((s, above, b) for (s, above), b in sorted(tightest.items()))


def grow(binned: np.ndarray, bounds: list[np.ndarray], rows: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, path: Rule) -> list[tuple[Rule, float]]:
    """Split ``rows`` where the loss falls most, and the parts in turn; every node's path with the step that its documents should take."""
    g, h = gradient[rows].sum(), curvature[rows].sum() + 1
    found = [(path, g / h)]
    if len(path) == DEPTH or len(rows) < 2 * LEAF:
        return found
    best = (1e-6, 0, 0)
    for s, edges in enumerate(bounds):
        part = binned[rows, s]
        below = lambda w: np.cumsum(np.bincount(part, w, len(edges) + 1))[:-1]
        n, left, weight = below(None), below(gradient[rows]), below(curvature[rows]) + 1
        gain = left**2 / weight + (g - left) ** 2 / (h - weight + 2) - g**2 / h
        gain[(n < LEAF) | (len(rows) - n < LEAF)] = 0
        if len(gain) and gain.max() > best[0]:
            best = (gain.max(), s, int(gain.argmax()))
    _, s, at = best
    if best[0] <= 1e-6:
        return found
    low = binned[rows, s] <= at
    for side, above in ((rows[low], False), (rows[~low], True)):
        found += grow(binned, bounds, side, gradient, curvature, (*path, (s, above, float(bounds[s][at]))))
    return found


def extract_rules(values: np.ndarray, good: np.ndarray, seed: int = 7) -> list[Rule]:
    """The paths of boosted trees, each grown on a random half of the documents; one of those that hold for the same documents."""
    random = np.random.default_rng(seed)
    bounds = [np.unique(np.quantile(v, np.linspace(0, 1, BOUNDS + 2)[1:-1], method="lower")) for v in values.T]
    binned = np.stack([np.searchsorted(b, v) for b, v in zip(bounds, values.T)], axis=1)
    odds, rules = np.zeros(len(values)), {}
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-odds))
        half = np.sort(random.permutation(len(values))[: max(1, len(values) // 2)])
        nodes = grow(binned, bounds, half, good - p, p * (1 - p), ())
        inner = {path[:-1] for path, _ in nodes if path}
        for path, step in nodes:
            on = fulfilled(values, path) if path else np.ones(len(values), bool)
            if path not in inner:
                odds[on] += SHRINKAGE * step
            if path and 0 < on.sum() < len(on):
                # A rule and its opposite say the same.
                rules.setdefault(min(np.packbits(on).tobytes(), np.packbits(~on).tobytes()), simplified(path))
    return list(rules.values())


def lasso(held: np.ndarray, good: np.ndarray, penalty: float, start: np.ndarray, steps: int = 400) -> np.ndarray:
    """Logistic weights of centred rules, the last one the bias, by accelerated proximal gradient steps."""
    columns = np.concatenate([held, np.ones((len(held), 1))], axis=1)
    size = 4 * len(held) / np.linalg.norm(columns, 2) ** 2
    weights, ahead, momentum = start, start, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(columns @ ahead, -30, 30))) - good
        moved = ahead - size * (columns.T @ error) / len(held)
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - size * penalty, 0)
        following = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    return weights


def fit(statistics: list[str], values: np.ndarray, good: np.ndarray) -> RuleModel:
    """Extract rules and weigh them. Without labelled documents of both classes, the score is the share of good ones, smoothed."""
    good = good.astype(float)
    bias = math.log((good.sum() + 1) / (len(good) - good.sum() + 1))
    validation = np.arange(len(good)) % VALIDATION == 0
    if len(set(good[~validation])) < 2:
        return RuleModel(statistics, [], bias)
    rules = extract_rules(values[~validation], good[~validation])
    if not rules:
        return RuleModel(statistics, [], bias)
    held = np.stack([fulfilled(values, r) for r in rules], axis=1).astype(float)
    mean = held[~validation].mean(axis=0)
    best = (math.inf, None)
    weights = np.append(np.zeros(len(rules)), bias)
    for penalty in PENALTIES:
        weights = lasso(held[~validation] - mean, good[~validation], penalty, weights)
        odds = (held[validation] - mean) @ weights[:-1] + weights[-1]
        loss = np.logaddexp(0, np.where(good[validation] > 0, -odds, odds)).mean()
        if loss < best[0]:
            best = (loss, weights)
    weights = best[1]
    used = [(r, float(w)) for r, w in zip(rules, weights) if w]
    return RuleModel(statistics, used, float(weights[-1] - mean @ weights[:-1]))


def train_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, doc_id: str = "doc_id", text: str = "text") -> RuleModel:
    """A model trained on up to ``sample`` labelled documents outside the held-out part.

    Which ones is decided by a hash of their ids. Only their statistics reach the
    driver, one row for each id; of rows that share an id, the one with the least
    statistics counts.
    """
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    usable = labels.where((fold(doc_id) != 1) & F.col("quality").isNotNull()).groupBy(F.col(doc_id).alias("doc_id")).agg(F.max("quality").alias("quality"))
    picked = usable.orderBy(*order).limit(sample)
    sampled = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(picked), "doc_id")
    measured, names = text_statistics(sampled, ["doc_id", "quality"])
    one = measured.groupBy(F.col("kept_0").alias("doc_id")).agg(F.min(F.struct("kept_1", *names)).alias("row"))
    rows = [r.row for r in one.orderBy(*order).collect()]
    values = np.array([r[1:] for r in rows], float).reshape(len(rows), len(names))
    return fit(names, values, np.array([r[0] > 0 for r in rows], bool))


def score_quality(docs: DataFrame, model: RuleModel, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on) for every whole text.

    Nothing but the text decides. Null and empty texts get the score of a text
    whose statistics are all 0. A kept column named like a new one is replaced by it.
    """
    keep = [c for c in (keep or ["doc_id"]) if c.lower() not in ("score", "predicted")]
    measured, _ = text_statistics(docs, keep, text)
    scored = measured.select(*(F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def good_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score, and whether it was held out from training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = train_on_labels(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_quality(docs, model).select("doc_id", (fold() == 1).alias("held_out"), "score", "predicted")
