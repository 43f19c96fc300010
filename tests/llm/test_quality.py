import math
import random
import re

import numpy as np
import pytest

from tests.llm.conftest import sentence
from trendlake.llm.quality import fit, fulfilled, score_quality, text_statistics, train_on_labels


def made_up(n, seed):
    """Plain prose, and prose spoilt by repeats, capitals or symbols."""
    r = random.Random(seed)
    rows = []
    for i in range(n):
        text = sentence(r, r.randint(20, 120))
        kind = i % 8
        if kind == 0:
            text = " ".join(text.split()[:2] * 30)
        elif kind == 1:
            text = text.upper().replace(" ", "!! ")
        elif kind == 2:
            text = re.sub(" ", lambda _: r.choice(["### ", "%% ", " | "]), text)
        rows.append((i + 10_000 * seed, text, int(kind > 2)))
    return rows


def stored(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)
    return docs.drop("quality"), docs.select("doc_id", "quality")


def test_held_out_accuracy(spark):
    model = train_on_labels(*stored(spark, made_up(1200, 1)))
    docs, labels = stored(spark, made_up(400, 2))
    found = score_quality(docs, model).join(labels, "doc_id").collect()
    assert len(found) == 400 and sum(x.predicted == x.quality for x in found) >= 0.97 * len(found)
    assert all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.5) for x in found)


def plain_statistics(text):
    text = text or ""
    words, lines = re.findall(r"[^ \t\n\x0b\f\r]+", text), re.split(r"\n+", text)
    letters, share = sum(c.isalpha() for c in text), lambda a, b: a / b if b else 0.0
    return [
        len(words), share(letters, len(words)), share(letters, len(text)), share(sum(c.isupper() for c in text), letters),
        share(sum(c in "0123456789" for c in text), len(text)),
        share(sum(not (c.isalpha() or c.isdigit() or c in " \t\n\x0b\f\r.,;:'’\"()?-") for c in text), len(text)),
        share(len(set(words)), len(words)), share(len(set(lines)), len(lines)), share(len(words), len(lines)),
    ]


def test_statistics_and_rules_equal_plain_ones(spark, documents, texts):
    model = train_on_labels(*stored(spark, made_up(1200, 1)))
    assert 0 < len(model.rules) < 200
    measured, names = text_statistics(documents, ["doc_id"])
    for row in measured.collect():
        assert list(row[1:]) == pytest.approx(plain_statistics(texts[row[0]])), row
    for row in score_quality(documents, model).collect():
        values = np.array([plain_statistics(texts[row.doc_id])])
        odds = model.bias + sum(w for rule, w in model.rules if fulfilled(values, rule)[0])
        assert row.score == pytest.approx(1 / (1 + math.exp(-odds)))


def test_odd_documents_and_few_labels(spark, documents, texts):
    docs, labels = stored(spark, made_up(100, 1))
    for few in (labels.limit(0), labels.limit(1), labels.where("quality = 1"), labels.selectExpr("doc_id", "CAST(NULL AS int) AS quality")):
        model = train_on_labels(docs, few)
        found = score_quality(documents, model, ["doc_id", "score", "source", "text"]).collect()
        assert len(found) == len(texts) + 1 and all(0 < x.score < 1 for x in found)
        assert list(found[0].asDict()) == ["doc_id", "source", "text", "score", "predicted"]
    assert train_on_labels(docs.union(docs), labels.union(labels)) == train_on_labels(docs, labels)
    assert score_quality(documents.limit(0), fit([], np.zeros((0, 0)), np.zeros(0, bool))).count() == 0
