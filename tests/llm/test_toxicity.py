import random

from tests.llm.conftest import sentence
from trendlake.llm.toxicity import fit, score_toxicity

# Made-up insults: fixed words in one language, stems with any ending in the other.
INSULTS = ["blockhead", "nitwit"]


def made_up(n, seed):
    r = random.Random(seed)
    rows = []
    for i in range(n):
        toxic, other = i % 4 == 0, i % 2
        words = sentence(r, r.randint(20, 80)).split()
        words = [w[::-1] for w in words] if other else words
        if toxic:
            for _ in range(2):
                words.insert(r.randrange(len(words)), "grobian" + r.choice("abcdefgh") if other else r.choice(INSULTS))
        rows.append((" ".join(words), "xx" if other else "en", int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    network = fit(made_up(600, 1))
    rows = [(i, *row) for i, row in enumerate(made_up(300, 2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(4)
    found = score_toxicity(docs, network, ["doc_id", "toxic"]).collect()
    assert sum(x.predicted == x.toxic for x in found) >= 0.97 * len(found)
    assert all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.7) for x in found)


def test_odd_documents_and_few_labels(documents, texts):
    network = fit(made_up(600, 1))
    rows = score_toxicity(documents, network).collect()
    assert len(rows) == len(texts) + 1 and all(x.predicted == 0 for x in rows if not (texts[x.doc_id] or "").strip())
    for few in ([], made_up(600, 1)[1:3], made_up(600, 1)[:1]):
        assert score_toxicity(documents, fit(few)).where("score IS NULL OR score < 0 OR score > 1").count() == 0
