import random
import re

import pytest

from trendlake.llm.decontamination import find_passages, is_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    """Hit words and items of a text, by trying every window at every position."""
    own, hit, found = words(text), set(), set()
    for item, other in items:
        w = words(other)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i : i + window]
            for at in range(len(own) - len(part) + 1):
                if own[at : at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(item)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_equals_trying_every_window(spark, block_bytes):
    r = random.Random(1)
    letters = ["a", "b", "ab", "é", "Aa", "c9"]
    text = lambda n: "".join(r.choice(letters) + r.choice([" ", ", ", "\n", " "]) for _ in range(n))
    items = [(n, text(r.choice([0, 1, 2, 4, 5, 9, 30]))) for n in range(25)] + [(3, "a b"), (40, None)]
    docs = [(n, text(r.randint(0, 60)) + (r.choice(items)[1] or "")) for n in range(60)] + [(60, None), (61, "")]
    found = find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), window=5, block_bytes=block_bytes
    )
    got = {x.doc_id: (x.n_words, x.n_hit, x.item_ids) for x in found.collect()}
    assert got == {n: expected(t, items, 5) for n, t in docs}


def test_odd_documents(spark, documents, texts):
    long = texts[10]
    items = spark.createDataFrame([(1, " ".join(long.split()[100:130])), (None, long[:300])], "item_id long, text string")
    found = find_passages(documents, items, keep=["doc_id", "n_words", "lang"])
    assert found.columns == ["doc_id", "lang", "n_words", "n_hit", "item_ids", "hit_words"]
    rows = found.collect()
    assert len(rows) == len(texts) + 1
    hit = {x.doc_id: x for x in rows if x.n_hit}
    assert set(hit) == {10} and hit[10].item_ids == [1] and hit[10].hit_words[0][0] == 0
    assert found.where(is_contaminated()).count() == 0


def test_empty_tables(spark, documents):
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(documents, no_items).where("n_hit > 0").count() == 0
    assert find_passages(documents.limit(0), no_items).count() == 0
