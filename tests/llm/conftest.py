"""Made-up documents for the corpus operators, odd rows included."""

import random

import pytest

from tests.conftest import odd, sf001, sf0001, spark

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

WORDS = "the river runs past old mills and quiet farms before it meets a wide grey sea where small boats wait for wind".split()


def sentence(random_source: random.Random, words: int) -> str:
    return " ".join(random_source.choice(WORDS) + random_source.choice(["", "", ",", "."]) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Texts of very different lengths, with nulls, empty and blank ones, repeats and unusual characters."""
    r = random.Random(5)
    plain = [sentence(r, n) for n in (1, 2, 3, 12, 13, 40, 200, 6000)]
    return [None, "", "  \n\t ", *plain, plain[5], plain[5] + " end", "É ö  日本 😀\r\nA<|endoftext|>b", "x" * 20_000, "\x1c\x1d a b"]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as documents, one row twice, with extra columns named like results."""
    rows = [(i, t, None if i == 3 else "en", None if i % 5 == 0 else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[7]], DOCUMENTS)
    return frame.selectExpr("*", "'kept' AS score", "1 AS fingerprint", "'x' AS n_words", "2 AS part", "3 AS ids").repartition(3).cache()
