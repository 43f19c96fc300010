import random

from sentencepiece import SentencePieceProcessor

from trendlake.llm.token_counts import PIECE_TOKENIZER, TokenCounts, count_tokens, frequent_words
from trendlake.llm.word_encoding import tokenizer_file


def test_counts_are_the_encoders():
    path = tokenizer_file(PIECE_TOKENIZER)
    encoder = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        counts = TokenCounts(file.read(), frequent_words(encoder))
    r = random.Random(1)
    parts = [" ", " ", "  ", "a", "the", "\n", "\t", "▁", "é", "<s>", "</s>", "<unk>", "\x00", "日本", "😀", ".", "1", "     ", " ", "　", "\r\n", "ing"]
    for _ in range(5000):
        text = "".join(r.choices(parts, k=r.randint(0, 12)))
        assert counts.count(text) == len(encoder.encode(text)), repr(text)


def test_odd_documents(documents, texts):
    path = tokenizer_file(PIECE_TOKENIZER)
    encoder = SentencePieceProcessor(model_file=path)
    rows = count_tokens(documents, path).collect()
    assert len(rows) == len(texts) + 1
    for x in rows:
        text = texts[x.doc_id] or ""
        assert (x.n_bytes, x.n_tokens) == (len(text.encode()), len(encoder.encode(text)))
        assert x.over_limit == (x.n_tokens > 4096)
    assert count_tokens(documents.limit(0), path).count() == 0
