"""Count a corpus's tokens without moving its words between machines.

Most words of a text are few and frequent. Their token counts stand in a small
table that every worker gets; a worker encodes any other word when it first
meets it and remembers the count. Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from trendlake.llm.text_batches import add_columns, as_texts, byte_lengths
from trendlake.llm.word_encoding import tokenizer_file

PIECE_TOKENIZER = "piece_bpe_32k.model"
MAX_TOKENS = 4096
#: Words that a worker remembers beside the table; beyond it they are forgotten and the table stays.
CACHED_WORDS = 500_000

#: The character that stands for a space in sentencepiece's pieces and, if it occurs in a text, counts as one.
SPACE = "▁"
#: A word with the spaces before it, or the spaces at a text's end.
UNIT = re.compile(" +[^ ]*")


class TokenCounts(dict):
    """Maps a word that follows a space to its number of tokens."""

    def __init__(self, model: bytes, frequent: dict[str, int]) -> None:
        super().__init__(frequent)
        self.frequent = frequent
        self.encoder = SentencePieceProcessor(model_proto=model)

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        n = len(self.encoder.encode(word))
        if len(word) < 64:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text: the sum over its words, as no piece reaches over the space before a word."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if all(words):
            return sum(map(self.__getitem__, words))
        # The encoder puts one space before a text, so each unit is counted without its first one.
        units = UNIT.findall(" " + " ".join(words))
        return sum(self[u[1:]] if len(u) > 1 else 1 for u in units)


def frequent_words(encoder: SentencePieceProcessor) -> dict[str, int]:
    """Token counts of the words that are pieces themselves, the most frequent ones of the language; at most the vocabulary's size."""
    pieces = map(encoder.id_to_piece, range(encoder.get_piece_size()))
    words = [p[1:] for p in pieces if p[0] == SPACE and len(p) > 1 and SPACE not in p[1:]]
    return dict(zip(words, map(len, encoder.encode(words))))


def check_independent(encoder: SentencePieceProcessor) -> None:
    """Refuse a model whose texts can't be counted word by word."""
    pieces = map(encoder.id_to_piece, range(encoder.get_piece_size()))
    if any(SPACE in p.lstrip(SPACE) for p in pieces) or encoder.encode("  a ") != encoder.encode(" ") + encoder.encode(f"a{SPACE}"):
        raise ValueError("the model joins words or drops spaces")


@lru_cache(maxsize=1)
def token_counts(model: bytes, frequent: tuple[tuple[str, int], ...]) -> TokenCounts:
    """The worker's counts, which last over tasks."""
    return TokenCounts(model, dict(frequent))


def count_tokens(
    docs: DataFrame, model: str, keep: Sequence[str] = ("doc_id",), text: str = "text", limit: int = MAX_TOKENS
) -> DataFrame:
    """The ``keep`` columns with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model`` is a sentencepiece BPE model file. Counts are those of the library
    for whole texts, without begin and end tokens. Null texts count as empty.
    """
    with open(model, "rb") as file:
        proto = file.read()
    encoder = SentencePieceProcessor(model_proto=proto)
    check_independent(encoder)
    shared = docs.sparkSession.sparkContext.broadcast((proto, tuple(frequent_words(encoder).items())))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counts = token_counts(*shared.value)
        tokens = [counts.count(x) for x in as_texts(batch.column(text))]
        return [pa.array(byte_lengths(batch.column(text))), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())]

    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())]
    return add_columns(docs, text, fields, compute, keep)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context length."""
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file(PIECE_TOKENIZER))
