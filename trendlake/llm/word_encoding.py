"""Encode whole texts with a tokenizer whose words are independent of each other, through a cache of words."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words that a worker adds to its cache before those not met since the last such time are forgotten.
CACHED_WORDS = 400_000

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: Letters up to this one stay letters when they are normalized and, but for İ, put in lower case.
LAST_LATIN = "\u024f"


class ByteLetters(dict):
    """Maps a character's number to the characters that stand for its bytes in the tokenizer's vocabulary."""

    def __missing__(self, number: int) -> str:
        self[number] = letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(number))[0][0]
        return letters


class WordEncoder(dict):
    """Maps a word to its token ids, as little-endian unsigned 32-bit numbers.

    For tokenizers that drop white space and never join what it separates. Texts
    are cut at spaces and line feeds only; a word that holds other white space is
    encoded as it is, so the ids are always those of the whole text.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = ByteLetters()
        letters = "abcdefghijklmnopqrstuvwxyzàéîõüßçñœ"
        self.simple = self.whole(letters) == self.whole(letters.title()) == self.plain(letters) and all(
            self.whole(letters + mark) == self.whole(letters) + self.whole(mark) for mark in ",."
        )

    def whole(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def plain(self, word: str) -> bytes:
        """The ids of lower-case Latin letters, which pass the tokenizer's first steps unchanged."""
        return array("I", [t.id for t in self.model.tokenize(word.translate(self.letters))]).tobytes()

    def encoded(self, word: str) -> bytes:
        """The ids of a new word; case and a closing mark are taken off first, as the rest may be known."""
        core = word[:-1] if word[-1:] in (",", ".") else word
        if self.simple and core.isalpha() and max(core) <= LAST_LATIN and "İ" not in core:
            if core is not word:
                return self[core] + self[word[-1]]
            lower = word.lower()
            return self.plain(word) if lower == word else self[lower]
        return self.whole(word)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encoded(word)
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder, whose cache lasts over tasks."""
    return WordEncoder(definition)


def read_definition(path: str) -> str:
    """A tokenizer file's text, read once where the job is started and sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()
