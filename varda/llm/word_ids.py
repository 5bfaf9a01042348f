"""Token ids of whole texts from ids of their words, each distinct word encoded once."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable
from struct import pack

import numpy as np

#: Distinct words remembered at once, and the longest ones that are.
REMEMBERED_WORDS = 400_000
REMEMBERED_CHARS = 64


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit bytes, found by ``encode`` when first asked for.

    With ``split_marks``, a word and the punctuation after it are encoded apart. That is right
    for vocabularies in which no token has punctuation after a letter. When half of the
    memory is full, the words not asked for since the last such time are forgotten.
    """

    def __init__(self, encode: Callable[[str], list[int]], split_marks: bool, limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.encode, self.split_marks, self.limit = encode, split_marks, limit
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if self.split_marks:
            core = word.rstrip(string.punctuation)
            if len(core) < len(word) and core[-1:].lower().isalpha():
                return self[core] + self[word[len(core) :]]
        found = self.older.get(word)
        if found is None:
            found = pack(f"<{len(ids := self.encode(word))}I", *ids)
        if len(word) <= REMEMBERED_CHARS:
            if 2 * len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found

    def of(self, words: Iterable[str]) -> np.ndarray:
        """Ids of the words, one after another."""
        return np.frombuffer(b"".join(map(self.__getitem__, words)), "<u4")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
