"""Token hashes do not depend on how a text is cut into slices."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.rows import prose
from varda.llm import texts


def test_hashes_of_long_texts_equal_those_of_short_ones(monkeypatch):
    text = np.frombuffer(prose(random.Random(3), 3000).encode() + b"x" * 5000, np.uint8)
    reader = texts.TokenReader(texts.words_by_space(), texts.byte_codes(lower=True))
    start, end, _ = reader.bounds(text, np.array([0, len(text)]))
    whole = reader.hashes(text, start, end)
    for size in (7, 64, 4096, len(text) - 1):
        monkeypatch.setattr(texts, "SLICE_BYTES", size)
        cut = texts.TokenReader(texts.words_by_space(), texts.byte_codes(lower=True))
        assert np.array_equal(cut.hashes(text, start, end), whole)
