"""Small document tables for the tests, and the odd rows that every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, kept string"
LABELS = "doc_id long, quality int, toxic int"
WORDS = "river stone light garden winter letter bridge morning silver forest paper window song travel".split()


def prose(rng: random.Random, n: int, words=WORDS) -> str:
    return " ".join(rng.choice(words) + ("." if rng.random() < 0.1 else "") for _ in range(n))


def odd_rows() -> list[tuple]:
    """Null and empty texts, white space, one word, a very long text, repeated rows and nulls elsewhere."""
    long_text = prose(random.Random(1), 120_000)
    texts = [None, "", " \n\t ", "word", long_text, "same text twice", "same text twice", "é ½ 日本 😀", "a\x00b"]
    rows = [(i, text, None, None, None, None, None) for i, text in enumerate(texts)]
    return [*rows, rows[5]]


def documents(spark, texts, lang=None):
    """A table of ``texts`` with ids from 0, and with columns whose names operators also use."""
    langs = lang or [None] * len(texts)
    rows = [(i, text, own, "s", len(text or ""), "own", "own") for i, (text, own) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, SCHEMA)
