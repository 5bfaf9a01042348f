"""Shared lines against a plain loop over all documents."""

from __future__ import annotations

import random

import pytest

from tests.llm.rows import SCHEMA, documents, odd_rows
from varda.llm import line_dedup

WHITE = " \t\n\v\f\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _plain(rows):
    """Texts after dropping, from (doc_id, text) rows."""
    key = lambda line: line.strip(WHITE).translate(LOWER)
    first = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(doc_id, first.get(key(line), doc_id))
    kept = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stay = [line for line in lines if len(key(line)) < 10 or first[key(line)] == doc_id]
        kept.append((doc_id, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(kept)


def _found(docs):
    rows = line_dedup.drop_shared_lines(docs, line_dedup.shared_lines(docs)).collect()
    return sorted((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in rows)


def _texts(seed, n=300):
    rng = random.Random(seed)
    lines = [f"{'Ünï' * (i % 3)}common line {i}" for i in range(30)] + ["short", "", "\x0b  0123456789 ", "012345678", "日本語" * 4]
    forms = (str, str.upper, lambda s: f"  {s}\t", lambda s: s + "\r", lambda s: f"\xa0{s}")
    return ["\n".join(rng.choice(forms)(rng.choice(lines)) for _ in range(rng.randint(0, 8))) for _ in range(n)]


@pytest.mark.parametrize("partitions", [1, 8, 60])
def test_kept_lines_equal_a_plain_loop(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        texts = [*_texts(partitions), *["the same line everywhere\n" * 3] * 200, None, ""]
        assert _found(documents(spark, texts)) == _plain(list(enumerate(texts)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_odd_and_no_rows(spark):
    rows = odd_rows()
    rows += [(3, "a line of its own\nsame text twice", None, None, None, None, None), (None, "same text twice", *[None] * 5)]
    odd = spark.createDataFrame(rows, SCHEMA)
    found = line_dedup.drop_shared_lines(odd, line_dedup.shared_lines(odd)).collect()
    assert found[0].asDict().keys() == {*odd.columns, "n_lines", "n_dropped"}
    with_id = sorted((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in found if r.doc_id is not None)
    assert with_id == _plain([row[:2] for row in rows if row[0] is not None])
    assert [r.text for r in found if r.doc_id is None] == ["same text twice"]
    assert line_dedup.shared_lines(odd.limit(0)).count() == 0
