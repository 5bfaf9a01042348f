"""The filter audit against running all five filters in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from tests.llm.rows import LABELS, SCHEMA, odd_rows, prose
from varda.llm import filter_audit


def _plain(rows, labels):
    """Run the filters one after another, in every order; rows are (doc_id, text, part)."""
    least = {}
    for doc_id, text, _ in rows:
        least[text or ""] = min(doc_id, least.get(text or "", doc_id))

    def fails(letter, doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": least[text] < doc_id,
        }[letter]

    failed = [(doc_id, part, {x for x in "ABCDE" if fails(x, doc_id, text or "")}) for doc_id, text, part in rows]
    good, toxic = ({row[0] for row in labels if row[i] == 1} for i in (1, 2))
    found, shapley = {}, Counter()
    for part in {row[2] for row in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [row for row in failed if row[1] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [row for row in left if letter in row[2]]
                redundant = sum(letter in row[2] for row in gone)
                left = [row for row in left if letter not in row[2]]
                gone += removed
                unique = sum(row[1] == part and row[2] == {letter} for row in failed)
                lost = (sum(row[0] in marked for row in removed) for marked in (good, toxic))
                found[part, order, step] = [len(left), len(removed), redundant, unique, *lost]
                shapley[part, letter] += len(removed)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def _found(spark, rows, labels, partitions=3):
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(partitions)
    audit = filter_audit.audit_filters(filter_audit.document_failures(docs), spark.createDataFrame(labels, LABELS))
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return {(r.part, r.filter_order, r.step): tuple(r[name] for name in names) for r in audit.collect()}


def _rows(seed):
    rng = random.Random(seed)
    start = prose(rng, 300)
    vocabulary = [f"w{i}" for i in range(900)]
    texts = []
    for _ in range(250):
        text = prose(rng, rng.choice([5, 150, 250, 400]), rng.choice([vocabulary, vocabulary[:60]]))
        text = rng.choice([str, str.title, lambda s: s + " #", lambda s: start + s[:3]])(text)
        texts += [text] * rng.choice([1, 1, 1, 2, 5])
    texts += ["the same text for many documents"] * 150 + [None, "", ""]
    rng.shuffle(texts)
    return [(i, text, rng.choice(["en", "de", ""])) for i, text in enumerate(texts)]


def test_every_order_equals_running_the_filters(spark, monkeypatch):
    rows = _rows(1)
    rng = random.Random(2)
    labels = [(row[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for row in rows[::3]] + [(0, 1, 1), (-5, 1, 1), (0, 0, 0)]
    expected = _plain(rows, labels)
    assert _found(spark, rows, labels) == expected
    for size in ("TRIE_BYTES", "RANGE_BYTES", "BLOCK_BYTES"):  # many ranges, and several tries in each
        monkeypatch.setattr(filter_audit, size, 5000)
    assert _found(spark, rows, labels) == expected


def test_ranges_part_texts_with_a_long_common_beginning(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", 20_000)
    texts = ["x" * 3000 + f"{i:03d}" for i in range(100)]
    docs = spark.createDataFrame([(bytes(text, "utf-8"),) for text in texts], "bytes binary")
    ranges, bounds = filter_audit.range_bounds(docs)
    assert ranges == 16 and bounds == sorted(set(bounds)) and len(bounds) == 15


def test_tries_hold_whole_texts():
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 7))).encode() for _ in range(2000)]
    ids = [rng.randrange(1000) for _ in texts]
    least = {}
    for text, i in zip(texts, ids):
        least[text] = min(i, least.get(text, i))
    assert filter_audit.are_copies(texts, ids) == [least[text] < i for text, i in zip(texts, ids)]
    for a, b in zip(texts, texts[1:]):
        a, b = a * 40, b * 40
        same = filter_audit.common_prefix(a, b)
        assert a[:same] == b[:same] and (same == min(len(a), len(b)) or a[same] != b[same])


def test_odd_and_no_rows(spark):
    rows = [(row[0], row[1], "") for row in odd_rows()]
    assert _found(spark, rows, []) == _plain(rows, [])
    docs = spark.createDataFrame([*rows, (None, "same text twice", "")], "doc_id long, text string, part string")
    assert filter_audit.document_failures(docs).count() == len(rows)
    assert _found(spark, [], [], 1) == {}
