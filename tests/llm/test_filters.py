"""Toxicity, importance resampling, language identification and quality rules on built rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import LABELS, SCHEMA, documents, odd_rows, prose
from varda.llm import language_id, quality_rules, resampling, toxicity

# Made-up insults for the test.
INSULTS = ("blorphead", "snizzwit", "grumplout")


def _toxic_corpus(spark, n=400):
    rng = random.Random(4)
    toxic = [i % 4 == 0 for i in range(n)]
    texts = [prose(rng, 60) + (f" {rng.choice(INSULTS).upper()}!! " + prose(rng, 20) if t else "") for i, t in enumerate(toxic)]
    return documents(spark, texts), toxic


def test_toxicity_finds_insults_in_held_out_texts(spark):
    docs, toxic = _toxic_corpus(spark)
    labels = spark.createDataFrame([(i, 1, int(t)) for i, t in enumerate(toxic) if i < 300], LABELS)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert [scores[i] >= toxicity.THRESHOLD for i in range(300, 400)] == toxic[300:]


def test_toxicity_of_odd_and_no_rows(spark):
    odd = spark.createDataFrame(odd_rows(), SCHEMA)
    labels = spark.createDataFrame([(1, 1, 1), (3, 1, 0), (None, 1, 1), (4, None, None), (3, 1, 0)], LABELS)
    scored = toxicity.score(odd, toxicity.train(odd, labels)).collect()
    assert len(scored) == len(odd_rows()) and all(0 <= r.score <= 1 and r.kept is None for r in scored)
    untrained = toxicity.train(odd, labels.limit(0))
    assert {r.score for r in toxicity.score(odd, untrained).collect()} == {0.5}
    assert toxicity.score(odd.limit(0), untrained).count() == 0


def test_resampling_keeps_what_reads_like_the_target(spark):
    rng = random.Random(7)
    junk = [i % 5 == 0 for i in range(500)]
    texts = [" ".join(w + "$$ %%" for w in prose(rng, 40).split()) if j else prose(rng, 60) for j in junk]
    docs = documents(spark, texts)
    good = spark.createDataFrame([(i,) for i in range(250) if not junk[i]], "doc_id long")
    log_ratios, threshold = resampling.fit_sampler(docs, good)
    kept = {r.doc_id: r.kept for r in resampling.resample(docs, log_ratios, threshold).collect()}
    assert [not kept[i] for i in range(500)] == junk
    for k in (0, 7, 499, 500, 501):
        _, threshold = resampling.fit_sampler(docs, good, k=k)
        assert resampling.resample(docs, log_ratios, threshold).where("kept").count() == min(k, 500)


def test_top_k_threshold_is_the_kth_largest(spark):
    values = [0.0, -0.0, 1.5, 1.5, -3.25, 1e300, -1e300, 5e-324, math.pi, -math.pi, 2.0**-40]
    keys = spark.createDataFrame([(v,) for v in values], "key double")
    for k in range(1, len(values) + 1):
        assert resampling.top_k_threshold(keys, k) == sorted(values, reverse=True)[k - 1]


def test_resampling_of_odd_and_no_rows(spark):
    odd = spark.createDataFrame(odd_rows(), SCHEMA)
    good = spark.createDataFrame([(3,), (None,), (3,)], "doc_id long")
    found = resampling.resample(odd, *resampling.fit_sampler(odd, good)).collect()
    assert len(found) == len(odd_rows()) and {r.log_weight for r in found if not r.text} == {0.0}
    assert resampling.resample(odd, *resampling.fit_sampler(odd, good.limit(0))).where("kept").count() == len(odd_rows())
    empty = odd.limit(0)
    assert resampling.resample(empty, *resampling.fit_sampler(empty, good)).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    words = {"xa": "karo mikela suntara vilo pekka".split(), "xb": "schtrum grolz wraft bjork zwelm".split()}
    lang = [rng.choice(["xa", "xb"]) for _ in range(200)]
    docs = documents(spark, [prose(rng, 30, words[name]) for name in lang], lang)
    found = language_id.identify(docs, *language_id.train(docs.where("doc_id < 100"))).collect()
    assert {r.doc_id: r.lang_pred for r in found} == dict(enumerate(lang))
    assert all(0 < r.score <= 1 for r in found)


def test_languages_of_odd_and_no_rows(spark):
    odd = spark.createDataFrame(odd_rows(), SCHEMA)
    languages = language_id.train(documents(spark, ["word for word", "mot pour mot"], ["en", "fr"]))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(odd, *languages).collect()}
    assert found[0] == found[1] == found[2] == ("und", 0.0) and found[3][0] == "en"
    assert language_id.identify(odd.limit(0), *languages).count() == 0
    unlearned = language_id.identify(odd, *language_id.train(odd)).collect()
    assert {r.lang_pred for r in unlearned} == {"und"}


def test_trigram_profile_equals_the_sum_of_bound_letters():
    symbols, letters = language_id.letter_symbols(), language_id.letter_vectors()
    text = np.frombuffer("Ab, çd".encode(), np.uint8)
    grams, row = language_id._trigrams(text, np.array([0, len(text)]), symbols)
    codes = [symbols[ord(c)] for c in "Ab çd"]
    expected = sum(letters[0][a] * letters[1][b] * letters[2][c] for a, b, c in zip(codes, codes[1:], codes[2:]))
    assert np.array_equal(language_id.bind(grams, letters).sum(axis=0), expected) and not row.any()


def test_language_scores_do_not_depend_on_the_text_before(spark):
    languages = language_id.train(documents(spark, ["word for word", "mot pour mot"], ["en", "fr"]))
    scores = {}
    for before in ("", "ends with a letter", "ends with a mark."):
        found = language_id.identify(documents(spark, [before, "(mot) word"]).coalesce(1), *languages).collect()
        scores[before] = [r.score for r in found if r.doc_id == 1]
    assert len(set(map(tuple, scores.values()))) == 1


def _statistics(text):
    """The base statistics, read word by word and line by line."""
    text = text or ""
    words, seen, repeated_lines = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + j for i, window in enumerate(windows) if counts[window] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated_lines, len(covered)


def test_quality_statistics_equal_a_plain_reading(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b ", "é", "\n", "# ", "\r", " a b", "\n\n"]) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    docs = documents(spark, texts).union(spark.createDataFrame(odd_rows(), SCHEMA))
    for row in quality_rules.with_quality_rules(docs).collect():
        assert tuple(row[name] for name in quality_rules.COUNTS) == _statistics(row.text)
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert row.kept == (not row.base_failed and row.in_band)


def test_compression_bands_reject_loops_and_noise(spark):
    rng = random.Random(5)
    syllables = [a + b for a in "bcdfglmnprstv" for b in ("a", "en", "io", "ur", "est")]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(3000)]
    noise = "".join(chr(rng.randint(33, 126)) if rng.random() > 0.1 else " " for _ in range(6000))
    texts = [prose(rng, 900, words), "again and again " * 400, noise]
    found = {r.doc_id: r.in_band for r in quality_rules.with_quality_rules(documents(spark, texts)).collect()}
    assert found == {0: True, 1: False, 2: False}


@pytest.mark.parametrize("length", [1, 64, 65, 5000, 10**8])
def test_every_length_has_a_band(length):
    assert quality_rules.in_band(2.0, length) and not quality_rules.in_band(50.0, length)
