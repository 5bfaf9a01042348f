"""Token alignment against a plain loop over whole texts and all their offsets."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, documents, odd_rows
from varda.llm import alignment
from varda.llm.word_ids import tokenizer_file

PATHS = [tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")]
ALPHABET = "ab THE of's 're don't  \n\t.,!?éÉß日本Σςσ0123😀<>|ing\xa0\x1c\x85　\r;)́e_-"


def _texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 20))) for _ in range(n)]


def _plain(texts):
    """Align whole texts without units, and count every link."""
    first, second = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    byte_of = {}
    for b in range(256):
        letter = chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b else None
        byte_of[letter or chr(256 + sum(v < b for k, v in byte_of.items() if ord(k) >= 256))] = b
    aligned = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text or "")
        of_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        of_b = [
            bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or not b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
            aligned.append(([], [], []))
            continue
        ends_a, ends_b = (
            {end: i for i, end in enumerate(itertools.accumulate(map(len, tokens)), 1)} for tokens in (of_a, of_b)
        )
        groups, i, j = [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            next_i, next_j = ends_a[end], ends_b[end]
            groups.append((a[i:next_i], b[j:next_j]))
            i, j = next_i, next_j
        aligned.append((a, b, groups))
    counts = Counter((g[0][-1], g[1][-1]) for _, _, groups in aligned for g in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    rows = []
    for i, (a, b, groups) in enumerate(aligned):
        links = [(x[-1], y[-1]) for x, y in groups]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        usual = sum(counts[link] == best[link[1]] for link in links)
        rows.append((i, len(a), len(b), len(groups), len(links), usual, sum(counts[link] for link in links), written))
    return rows


def test_alignments_equal_a_plain_loop(spark):
    texts = [*_texts(3000), None, "", " ", "\n", "a▁b", "<|endoftext|> </s> <0x41>", "word " * 300, "word " * 300]
    found = alignment.align_documents(documents(spark, texts).repartition(5), *PATHS).collect()
    assert sorted(map(tuple, found)) == _plain(texts)


def test_long_texts_are_cut_without_a_trace():
    text = " ".join(_texts(60, seed=3)) + "x" * 50
    keys = [unit for block in alignment.blocks(text, 10) for unit in alignment.units(block)]
    assert keys == alignment.units(" " + text) and "".join(alignment.blocks(text, 10)) == " " + text
    assert len(list(alignment.blocks(text, 10))) > 10


def test_pair_numbers_have_no_gaps_and_refuse_strangers():
    keys = np.random.default_rng(1).integers(0, 1 << 62, 5000, np.uint64)
    numbers = alignment.PairNumbers(np.concatenate([keys, keys[:100]]))
    assert sorted(numbers[keys].tolist()) == list(range(5000))
    with pytest.raises(KeyError):
        numbers[np.array([12345], np.uint64)]


def test_counts_are_summed_in_a_tree(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    texts = _texts(60, seed=5)
    found = alignment.align_documents(documents(spark, texts).repartition(9), *PATHS).collect()
    assert sorted(map(tuple, found)) == _plain(texts)


def test_odd_and_no_rows(spark):
    odd = spark.createDataFrame(odd_rows(), SCHEMA)
    found = sorted(map(tuple, alignment.align_documents(odd, *PATHS).collect()))
    expected = [(odd_rows()[row[0]][0], *row[1:]) for row in _plain([row[1] for row in odd_rows()])]
    assert found == sorted(expected)
    assert alignment.align_documents(odd.limit(0), *PATHS).count() == 0
