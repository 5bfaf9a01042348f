"""Packs tokenized documents into training sequences of fixed length, keeping their order.

Windows are cut where documents or sentences end. Dynamic programming over these places
minimises padding plus a penalty for each document that a cut divides. The cheapest start
of a window that ends at a given place is the smallest value in a sliding range of earlier
places; a monotone queue keeps it at hand, so the time is linear in the number of places.
Each task packs its own share of the documents.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from varda.llm.word_ids import WordIds, tokenizer_file
from varda.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Id put after each document.
END_OF_DOCUMENT = 1
#: What a cut costs, in tokens of padding: after a sentence, and inside one.
SENTENCE_CUT, HARD_CUT = 4, 64
#: In longer stretches without the end of a sentence, windows may be cut every so many tokens.
HARD_STEP = 128
#: Tokens planned together; the last window of each plan goes on into the next one.
BLOCK_TOKENS = 256 * SEQUENCE_TOKENS

#: Letters that Unicode normalization leaves alone, then ASCII punctuation without apostrophes.
_PLAIN_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+")
#: Characters that str.split() takes for white space and the tokenizer does not.
_INFORMATION_SEPARATORS = re.compile("[\x1c-\x1f]")

#: Byte-level vocabularies write every byte as a letter; those that no visible character has come after U+00FF.
_VISIBLE = {ord(letter) for letter in pre_tokenizers.ByteLevel.alphabet()}
_LETTER_OF_BYTE = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class DocumentTokenizer:
    """Ids of whole texts by a tokenizer that drops white space and never joins words over it.

    Strings of special tokens in a text are ordinary text. Each distinct word is tokenized
    once; words of plain letters go straight to the tokenizer's merge model.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.words = WordIds(self._word, split_marks=True)
        self.ends_sentence = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends_sentence[i] = bool(re.search(r"[.!?]</w>$", token))

    def __reduce__(self):
        """Travels as its definition; what it remembers stays with the worker that has it."""
        return DocumentTokenizer, (self.definition,)

    def _word(self, word: str) -> list[int]:
        if not _PLAIN_WORD.fullmatch(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_LETTER_OF_BYTE)
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def __call__(self, text: str) -> np.ndarray:
        if _INFORMATION_SEPARATORS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return self.words.of(text.split())


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int = SEQUENCE_TOKENS) -> list[int]:
    """The places where windows end, so that padding and penalties cost least together.

    ``places`` rise from above 0 to the end of the tokens, at most ``length`` apart.
    """
    at, costs, before = [0, *places.tolist()], [0], [0]
    penalties = penalties.tolist()
    queue = deque([(0, 0)])  # places that may start a window: cost up to there plus position, and index
    for i in range(1, len(at)):
        end = at[i]
        while at[queue[0][1]] < end - length:
            queue.popleft()
        least, start = queue[0]
        cost = least - end + length + penalties[i - 1]
        costs.append(cost)
        before.append(start)
        value = cost + end
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    cuts, i = [], len(at) - 1
    while i:
        cuts.append(at[i])
        i = before[i]
    return cuts[::-1]


class Packer:
    """Packs a stream of documents; ``add`` and ``finish`` return finished pieces.

    A piece is (document's row, start in the document, ids, ids of the whole document,
    sequence number, offset in the sequence).
    """

    def __init__(self, ends_sentence: np.ndarray, length: int = SEQUENCE_TOKENS, block: int = BLOCK_TOKENS):
        self.ends_sentence, self.length, self.block = ends_sentence, length, block
        self.waiting: list[tuple[object, int, np.ndarray, int]] = []
        self.tokens = self.sequence = 0

    def add(self, row: object, ids: np.ndarray) -> list[tuple]:
        self.waiting.append((row, 0, ids, len(ids)))
        self.tokens += len(ids)
        return self._pack(last=False) if self.tokens >= self.block else []

    def finish(self) -> list[tuple]:
        return self._pack(last=True) if self.waiting else []

    def _places(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows may be cut, and what each cut costs."""
        penalties = np.full(len(ids) + 1, -1)
        penalties[1:][self.ends_sentence[ids]] = SENTENCE_CUT
        penalties[ends] = 0
        penalties[0] = 0
        known = np.flatnonzero(penalties >= 0)
        step = min(HARD_STEP, self.length)
        for start, stop in zip(known, known[1:]):
            if stop - start > step:
                penalties[start + step : stop : step] = HARD_CUT
        places = np.flatnonzero(penalties >= 0)[1:]
        return places, penalties[places]

    def _pack(self, last: bool) -> list[tuple]:
        ids = np.concatenate([part[2] for part in self.waiting])
        ends = np.cumsum([len(part[2]) for part in self.waiting])
        cuts = choose_cuts(*self._places(ids, ends), self.length)
        if not last:
            cuts.pop()
        pieces, rest, window, begin = [], [], 0, 0
        for part, end in zip(self.waiting, ends.tolist()):
            row, start, own, total = part
            first = begin
            while begin < end and window < len(cuts):
                stop = min(end, cuts[window])
                offset = begin - (cuts[window - 1] if window else 0)
                pieces.append(
                    (row, start + begin - first, own[begin - first : stop - first], total, self.sequence + window, offset)
                )
                window += stop == cuts[window]
                begin = stop
            if begin < end:
                rest.append((row, start + begin - first, own[begin - first :], total))
                begin = end
        self.sequence += len(cuts)
        self.waiting, self.tokens = rest, sum(len(part[2]) for part in rest)
        return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole texts and pack them into sequences of at most ``length`` tokens.

    Returns one row for each piece of a document: ``doc_id``, ``start`` (the document's
    tokens before it), ``length``, ``ids`` (unsigned 32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place there). Each document ends with one more id, so
    null and empty texts have a piece too. Sequence ids are unique, with gaps between tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(DocumentTokenizer(file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, base = shared.value, TaskContext.get().partitionId() << 32
        packer, end = Packer(tokenize.ends_sentence, length), np.array([END_OF_DOCUMENT], "<u4")

        def rows(pieces):
            ids, starts, parts, totals, sequences, offsets = zip(*pieces)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(starts, pa.int64()),
                    pa.array(map(len, parts), pa.int64()),
                    pa.array([part.tobytes() for part in parts], pa.binary()),
                    pa.array(totals, pa.int64()),
                    pa.array([base + sequence for sequence in sequences], pa.int64()),
                    pa.array(offsets, pa.int64()),
                ],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if pieces := packer.add(doc_id, np.concatenate([tokenize(text.as_py() or ""), end])):
                    yield rows(pieces)
        if pieces := packer.finish():
            yield rows(pieces)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents, and return a checksum of each piece's ids in place of the ids.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or tokenizer_file("word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, base_dir, "documents"), path)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
