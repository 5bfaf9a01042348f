"""SentencePiece BPE encoding with a prefix table, and decoding.

Merging pairs by score gives every prefix of a word exactly one last piece. A piece that
ends at a position is this last piece if the piece before it, the last one of the shorter
prefix, would not have merged with any part of it. So one pass over the pieces that an
automaton finds in a word fills the table, and the ids are read from its end backwards.
No priority queue is needed, and a word of n letters takes time in proportion to n.
"""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.llm.word_ids import WordIds, tokenizer_file
from varda.sources.tables import read_table

SPACE = "▁"
#: Answers of the compatibility test remembered at once.
REMEMBERED_PAIRS = 500_000


class PieceVocabulary:
    """Pieces of a BPE model, and how each is merged from two others.

    ``order`` is the time of the merge that makes a piece: pieces with better scores are made
    first, and single characters are there from the start (-1).
    """

    def __init__(self, model_path: str):
        with open(model_path, "rb") as file:
            model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        size = model.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        self.ids = {text: i for i, text in enumerate(self.texts) if not special[i]}
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.order, self.left, self.right = [math.inf] * size, [-1] * size, [-1] * size
        if any(SPACE in text.lstrip(SPACE) for text in self.ids):
            raise ValueError("pieces with a space after other characters are not supported")
        self.marks_apart = not any(
            a.isalpha() and b in string.punctuation for text in self.ids for a, b in zip(text, text[1:])
        )
        scores = {text: -model.get_score(i) for text, i in self.ids.items()}
        for text, i in self.ids.items():
            parts = self._last_merge(text, scores) if len(text) > 1 else ()
            if parts:
                self.order[i], self.left[i], self.right[i] = scores[text], *(self.ids[part] for part in parts)
            elif len(text) == 1:
                self.order[i] = -1
        self.decoded = [text.replace(SPACE, " ").encode() for text in self.texts]
        for byte, i in enumerate(self.byte_ids):
            self.decoded[i] = bytes([byte])
        self.decoded[model.unk_id()] = " ⁇ ".encode()
        for i in range(size):
            if model.is_control(i):
                self.decoded[i] = b""

    @staticmethod
    def _last_merge(text: str, scores: dict[str, float]) -> tuple[str, str] | None:
        """The two pieces that merge into ``text`` last; none if merging ends elsewhere."""
        parts, merged = list(text), None
        while len(parts) > 1:
            costs = [scores.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            at = costs.index(min(costs))
            if costs[at] == math.inf:
                return None
            merged = parts[at], parts[at + 1]
            parts[at : at + 2] = ["".join(merged)]
        return merged


class PieceCodec:
    """Encodes and decodes texts as the sentencepiece library does with the same model.

    For models that keep white space as it is and put one space before a text.
    """

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.words = WordIds(self.encode_word, vocabulary.marks_apart)
        self.pairs: dict[int, bool] = {}
        self.matcher = ahocorasick.Automaton()
        for text, i in vocabulary.ids.items():
            if vocabulary.order[i] < math.inf and (text == SPACE or text.strip(SPACE)):
                self.matcher.add_word(text, (len(text), i))
        self.matcher.make_automaton()
        self.space = vocabulary.ids[SPACE]
        self.space_runs = {len(text): i for text, i in vocabulary.ids.items() if not text.strip(SPACE)}

    def __reduce__(self):
        """Travels as its vocabulary; what it remembers stays with the worker that has it."""
        return PieceCodec, (self.vocabulary,)

    def compatible(self, before: int, after: int) -> bool:
        """Whether two neighbouring pieces stay apart while both are being merged.

        Goes back in time, undoing the later of the two pieces' last merges. Had the parts
        that met at the border formed a piece before either merged on, that merge would have
        come first.
        """
        v = self.vocabulary
        merges_before = merges_after = math.inf
        while True:
            joined = v.ids.get(v.texts[before] + v.texts[after])
            if joined is not None and v.order[joined] < merges_before and v.order[joined] <= merges_after:
                return False
            if v.order[before] == v.order[after] == -1:
                return True
            if v.order[before] > v.order[after]:
                merges_before, before = v.order[before], v.right[before]
            else:
                merges_after, after = v.order[after], v.left[after]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text that has a space at its start at most."""
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        pairs, size = self.pairs, len(self.vocabulary.texts)
        for at, found in self.matcher.iter(word):
            if last[at + 1] is None:
                before = last[at + 1 - found[0]]
                if before is not None:
                    pair = before[1] * size + found[1]
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= REMEMBERED_PAIRS:
                            pairs.clear()
                        fits = pairs[pair] = self.compatible(before[1], found[1])
                    if not fits:
                        continue
                last[at + 1] = found
        ids, end = [], len(word)
        while end:
            if last[end] is None:  # no piece has this character: its bytes stand for it
                end -= 1
                ids += [self.vocabulary.byte_ids[byte] for byte in reversed(word[end].encode())]
            else:
                length, piece = last[end]
                ids.append(piece)
                end -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        if not text:
            return np.zeros(0, "<u4")
        text = (SPACE + text.replace(" ", SPACE)).replace(SPACE, " " + SPACE).replace("\n", " \n ")
        ids = self.words.of(filter(None, text.split(" ")))
        spaces = ids == self.space
        return self._merge_spaces(ids) if np.any(spaces[1:] & spaces[:-1]) else ids

    def _merge_spaces(self, ids: np.ndarray) -> np.ndarray:
        """Merge neighbouring spaces, which come last and from the left, into their longest pieces."""
        longest, merged = max(self.space_runs), []
        for piece, run in groupby(ids.tolist()):
            count = sum(1 for _ in run)
            if piece != self.space:
                merged += [piece] * count
                continue
            merged += [self.space_runs[longest]] * (count // longest)
            count %= longest
            while count:
                length = next(n for n in range(count, 0, -1) if n in self.space_runs)
                merged.append(self.space_runs[length])
                count -= length
        return np.array(merged, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space put before it."""
        text = b"".join(map(self.vocabulary.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if len(ids) and self.vocabulary.texts[ids[0]].startswith(SPACE) else text


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``piece_ids`` (array of ids) to rows with a ``text``; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceCodec(PieceVocabulary(model_path)))
    docs = docs.drop("piece_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            ids = [codec.encode(text or "").view("<i4") for text in batch["text"].to_pylist()]
            column = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "piece_ids"])

    return docs.mapInArrow(run, docs.select("*", F.array().cast("array<int>").alias("piece_ids")).schema)


def round_trip_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each ``text``, decode its ids again, and digest both, keeping neither.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, comma-joined) and
    ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCodec(PieceVocabulary(model_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        decimal = [str(i) for i in range(len(codec.vocabulary.texts))]
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch["text"]:
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                encoded.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_pieces(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode every document, and return the digests of both.

    The model defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_path or tokenizer_file("piece_bpe_32k.model")
    return round_trip_digests(read_table(spark, base_dir, "documents"), path)
