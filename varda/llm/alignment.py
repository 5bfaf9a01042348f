"""Aligns the tokens of two tokenizers and rates each document by how usual its links are.

Both tokenizers cut the same bytes. Where tokens of both end, a group of tokens ends, and the
two tokens that end there are linked. A first pass counts each linked pair of ids over all
documents, a second one aligns them again and looks the counts up.

The shorter of two linked tokens is the end of the longer one. So the two vocabularies fix
which pairs can occur, however large the corpus: a few hundred thousand. A minimal perfect
hash numbers them without gaps. Each task counts into one dense vector, and the vectors are
summed in a tree.

Tokens of either side never reach over the start of white space after a word. Texts are
therefore cut into units there, and each distinct unit is aligned once for many documents.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from varda.llm.texts import mix
from varda.llm.word_ids import tokenizer_file
from varda.sources.tables import read_table

#: What the second tokenizer writes for a space. Texts that hold it themselves come back changed.
SPACE = "▁"
#: Characters of text worked on at once; longer texts are cut after a unit.
BLOCK_CHARS = 1 << 20
#: Distinct units remembered at once.
REMEMBERED_UNITS = 400_000
#: Units encoded in one call.
UNITS_TOGETHER = 256
#: Count vectors that one task adds up.
FAN_IN = 32

_UNIT = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
_CUT = re.compile(r"(?<=\S)(?=[ \n])")
#: How the byte-level tokenizer cuts a text before it merges bytes.
_CHUNKS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """The text with a space before it, in blocks of about ``size`` characters of whole units."""
    text, start = " " + text, 0
    while start < len(text):
        cut = _CUT.search(text, start + size) if start + size < len(text) else None
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def units(block: str) -> list[str]:
    """The units of a block; the space that most units start with is left out."""
    words = block.split()
    spaces = len(block) - len("".join(words))
    if spaces == len(words) == block.count(" ") + block.count("\n"):  # one space or line feed before each word
        return block.replace("\n", " \n").split(" ")[1:] if "\n" in block else words
    return [u[1:] if u[0] == " " and not u[1:2].isspace() else u for u in _UNIT.findall(block)]


class PairNumbers:
    """A minimal perfect hash: numbers distinct 64-bit keys from 0 without gaps.

    On each level, keys that have a place to themselves get the next numbers, and the others
    go on to the next level. The keys are kept in order of their numbers, to verify answers.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        placed, rest = [], np.unique(keys)
        while len(rest):
            at = self._places(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(at, minlength=2 * len(rest)) == 1
            numbers = np.cumsum(alone, dtype=np.int32) - 1 + np.int32(sum(map(len, placed)))
            self.levels.append(np.where(alone, numbers, np.int32(-1)))
            own = alone[at]
            placed.append(rest[own][np.argsort(at[own])])
            rest = rest[~own]
        self.keys = np.concatenate(placed) if placed else np.zeros(0, np.uint64)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B9 + 1)) % np.uint64(size)).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of keys; a key that has none is an error."""
        found = np.full(len(keys), -1, np.int32)
        for level, numbers in enumerate(self.levels):
            (open_,) = np.nonzero(found < 0)
            if not len(open_):
                break
            found[open_] = numbers[self._places(keys[open_], level, len(numbers))]
        if not np.array_equal(self.keys[found], keys):
            raise KeyError("pairs that the vocabularies cannot form")
        return found


class PairAligner:
    """Aligns texts cut by a byte-level BPE and by a SentencePiece model with byte fallback."""

    def __init__(self, definition: str, model: bytes):
        self.source = definition, model
        ranks = self._ranks(json.loads(definition)["model"])
        self.first = tiktoken.Encoding("pairs", pat_str=_CHUNKS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        first = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            first[i] = token
        second = self._second_bytes()
        self.lengths = tuple(np.array([len(token) for token in side]) for side in (first, second))
        self.decimals = tuple(
            np.array([[f"{i},", f"{i}{end}"] for i in range(len(side))], object)
            for side, end in ((first, "|"), (second, ";"))
        )
        self.pairs = PairNumbers(np.fromiter(self._possible(first, second), np.uint64))
        self.apart = self.second.encode("\n")

    def __reduce__(self):
        """Travels as its vocabularies."""
        return PairAligner, self.source

    @staticmethod
    def _ranks(model: dict) -> dict[bytes, int]:
        """Ids of the byte-level tokens; merged ones must be numbered in the order of their merges."""
        letters = pre_tokenizers.ByteLevel.alphabet()
        moved = [b for b in range(256) if chr(b) not in letters]
        byte_of = {chr(b): b for b in range(256) if chr(b) in letters} | {chr(256 + i): b for i, b in enumerate(moved)}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("byte-level vocabularies must number their tokens in the order of the merges")
        return {bytes(map(byte_of.__getitem__, t)): i for t, i in model["vocab"].items() if i <= merged[-1]}

    def _second_bytes(self) -> list[bytes]:
        model, tokens = self.second, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace(SPACE, " ")
            if re.search(r"\S[ \n]", piece):
                raise ValueError("pieces with a space or line feed after other characters are not supported")
            ordinary = not (model.is_control(i) or model.is_unknown(i))
            tokens.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.encode() if ordinary else b"")
        return tokens

    @staticmethod
    def _possible(first: list[bytes], second: list[bytes]) -> Iterator[int]:
        """All pairs of ids in which one token is the end of the other."""
        ids: tuple[dict, dict] = {}, {}
        for side, tokens in zip(ids, (first, second)):
            for i, token in enumerate(tokens):
                side.setdefault(token, []).append(i)
        for a, token in enumerate(first):
            for start in range(len(token)):
                yield from (a << 32 | b for b in ids[1].get(token[start:], ()))
        for b, token in enumerate(second):
            for start in range(1, len(token)):
                yield from (a << 32 | b for a in ids[0].get(token[start:], ()))

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, one after another, on both sides.

        Units keep their tokens when others follow, so many are encoded together; only those
        that end in white space, which come last, are not.
        """
        whole = next((i for i, text in enumerate(texts) if text[-1].isspace()), len(texts))
        parts = ["".join(texts[i : min(i + UNITS_TOGETHER, whole)]) for i in range(0, whole, UNITS_TOGETHER)]
        parts += texts[whole:]
        a = map(self.first.encode_ordinary, parts)
        b = (ids[len(self.apart) :] for ids in self.second.encode(["\n" + part for part in parts], num_threads=1))
        return tuple(np.concatenate([np.array(ids, np.int64) for ids in side]) for side in (a, b))

    def align(
        self, keys: Iterable[str], with_groups: bool
    ) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Align distinct units.

        Returns the units in a new order, the numbers of all linked pairs, the first link of
        each unit, each unit's tokens (first and second side), and its groups as text.
        """
        keys = [k for k in keys if k and not k[-1].isspace()] + [k for k in keys if not k or k[-1].isspace()]
        texts = [key if key[:1].isspace() else " " + key for key in keys]
        a, b = self._ids(texts)
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        ends = np.cumsum(pc.binary_length(pa.array(texts, pa.large_string())).to_numpy())
        bounds = np.zeros((2, len(keys) + 1), np.int64)
        bounds[:, 1:] = np.searchsorted(ends_a, ends) + 1, np.searchsorted(ends_b, ends) + 1
        counts = np.diff(bounds, axis=1)
        at = np.searchsorted(ends_b, ends_a)
        last_a = ends_b[at] == ends_a
        last_b = np.zeros(len(b), bool)
        last_b[at[last_a]] = True
        links = self.pairs[(a[last_a] << 32 | b[last_b]).astype(np.uint64)]
        first_link = np.concatenate([[0], np.cumsum(last_a)])[bounds[0]]
        groups = []
        if with_groups:
            until_a, until_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
            parts = np.empty(len(a) + len(b), object)
            before = np.concatenate([[0], until_b])[np.cumsum(last_a) - last_a]
            parts[np.arange(len(a)) + before] = self.decimals[0][a, last_a.astype(int)]
            parts[np.arange(len(b)) + until_a[np.cumsum(last_b) - last_b]] = self.decimals[1][b, last_b.astype(int)]
            parts, cuts = parts.tolist(), bounds.sum(axis=0).tolist()
            groups = ["".join(parts[i:j])[:-1] for i, j in zip(cuts, cuts[1:])]
        return keys, links, first_link, counts, groups


def _alignable(text: str | None) -> str:
    return text if text and SPACE not in text else ""


def _count_links(aligner: PairAligner, texts: Iterable[str]) -> np.ndarray:
    """How often each numbered pair is linked in the texts."""
    totals, seen = np.zeros(len(aligner.pairs.keys), np.int64), Counter()

    def settle():
        keys, links, first_link, _, _ = aligner.align(seen, with_groups=False)
        times = np.repeat(np.fromiter(map(seen.__getitem__, keys), np.int64, len(keys)), np.diff(first_link))
        np.add.at(totals, links, times)
        seen.clear()

    for text in texts:
        for block in blocks(text):
            seen.update(units(block))
            if len(seen) >= REMEMBERED_UNITS:
                settle()
    if seen:
        settle()
    return totals


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for row in batch["counts"]:
            counts = np.frombuffer(row.as_buffer(), "<i8")
            total = counts.copy() if total is None else np.add(total, counts, out=total)
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["counts"])


def count_pairs(docs: DataFrame, shared, size: int) -> np.ndarray:
    """Links of each numbered pair over all texts: a vector of ``size`` counts.

    ``shared`` is a broadcast PairAligner. The vectors of the tasks are added up in a tree, about
    ``FAN_IN`` in each task, and the driver gets one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (_alignable(text.as_py()) for batch in batches for text in batch["text"])
        counts = _count_links(shared.value, filter(None, texts))
        yield pa.RecordBatch.from_arrays([pa.array([counts.astype("<i8").tobytes()], pa.binary())], names=["counts"])

    vectors = docs.select("text").mapInArrow(run, "counts binary")
    width = vectors.rdd.getNumPartitions()
    while width > 1:
        width = -(-width // FAN_IN)
        vectors = vectors.repartition(width).mapInArrow(_add_up, "counts binary")
    return sum((np.frombuffer(row.counts, "<i8") for row in vectors.collect()), np.zeros(size, np.int64))


def most_usual(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each pair is linked as often as any other pair with the same second id."""
    second = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(second.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    return counts == highest[second]


class _Ratings:
    """Groups and figures of units, remembered over many documents."""

    def __init__(self, aligner: PairAligner, counts: np.ndarray):
        self.aligner, self.values = aligner, np.stack([most_usual(aligner.pairs.keys, counts), counts])
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.groups: list[str] = []
        self.figures = np.zeros((0, 5), np.int64)

    def learn(self, keys: set[str]) -> None:
        new = keys - self.rows.keys()
        if len(self.rows) + len(new) > REMEMBERED_UNITS:
            self._forget()
            new = keys
        if not new:
            return
        new, links, first_link, tokens, groups = self.aligner.align(new, with_groups=True)
        sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(self.values[:, links], axis=1)], axis=1)
        figures = np.stack([*tokens, np.diff(first_link), *np.diff(sums[:, first_link], axis=1)], axis=1)
        self.rows.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        self.groups += groups
        self.figures = np.concatenate([self.figures, figures])

    def rate(self, keys: list[str]) -> tuple[str, np.ndarray]:
        rows = list(map(self.rows.__getitem__, keys))
        return ";".join(map(self.groups.__getitem__, rows)), self.figures[rows].sum(axis=0)


_RATED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def align_documents(docs: DataFrame, byte_level_path: str, piece_model_path: str) -> DataFrame:
    """Align two tokenizers on each text (``doc_id``, ``text``) and rate its links.

    A space goes before each text for both. Returns one row for each row of ``docs``:

    - ``n_a``, ``n_b``: tokens of the byte-level and of the SentencePiece vocabulary
    - ``n_groups``, ``n_links``: groups of tokens, and pairs of tokens that end together
    - ``n_best``: links whose pair is the most frequent one of its SentencePiece id, ties included
    - ``count_sum``: sum of the links' counts over all documents
    - ``groups``: ids of both sides for each group, as ``a1,a2|b1;a3|b2,b3``

    Null and empty texts have no tokens: zeros and an empty string. So do texts with U+2581,
    which the SentencePiece model cannot tell from a space. Repeated rows count each time.
    """
    with open(byte_level_path, encoding="utf-8") as first, open(piece_model_path, "rb") as second:
        aligner = PairAligner(first.read(), second.read())
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(aligner)
    counts = context.broadcast(count_pairs(docs, shared, len(aligner.pairs.keys)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratings = _Ratings(shared.value, counts.value)
        waiting: list[tuple[int | None, list[str]]] = []
        size = 0

        def rows():
            """Rate the waiting documents together, so that new units are aligned together."""
            ratings.learn(set().union(*(keys for _, keys in waiting)))
            rated = [(doc_id, *(ratings.rate(keys) if keys else ("", [0] * 5))) for doc_id, keys in waiting]
            ids, groups, figures = zip(*rated)
            n_a, n_b, n_groups, n_best, count_sum = np.array(figures, np.int64).T
            columns = [pa.array(ids, pa.int64()), *map(pa.array, (n_a, n_b, n_groups, n_groups, n_best, count_sum))]
            names = [field.split()[0] for field in _RATED.split(", ")]
            return pa.RecordBatch.from_arrays([*columns, pa.array(groups, pa.string())], names=names)

        def long_text(doc_id, text):
            groups, figures = [], np.zeros(5, np.int64)
            for block in blocks(text):
                ratings.learn(set(keys := units(block)))
                part, own = ratings.rate(keys)
                groups.append(part)
                figures += own
            n_a, n_b, n_groups, n_best, count_sum = figures.tolist()
            row = (doc_id, n_a, n_b, n_groups, n_groups, n_best, count_sum, ";".join(groups))
            return pa.RecordBatch.from_pydict(
                dict(zip([field.split()[0] for field in _RATED.split(", ")], ([value] for value in row)))
            )

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = _alignable(text.as_py())
                if len(text) >= BLOCK_CHARS:
                    yield long_text(doc_id, text)
                    continue
                waiting.append((doc_id, units(" " + text) if text else []))
                size += len(text)
                if size >= BLOCK_CHARS:
                    yield rows()
                    waiting, size = [], 0
        if waiting:
            yield rows()

    return docs.select("doc_id", "text").mapInArrow(run, _RATED)


def document_alignments(
    spark: SparkSession, base_dir: str, byte_level_path: str | None = None, piece_model_path: str | None = None
) -> DataFrame:
    """Align two tokenizers on every document, with a digest in place of the groups.

    They default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    rated = align_documents(
        read_table(spark, base_dir, "documents"),
        byte_level_path or tokenizer_file("byte_bpe_50k.json"),
        piece_model_path or tokenizer_file("piece_bpe_32k.model"),
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return rated.withColumn("groups_sha256", digest).drop("groups")
