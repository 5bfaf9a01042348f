"""Shows how five document filters interact: what each removes in every order they could run in.

The filters fail short texts (A), repetitive ones (B), shouting ones (C), those with symbols (D)
and copies of a document with a smaller id (E). Each document's failures become one mask. All
120 orders are then worked out from counts of masks, so no filter runs twice.

Copies are found with radix tries of whole texts, whose ends hold the smallest id. Each task
first drops copies among its own texts, so that a text that millions of documents share
travels a few times only. The others are range-partitioned by prefixes as long as it takes to
tell neighbouring texts of a sample apart, so families with a common beginning are divided too.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import permutations
from operator import methodcaller

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varda.session import materialize
from varda.sources.tables import read_table

FILTERS = "ABCDE"
#: Filters A to C: fewest words, smallest percentage of distinct words, largest percentage of capitals.
MIN_WORDS, DISTINCT_PERCENT, CAPITALS_PERCENT = 200, 50, 3
_COPY = 1 << FILTERS.index("E")

#: Bytes of text in one trie, and in one range as far as ``MAX_RANGES`` allows.
TRIE_BYTES = RANGE_BYTES = 16 << 20
MAX_RANGES = 4096
#: Texts whose order sets the bounds of the ranges. They decide who does the work, not the result.
SAMPLED_TEXTS = 10_000
#: Bytes of a text whose words are listed at once.
BLOCK_BYTES = 4 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"
_LATER_BYTES = bytes(range(0x80, 0xC0))


def failed_filters(text: bytes) -> int:
    """Bits of the filters A to D that a text in UTF-8 fails."""
    n_words, distinct, start = 0, set(), 0
    while start < len(text):
        cut = _SPACE.search(text, start + BLOCK_BYTES) if start + BLOCK_BYTES < len(text) else None
        end = cut.start() if cut else len(text)
        words = text[start:end].split()
        n_words += len(words)
        distinct.update(words)
        start = end
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _LATER_BYTES))
    failures = (
        n_words < MIN_WORDS,
        100 * len(distinct) < DISTINCT_PERCENT * n_words,
        100 * capitals > CAPITALS_PERCENT * characters,
        len(text.translate(None, _SYMBOLS)) < len(text),
    )
    return sum(failed << i for i, failed in enumerate(failures))


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of bytes at the start that two texts share."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    step = 64
    while a[low : low + step] == b[low : low + step]:
        low += step
        step *= 2
    high = min(high, low + step)
    while high - low > 1:  # the texts differ between low and high
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


class TextTrie:
    """A radix trie of whole texts; the node where a text ends holds the smallest id that has it."""

    __slots__ = ("label", "branches", "least")

    def __init__(self, label: bytes = b""):
        self.label, self.branches, self.least = label, {}, None

    def insert(self, text: bytes, doc_id: int) -> TextTrie:
        """Add a text, and return the node where it ends."""
        node, at = self, 0
        while at < len(text):
            branch = node.branches.get(text[at])
            if branch is None:
                branch = node.branches[text[at]] = TextTrie(text[at:])
                node, at = branch, len(text)
                break
            same = common_prefix(branch.label, text[at : at + len(branch.label)])
            if same < len(branch.label):
                upper = node.branches[text[at]] = TextTrie(branch.label[:same])
                branch.label = branch.label[same:]
                upper.branches[branch.label[0]] = branch
                branch = upper
            node, at = branch, at + same
        if node.least is None or doc_id < node.least:
            node.least = doc_id
        return node


def are_copies(texts: list[bytes], ids: list[int]) -> list[bool]:
    """Whether a smaller id has the same text."""
    trie = TextTrie()
    ends = [trie.insert(text, doc_id) for text, doc_id in zip(texts, ids)]
    return [end.least < doc_id for end, doc_id in zip(ends, ids)]


def range_bounds(docs: DataFrame) -> tuple[int, list[bytes]]:
    """Number of ranges for the column ``bytes``, and the prefixes at which they begin.

    A prefix is as long as it takes to tell two neighbouring texts of a sample apart.
    """
    rows = docs.count()
    sample = materialize(docs.select("bytes").sample(min(1.0, SAMPLED_TEXTS / max(rows, 1)), seed=1))
    texts, size = sample.agg(F.count("*"), F.sum(F.length("bytes"))).first()
    if not texts:
        return 1, []
    wanted = max(1, min(MAX_RANGES, -(-size * rows // texts // RANGE_BYTES)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, seen, bounds = b"", 0, []
        for batch in batches:
            for text in batch["bytes"]:
                text = text.as_py()
                if seen * wanted >= size * (len(bounds) + 1) and text != before:
                    bounds.append(text[: common_prefix(before, text) + 1])
                before, seen = text, seen + len(text)
        yield pa.RecordBatch.from_arrays([pa.array(bounds, pa.binary())], names=["bound"])

    found = sample.repartition(1).sortWithinPartitions("bytes").mapInArrow(cut, "bound binary").collect()
    return wanted, [bytes(row.bound) for row in found]


_JUDGED = "doc_id long, part string, failed int, range int, bytes binary"


def _judge(bounds, ranges: int):
    """Find each text's failures, and whether a text of the same task makes it a copy.

    Such copies are decided and travel without their text.
    """

    def rows(waiting):
        copies = are_copies([row[2] for row in waiting], [row[0] for row in waiting])
        for (doc_id, part, text), copy in zip(waiting, copies):
            failed = failed_filters(text) | copy * _COPY
            yield doc_id, part, failed, doc_id % ranges if copy else bisect_right(bounds.value, text), None if copy else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for waiting in _blocks(batches, ("doc_id", "part", "bytes"), text=2):
            yield _batch(rows(waiting), _JUDGED)

    return run


def _find_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide the texts of a range, which come in order, so that equal ones meet in one trie."""
    for waiting in _blocks(batches, ("doc_id", "part", "failed", "bytes"), text=3, together=True):
        with_text = [row for row in waiting if row[3] is not None]
        copies = are_copies([row[3] for row in with_text], [row[0] for row in with_text])
        rows = [(doc_id, part, failed | copy * _COPY) for (doc_id, part, failed, _), copy in zip(with_text, copies)]
        yield _batch(rows + [row[:3] for row in waiting if row[3] is None], "doc_id long, part string, failed int")


def _blocks(
    batches: Iterator[pa.RecordBatch], names: tuple[str, ...], text: int, together: bool = False
) -> Iterator[list[tuple]]:
    """Rows with about ``TRIE_BYTES`` of text; with ``together``, neighbours with one text are not divided."""
    waiting, size = [], 0
    for batch in batches:
        for row in zip(*(map(methodcaller("as_py"), batch[name]) for name in names)):
            if size >= TRIE_BYTES and not (together and row[text] is not None and row[text] == waiting[-1][text]):
                yield waiting
                waiting, size = [], 0
            waiting.append(row)
            size += len(row[text] or b"") + 100
    if waiting:
        yield waiting


def _batch(rows, schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields]
    )


def document_failures(docs: DataFrame) -> DataFrame:
    """The filters that each document fails, as bits from A (1) to E (16).

    ``docs`` has ``doc_id``, ``text`` and ``part``. Returns ``doc_id``, ``part`` and ``failed``
    for each row with an id. A null text counts as empty. Rows that repeat an id and its text
    are not copies of each other.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = docs.where("doc_id is not null").select("doc_id", "part", text.alias("bytes"))
    ranges, bounds = range_bounds(docs)
    shared = docs.sparkSession.sparkContext.broadcast(bounds)
    judged = docs.mapInArrow(_judge(shared, ranges), _JUDGED)
    ordered = judged.repartitionById(ranges, "range").sortWithinPartitions("bytes")
    return ordered.mapInArrow(_find_copies, "doc_id long, part string, failed int")


def _steps() -> str:
    """All steps of all orders: the filter's bit, and the bits of those that ran before it."""
    steps = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            steps.append({"filter_order": order, "step": step, "own": own, "before": before})
            before |= own
    return json.dumps(steps)


def audit_filters(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what each filter removes, finds already removed, or alone would catch, in every order.

    ``failures`` is what ``document_failures`` returns; ``labels`` has ``doc_id``, ``quality``
    and ``toxic``. Returns one row for each part, order and step:

    - ``kept``: documents left after the step; ``removed``: those that it removes
    - ``redundant``: documents that fail its filter but were removed earlier
    - ``unique_fails``: documents that fail its filter only
    - ``good_lost``, ``toxic_lost``: removed documents labelled good, and toxic
    - ``shapley``: what the filter removes, summed over all orders

    Documents without labels count as neither good nor toxic; of several labels, any counts.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    flags = [F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")]
    cells = failures.join(marks, "doc_id", "left").groupBy("part", "failed", *flags).agg(F.count("*").alias("n"))
    schema = "array<struct<filter_order:string,step:int,own:int,before:int>>"
    steps = cells.select("*", F.inline(F.from_json(F.lit(_steps()), schema)))

    def total(condition: str):
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0))

    removed = "failed & own != 0 and failed & before = 0"
    counts = steps.groupBy("part", "filter_order", "step", "own").agg(
        total("failed & (own | before) = 0").alias("kept"),
        total(removed).alias("removed"),
        total("failed & own != 0 and failed & before != 0").alias("redundant"),
        total("failed = own").alias("unique_fails"),
        total(f"good and {removed}").alias("good_lost"),
        total(f"toxic and {removed}").alias("toxic_lost"),
    )
    return counts.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def language_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit the filters over all documents, apart for each language; null languages are the part ''."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    return audit_filters(document_failures(docs), read_table(spark, base_dir, "labels"))
