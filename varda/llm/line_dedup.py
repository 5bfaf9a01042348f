"""Finds lines that several documents share, and keeps each in one document only.

1. Every line becomes two 64-bit hashes with its document and position; texts stay behind.
2. These rows are range-partitioned and sorted by hash, document and position. The first
   document of each hash keeps its lines, and later ones lose theirs.
3. A hash may go on from one partition into the next, so that a very common line is spread
   over many tasks. The first hash of a partition is decided last, from one small table of
   what each partition begins and ends with.

The result is one compressed bitmap for each document that loses lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, compress, repeat
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.session import materialize
from varda.sources.tables import read_table

#: Shorter lines are never dropped.
MIN_CHARACTERS = 10

_WHITE_SPACE = " \t\n\v\f\r"
_FOUND = "doc_id long, text_hash long, line int, hash_a long, hash_b long"


def _text_hash():
    """Tells apart rows that share an id but not a text."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def line_hashes(docs: DataFrame) -> DataFrame:
    """Hashes of all lines that are long enough, without white space at both ends and with A-Z lower-cased."""
    lines = docs.where("doc_id is not null").select(
        "doc_id", _text_hash().alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "value")
    )
    stripped = F.btrim("value", F.lit(_WHITE_SPACE))
    lines = lines.select("doc_id", "text_hash", "line", stripped.alias("key")).where(F.length("key") >= MIN_CHARACTERS)
    ascii_only = F.octet_length("key") == F.length("key")
    key = F.when(ascii_only, F.lower("key")).otherwise(F.translate("key", ascii_uppercase, ascii_lowercase))
    return lines.select(
        "doc_id", "text_hash", "line", F.xxhash64(key).alias("hash_a"), F.xxhash64(F.lit(1), key).alias("hash_b")
    )


def _later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of a sorted partition that an earlier document has; these come without hashes.

    Where the first document of the partition's first hash has it, an earlier partition may
    know a still earlier one. Such lines come with their hashes, and so does the first
    document of the last hash, without a line.
    """
    names = ["doc_id", "text_hash", "line", "hash_a", "hash_b"]
    last, first_doc, at_start = None, 0, True
    for batch in batches:
        if not len(batch):
            continue
        doc, a, b = (batch[name].to_numpy() for name in ("doc_id", "hash_a", "hash_b"))
        new = np.ones(len(batch), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        new[0] = last != (a[0], b[0])
        hashes = np.cumsum(new)
        first = np.concatenate([[first_doc], doc[new]])[hashes]
        at_start = at_start and (last is None or not new[0])
        open_ = (hashes == hashes[0]) & at_start
        at_start = bool(open_.all())
        last, first_doc = (a[-1], b[-1]), first[-1]
        later = doc != first
        rows = np.flatnonzero(later | open_)
        columns = [batch[name].take(pa.array(rows)) for name in ("doc_id", "text_hash", "line")]
        columns += [pa.array(values[rows], mask=later[rows]) for values in (a, b)]
        yield pa.RecordBatch.from_arrays(columns, names=names)
    if last:
        values = pa.array([first_doc]), pa.array([0]), pa.array([None], pa.int32()), pa.array([last[0]]), pa.array([last[1]])
        yield pa.RecordBatch.from_arrays(list(values), names=names)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for lines in batch["lines"]:
            lines = lines.values.to_numpy()
            bits = np.ones((lines.max() // 8 + 1) * 8, bool)
            bits[lines] = False
            keep.append(zlib.compress(np.packbits(bits).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(keep, pa.binary())], names=["doc_id", "text_hash", "keep"]
        )


def shared_lines(docs: DataFrame) -> DataFrame:
    """Find the lines of ``text`` that a document with a smaller ``doc_id`` has too.

    Lines are equal if they differ only in white space at their ends and in the case of A-Z.
    Returns ``doc_id``, ``text_hash`` and ``keep`` for each document that loses lines: one bit
    for each line, 0 for lost ones, compressed with zlib. Lines after the last bit stay. Null
    and empty texts lose nothing, and neither do rows without an id. Repeated rows get the
    same bitmap; ``text_hash`` tells apart different texts with one id.
    """
    order = ["hash_a", "hash_b", "doc_id"]
    ranges = line_hashes(docs).repartitionByRange(*order).sortWithinPartitions(*order, "line")
    found = materialize(ranges.mapInArrow(_later_lines, _FOUND))
    open_ = found.where("hash_a is not null")
    first = open_.groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("first_doc"))
    late = open_.where("line is not null").join(first, ["hash_a", "hash_b"]).where("doc_id > first_doc")
    lost = found.where("hash_a is null").select("doc_id", "text_hash", "line")
    lost = lost.union(late.select("doc_id", "text_hash", "line"))
    lost = lost.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines"))
    return lost.mapInArrow(_bitmaps, "doc_id long, text_hash long, keep binary")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, dropped = [], [], []
        for text, keep in zip(batch["text"], batch["keep"]):
            text = text.as_py()
            total, lost = (text or "").count("\n") + 1, 0
            if keep.is_valid:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))
                lines = list(compress(text.split("\n"), chain(bits.tolist(), repeat(1))))
                text, lost = "\n".join(lines), total - len(lines)
            texts.append(text)
            counts.append(total)
            dropped.append(lost)
        new = {
            "text": pa.array(texts, pa.string()),
            "n_lines": pa.array(counts, pa.int64()),
            "n_dropped": pa.array(dropped, pa.int64()),
        }
        names = [name for name in batch.schema.names if name != "keep"]
        yield pa.RecordBatch.from_arrays([new.get(name, batch[name]) for name in names], names=names)


def drop_shared_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply the bitmaps of ``shared_lines`` to the same documents.

    ``text`` keeps its other lines. ``n_lines`` counts the lines before, ``n_dropped`` the lost
    ones; columns of these names are replaced. A null text stays null and counts as one line.
    """
    marks = bitmaps.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "keep")
    docs = docs.drop("n_lines", "n_dropped", "keep")
    joined = docs.join(marks, (F.col("doc_id") == F.col("_id")) & (_text_hash() == F.col("_hash")), "left")
    joined = joined.drop("_id", "_hash").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")})
    return joined.mapInArrow(_apply, joined.drop("keep").schema)


def document_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop shared lines from all documents, and return a digest of each text that is left."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    kept = drop_shared_lines(docs, shared_lines(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
