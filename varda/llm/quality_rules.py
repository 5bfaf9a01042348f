"""Quality rules: text statistics, and compression bands that reject odd texts.

Repetitive text compresses far better than prose, random text hardly at all. A document is
rejected when the zstandard ratio of its whole text, or of many of its fixed chunks, lies
outside the band for texts of its length. Long texts may compress better, since the
compressor has seen more of them, so the bands widen with length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.llm.texts import TokenReader, byte_codes, count_by_row, row_of, sums_by_row, text_slices, words_by_space
from varda.sources.tables import read_table

#: Longest text in bytes, then its lowest and highest allowed ratio of raw to compressed size.
BANDS = (
    (64, 0.0, 3.0),
    (256, 0.0, 2.6),
    (1024, 1.15, 2.8),
    (4096, 1.4, 3.2),
    (16384, 1.5, 3.8),
    (float("inf"), 1.5, 4.5),
)
CHUNK_BYTES = 4096
#: Chunks that may lie outside the band for their length, as a share of a text's chunks.
ODD_CHUNKS = 0.25
LEVEL = 3

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def in_band(ratio: float, length: int) -> bool:
    """Whether a ratio is allowed for a text of ``length`` bytes."""
    low, high = next((low, high) for longest, low, high in BANDS if length <= longest)
    return low <= ratio <= high


def compression_verdict(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of chunks outside their band, and whether both pass.

    An empty text has ratio 1 and passes.
    """
    if not text:
        return 1.0, 0.0, True
    ratio = len(text) / len(compressor.compress(text))
    chunks = [text[at : at + CHUNK_BYTES] for at in range(0, len(text), CHUNK_BYTES)] if len(text) > CHUNK_BYTES else []
    odd = sum(not in_band(len(chunk) / len(compressor.compress(chunk)), len(chunk)) for chunk in chunks)
    share = odd / max(len(chunks), 1)
    return ratio, share, in_band(ratio, len(text)) and share <= ODD_CHUNKS


def _repeats(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier item of their row, and which equal any other one."""
    keys = hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_other = np.zeros((2, len(keys)), bool)
    later[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return later, any_other


class StatisticsReader:
    """Word, symbol, line and repetition counts of a slice of texts."""

    def __init__(self):
        newline = np.ones(256, np.uint8)
        newline[10] = 0
        self.words = TokenReader(words_by_space(), byte_codes(lower=False))
        self.lines = TokenReader(newline, byte_codes(lower=False))
        self.is_symbol = np.isin(np.arange(256), list(SYMBOLS))

    def __call__(self, text: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """One column for each of ``COUNTS``."""
        start, end, first = self.words.bounds(text, rows)
        words, row = self.words.hashes(text, start, end), row_of(first)
        covered = np.zeros(len(words) + 1, np.int64)
        if len(words) >= WINDOW:
            windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
            for at in range(WINDOW):
                windows = windows * np.uint64(0x2545F4914F6CDD1D) + words[at : at + len(windows)]
            inside = np.flatnonzero(row[: len(windows)] == row[WINDOW - 1 :])
            repeated = inside[_repeats(windows[inside], row[inside])[1]]
            covered[repeated] += 1
            np.subtract.at(covered, repeated + WINDOW, 1)
        begin, stop, first_line = self.lines.bounds(text, rows)
        filled = np.searchsorted(start, stop) > np.searchsorted(start, begin)  # lines with a word
        in_word = self.words.classes[text].astype(bool)
        again = _repeats(self.lines.hashes(text, begin, stop), row_of(first_line))[0]
        return np.column_stack(
            [
                np.diff(first),
                count_by_row(in_word & (text & 0xC0 != 0x80), rows),
                count_by_row(self.is_symbol[text], rows),
                sums_by_row(again & filled, first_line),
                sums_by_row(np.cumsum(covered[:-1]) > 0, first),
            ]
        ).astype(np.int64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read, compressor = StatisticsReader(), zstandard.ZstdCompressor(level=LEVEL)
    for batch in batches:
        for rows, text, bounds in text_slices(batch["text"]):
            counts = read(text, bounds)
            verdicts = [compression_verdict(text[a:b].tobytes(), compressor) for a, b in zip(bounds, bounds[1:])]
            part = batch.slice(rows.start, rows.stop - rows.start)
            added = {name: pa.array(values) for name, values in zip(COUNTS, counts.T)}
            added |= {name: pa.array(values) for name, values in zip(("ratio", "odd_chunks", "in_band"), zip(*verdicts))}
            yield pa.RecordBatch.from_arrays([*part.columns, *added.values()], names=[*part.schema.names, *added])


def with_quality_rules(docs: DataFrame) -> DataFrame:
    """Add text statistics and the verdict of the rules to rows with a ``text``.

    Adds the columns of ``COUNTS``, ``ratio``, ``odd_chunks``, ``in_band``, ``base_failed``
    (under 10 words, or over a fifth of the words in repeated five-word windows) and ``kept``
    (neither fault). Input columns of these names are replaced, others pass through. Null
    and empty texts have no words and fail.
    """
    types = dict.fromkeys(COUNTS, "long") | {"ratio": "double", "odd_chunks": "double", "in_band": "boolean"}
    docs = docs.drop(*types, "base_failed", "kept")
    schema = docs.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in types.items())).schema
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        docs.mapInArrow(_measure, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("in_band"))
    )


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document, without its text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return with_quality_rules(docs).drop("text")
