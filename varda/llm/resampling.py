"""Quality classifier by importance resampling of hashed n-gram models.

Two generative models over hashed n-grams are counted: one from documents known to be good
(the target), one from the whole raw corpus. A document's weight is the log ratio of its
probabilities under the two. Adding Gumbel noise to the weights and keeping the k largest
sums draws k documents without replacement, in proportion to their weights.

The k largest are found by one global threshold, so no rank or list of documents is
gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.llm.texts import TokenReader, byte_codes, mix, row_of, sums_by_row, text_slices, words_and_marks
from varda.session import materialize
from varda.sources.tables import read_table

BUCKET_BITS = 16
#: Documents that the target model is counted on, at most; chosen by a hash of their id.
TARGET_ROWS = 20_000
#: Target tokens added to every bucket, and as large a share of the raw ones: a bucket seen a
#: few times only says little, whether or not one of them was in the target.
SMOOTHING = 20.0
#: Added to each log ratio: texts outside the target sample lose about this much on every
#: n-gram only because the model has not seen them.
ALLOWANCE = 0.05
#: A document leaves the default sample size once the raw model makes it e^5 times likelier.
EVIDENCE = 5.0
#: Bits of the sortable form of a weight that each pass of the threshold search settles.
DIGIT_BITS = 16


def _ngram_reader() -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Buckets of single tokens and pairs in token order, with each row's first position.

    Tokens are lower-cased words and runs of punctuation. A token equal to the one before it
    is read as one shared repeat mark, so that endless repetition looks alike in any words.
    """
    tokens = TokenReader(words_and_marks(), byte_codes(lower=True))

    def read(text, rows):
        start, end, first = tokens.bounds(text, rows)
        if not len(start):
            return np.zeros(0, np.int64), 2 * first
        words, row = tokens.hashes(text, start, end), row_of(first)
        before = np.concatenate([[np.uint64(0)], words[:-1]])
        before[np.concatenate([[True], row[1:] != row[:-1]])] = 0
        words = np.where(words == before, np.uint64(1), words)
        grams = np.column_stack([mix(words), mix(before * np.uint64(0x2545F4914F6CDD1D) + words)]).ravel()
        return (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), 2 * first

    return read


def ngram_log_ratios(docs: DataFrame, is_target: Column) -> np.ndarray:
    """Log of target over raw probability for each hash bucket, counted over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, raw, target = _ngram_reader(), *np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for rows, text, bounds in text_slices(batch["text"]):
                buckets, first = read(text, bounds)
                raw += np.bincount(buckets, minlength=len(raw))
                good = batch["target"].to_numpy(zero_copy_only=False)[rows]
                target += np.bincount(buckets[np.repeat(good, np.diff(first))], minlength=len(raw))
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen, pa.int32()), pa.array(raw[seen]), pa.array(target[seen])], names=["bucket", "raw", "target"]
        )

    counts = (
        docs.select("text", F.coalesce(is_target, F.lit(False)).alias("target"))
        .mapInArrow(count, "bucket int, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()  # one row for each bucket, 65,536 at most
    )
    target, raw = np.zeros((2, 1 << BUCKET_BITS))
    target[counts["bucket"].to_numpy()] = counts["target"].to_numpy()
    raw[counts["bucket"].to_numpy()] = counts["raw"].to_numpy()
    scale = target.sum() / max(raw.sum(), 1)
    return np.log(target + SMOOTHING) - np.log(raw * scale + SMOOTHING) + ALLOWANCE


def with_importance(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``log_weight``: how much likelier the target model makes the whole text.

    Null and empty texts weigh 0. Other columns pass through.
    """
    docs = docs.drop("log_weight")
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, ratios = _ngram_reader(), shared.value
        for batch in batches:
            for rows, text, bounds in text_slices(batch["text"]):
                buckets, first = read(text, bounds)
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(sums_by_row(ratios[buckets], first))],
                    names=[*part.schema.names, "log_weight"],
                )

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias("log_weight")).schema)


def gumbel_key(seed: int = 0) -> Column:
    """``log_weight`` plus Gumbel noise that depends on ``doc_id`` and the seed alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.col("log_weight") - F.log(-F.log(uniform))


def top_k_threshold(keys: DataFrame, k: int) -> float:
    """The k-th largest value of the column ``key``, exactly.

    Doubles are mapped to integers of the same order. Each pass counts the values by their
    next 16 bits, and the driver sees one count for each such digit, never the values.
    """
    if k <= 0:
        return float("inf")
    digits = 1 << DIGIT_BITS

    def count(prefix: int, shift: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(digits, np.int64)
            for batch in batches:
                ranks = _ordered_bits(batch["key"].to_numpy())
                if shift < 64 - DIGIT_BITS:
                    ranks = ranks[ranks >> np.uint64(shift + DIGIT_BITS) == np.uint64(prefix)]
                found += np.bincount((ranks >> np.uint64(shift)).astype(np.int64) & (digits - 1), minlength=digits)
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], names=["digit", "n"])

        counts = keys.mapInArrow(run, "digit long, n long").groupBy("digit").agg(F.sum("n").alias("n")).toArrow()
        found = np.zeros(digits, np.int64)
        found[counts["digit"].to_numpy()] = counts["n"].to_numpy()
        return found

    prefix = 0
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        at_least = np.cumsum(count(prefix, shift)[::-1])[::-1]
        if k > at_least[0]:
            return float("-inf")
        digit = int(np.flatnonzero(at_least >= k)[-1])
        k -= int(at_least[digit + 1]) if digit + 1 < digits else 0
        prefix = prefix << DIGIT_BITS | digit
    bits = prefix ^ (1 << 63) if prefix >> 63 else prefix ^ ((1 << 64) - 1)
    return float(np.uint64(bits).view(np.float64))


def _ordered_bits(values: np.ndarray) -> np.ndarray:
    bits = values.view(np.uint64)
    return np.where(bits >> np.uint64(63) == 1, ~bits, bits | np.uint64(1 << 63))


def fit_sampler(docs: DataFrame, good: DataFrame, k: int | None = None, seed: int = 0) -> tuple[np.ndarray, float]:
    """Log ratios and the threshold of the Gumbel top-k sample of ``docs``.

    ``good`` holds the ``doc_id`` of known good documents. Without ``k``, the sample has as
    many documents as the target model explains about as well as the raw model, or better.
    Without good documents both models say the same, and every document is drawn.
    """
    order = F.xxhash64("doc_id")
    chosen = good.select("doc_id").where("doc_id is not null").orderBy(order, "doc_id").limit(TARGET_ROWS)
    marked = docs.select("doc_id", "text").join(
        F.broadcast(chosen.distinct().withColumn("_good", F.lit(True))), "doc_id", "left"  # at most TARGET_ROWS rows
    )
    if not chosen.head(1):
        return np.zeros(1 << BUCKET_BITS), float("-inf")
    log_ratios = ngram_log_ratios(marked, F.col("_good"))
    weighed = with_importance(docs.select("doc_id", "text"), log_ratios)
    keys = materialize(weighed.select("log_weight", gumbel_key(seed).alias("key")))
    if k is None:
        k = keys.where(F.col("log_weight") >= -EVIDENCE).count()
    return log_ratios, top_k_threshold(keys.select("key"), k)


def resample(docs: DataFrame, log_ratios: np.ndarray, threshold: float, seed: int = 0) -> DataFrame:
    """Add ``log_weight`` and ``kept``: whether the fitted sample holds the document.

    Rows that tie at the threshold, such as repeated rows, are kept together.
    """
    return with_importance(docs, log_ratios).withColumn("kept", gumbel_key(seed) >= F.lit(threshold))


def quality_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weigh every document by its likeness to documents labelled good, and draw the sample.

    Returns ``doc_id``, ``log_weight`` and ``kept``.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    log_ratios, threshold = fit_sampler(docs, read_table(spark, base_dir, "labels").where("quality = 1"))
    return resample(docs, log_ratios, threshold).select("doc_id", "log_weight", "kept")
