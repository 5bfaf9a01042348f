"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Training reads a bounded sample of labelled documents. Per-coordinate learning rates let a
rare insult move its own weight quickly, and the L1 term leaves every other weight at zero,
so the model is a short list of buckets that travels to all tasks. Scoring reads each whole
text once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.llm.texts import TokenReader, byte_codes, letter_runs, mix, row_of, text_slices
from varda.sources.tables import read_table

#: Hash buckets of the features; a weight vector of this length is the largest model. Single
#: words use the lower half, pairs the upper one.
BUCKET_BITS = 20
#: Labelled documents a model is fitted on, at most; chosen by a hash of their id.
TRAINING_ROWS = 10_000
EPOCHS = 8
#: Learning rate of the weights, and how fast it falls as a feature recurs.
ALPHA, BETA = 4.0, 1.0
#: L1 penalty of a word and of a pair: a pair has to tell more than its words do.
L1_WORD, L1_PAIR = 4.0, 16.0
#: Scores from here on count as toxic.
THRESHOLD = 0.7


class FeatureReader:
    """Buckets of the words, neighbouring word pairs and pairs with one word between them."""

    def __init__(self):
        self.tokens = TokenReader(letter_runs(), byte_codes(lower=True))

    def __call__(self, text: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, end, first = self.tokens.bounds(text, rows)
        words, row = self.tokens.hashes(text, start, end), row_of(first)
        grams, owners = [words], [row]
        for gap, salt in ((1, 0x2545F4914F6CDD1D), (2, 0x9FB21C651E98DF25)):
            same = row[gap:] == row[:-gap]
            grams.append(mix(words[:-gap][same] * np.uint64(salt) + words[gap:][same]))
            owners.append(row[gap:][same])
        buckets = (np.concatenate(grams) >> np.uint64(65 - BUCKET_BITS)).astype(np.int64)
        buckets[len(words) :] += 1 << (BUCKET_BITS - 1)
        return buckets, np.concatenate(owners)


def _distinct(buckets: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket once for each row, rows in order."""
    keys = np.unique(owners << BUCKET_BITS | buckets)
    return keys & ((1 << BUCKET_BITS) - 1), keys >> BUCKET_BITS


def _training_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read = FeatureReader()
    for batch in batches:
        for rows, text, bounds in text_slices(batch["text"]):
            buckets, owners = _distinct(*read(text, bounds))
            cuts = np.searchsorted(owners, np.arange(len(bounds)))
            features = pa.ListArray.from_arrays(cuts.astype(np.int32), buckets.astype(np.int32))
            part = batch.slice(rows.start, rows.stop - rows.start)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["toxic"], features], names=["doc_id", "toxic", "features"]
            )


def ftrl_weights(examples: list[np.ndarray], labels: list[int], epochs: int = EPOCHS) -> np.ndarray:
    """Weights of a logistic regression with binary features, fitted example by example."""
    size = 1 << BUCKET_BITS
    z, n = np.zeros(size), np.zeros(size)
    penalty = np.repeat([L1_WORD, L1_PAIR], size // 2)

    def weights(at):
        z_at, l1 = z[at], penalty[at]
        shrunk = (np.sign(z_at) * l1 - z_at) * ALPHA / (BETA + np.sqrt(n[at]))
        return np.where(np.abs(z_at) <= l1, 0.0, shrunk)

    for _ in range(epochs):
        for at, label in zip(examples, labels):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA
            z[at] += error - rate * w
            n[at] += error * error
    return weights(np.arange(size))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filled = [batch for batch in batches if len(batch)]
    if not filled:
        return
    table = pa.Table.from_batches(filled)
    bias = np.zeros(1, np.int64)  # bucket 0 is in every example
    examples = [np.union1d(bias, x) for x in (f.values.to_numpy() for f in table["features"])]
    weights = ftrl_weights(examples, table["toxic"].to_pylist())
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(weights[used])], names=["bucket", "weight"])


def train(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Fit the classifier on up to ``sample`` labelled rows of ``docs`` (``doc_id``, ``text``).

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1). Rows with a null id or label are not
    used. Returns the buckets with a non-zero weight, and these weights; without labelled
    rows there are none, and every text scores 0.5.
    """
    order = F.xxhash64("doc_id")
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(order, "doc_id", "toxic")
        .limit(sample)
        .dropDuplicates(["doc_id"])
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most ``sample`` rows
        .mapInArrow(_training_features, "doc_id long, toxic int, features array<int>")
        .orderBy(order, "doc_id")
        .limit(sample)
    )
    model = rows.coalesce(1).mapInArrow(_fit, "bucket int, weight double").toArrow()
    return {name: model[name].to_numpy() for name in ("bucket", "weight")}


def score(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a text is toxic, to rows with a ``text``.

    Other columns pass through; a column named ``score`` is replaced. Null and empty texts
    score as the model's bias says.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BUCKET_BITS)
        weights[shared.value["bucket"]] = shared.value["weight"]
        bias, weights[0] = weights[0], 0.0
        read = FeatureReader()
        for batch in batches:
            for rows, text, bounds in text_slices(batch["text"]):
                buckets, owners = read(text, bounds)
                known = weights[buckets] != 0
                buckets, owners = _distinct(buckets[known], owners[known])
                total = bias + np.bincount(owners, weights[buckets], len(bounds) - 1)
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))],
                    names=[*part.schema.names, "score"],
                )

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias("score")).schema)


def _in_training(part: int = 1, of: int = 3):
    """Rows labels may be learned from; the others are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % of != part


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learned from two thirds of the ids.

    Returns ``doc_id``, ``held_out`` (true for ids whose labels were not used), ``score``
    (higher: toxic more likely) and ``predicted`` (1 from a score of 0.7 on).
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, base_dir, "labels").where(_in_training()))
    return score(docs, model).select(
        "doc_id",
        (~_in_training()).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
