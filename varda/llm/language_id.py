"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Rotating these vectors by their place and
multiplying them binds three letters into a trigram vector; adding the trigram vectors of a
text bundles them into its profile. Trigram vectors are nearly orthogonal, so the cosine of
a text's profile and a language's prototype measures how alike their trigrams are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.llm.texts import text_slices
from varda.sources.tables import read_table

DIMENSIONS = 1024
#: Symbols: 0 between words, 1-26 for a-z, the rest shared by all other letters.
SYMBOL_BITS = 6
TRIGRAMS = 1 << (3 * SYMBOL_BITS)
UNDETERMINED = "und"


def letter_symbols() -> np.ndarray:
    """The symbol of every Unicode code point, upper and lower case alike."""
    symbols = np.zeros(0x110000, np.uint8)
    others = (1 << SYMBOL_BITS) - 27
    for point in range(len(symbols)):
        if chr(point).isalpha():
            low = ord(chr(point).lower()[0])
            symbols[point] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % (1 << 32) % others
    return symbols


def letter_vectors(seed: int = 5) -> np.ndarray:
    """For each place in a trigram, the rotated vectors of all symbols."""
    base = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (1 << SYMBOL_BITS, DIMENSIONS))
    return np.stack([np.roll(base, shift, axis=1) for shift in (2, 1, 0)])


def bind(trigrams: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The vector of each trigram."""
    mask = (1 << SYMBOL_BITS) - 1
    first, second = trigrams >> 2 * SYMBOL_BITS, trigrams >> SYMBOL_BITS & mask
    return letters[0][first] * letters[1][second] * letters[2][trigrams & mask]


def _trigrams(text: np.ndarray, rows: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trigrams of a slice of texts, and the row of each; white space and marks count once."""
    begins = np.concatenate([[0], np.cumsum(text & 0xC0 != 0x80)])
    points = np.frombuffer(str(text, "utf-8").encode("utf-32-le"), np.uint32)
    found, bounds = symbols[points], begins[rows]
    used = found != 0
    used[1:] |= found[:-1] != 0
    starts = bounds[:-1][bounds[:-1] < len(found)]
    used[starts] = found[starts] != 0  # the text before does not count
    kept = np.concatenate([[0], np.cumsum(used)])[bounds]
    found = found[used].astype(np.int32)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(kept))
    grams = found[:-2] << 2 * SYMBOL_BITS | found[1:-1] << SYMBOL_BITS | found[2:]
    same = row[:-2] == row[2:]
    return grams[same], row[2:][same]


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Bundle all texts of each language in ``docs`` (``text``, ``lang``) into its prototype.

    Rows without a language are not used. Returns the languages in order and one unit
    vector for each. Tasks count trigrams, so only these counts are shuffled.
    """
    symbols = docs.sparkSession.sparkContext.broadcast(letter_symbols())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch["lang"].dictionary_encode()
            languages, codes = names.dictionary.to_pylist(), names.indices.to_numpy()
            for rows, text, bounds in text_slices(batch["text"]):
                grams, row = _trigrams(text, bounds, symbols.value)
                language = codes[rows][row]
                for code in np.unique(language):
                    total = totals.setdefault(languages[code], np.zeros(TRIGRAMS, np.int64))
                    total += np.bincount(grams[language == code], minlength=TRIGRAMS)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen])],
                names=["lang", "trigram", "n"],
            )

    counts = (
        docs.where("lang is not null")
        .select("text", "lang")
        .mapInArrow(count, "lang string, trigram int, n long")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # the distinct trigrams of each language, 262,144 at most
    )
    languages = sorted(counts["lang"].unique())
    letters, prototypes = letter_vectors(), np.zeros((len(languages), DIMENSIONS))
    for prototype, name in zip(prototypes, languages):
        own = counts[counts["lang"] == name]
        for at in range(0, len(own), 4096):
            part = own.iloc[at : at + 4096]
            prototype += part["n"].to_numpy(float) @ bind(part["trigram"].to_numpy(), letters)
        prototype /= np.linalg.norm(prototype) or 1
    return languages, prototypes


def identify(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 to 1) to rows with a ``text``.

    Texts that are null or have no letter get ``und`` and 0. A text too short for a trigram,
    and any text if there are no prototypes, gets the first language (or ``und``) and 0.
    Other columns pass through.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast((letter_symbols(), prototypes.astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, known = shared.value
        letters = letter_vectors()
        vectors, slot = np.zeros((1024, DIMENSIONS), np.int8), np.full(TRIGRAMS, -1, np.int32)
        filled = 0
        for batch in batches:
            names, scores = [], []
            for _, text, bounds in text_slices(batch["text"]):
                grams, row = _trigrams(text, bounds, symbols)
                keys, counts = np.unique(row << 3 * SYMBOL_BITS | grams, return_counts=True)
                grams, row = keys & (TRIGRAMS - 1), keys >> 3 * SYMBOL_BITS
                new = np.unique(grams[slot[grams] < 0])
                while filled + len(new) > len(vectors):
                    vectors = np.concatenate([vectors, np.zeros_like(vectors)])
                vectors[filled : filled + len(new)] = bind(new, letters)
                slot[new] = np.arange(filled, filled + len(new))
                filled += len(new)
                cuts = np.searchsorted(row, np.arange(len(bounds)))
                counts, at = counts.astype(np.float32), slot[grams]
                for begin, end, first, last in zip(cuts, cuts[1:], bounds, bounds[1:]):
                    profile = counts[begin:end] @ vectors[at[begin:end]].astype(np.float32)
                    size = float(np.linalg.norm(profile))
                    cosines = known @ profile / size if size else np.zeros(len(known))
                    has_letter = end > begin or any(map(str.isalpha, str(text[first:last], "utf-8")))
                    best = int(np.argmax(cosines)) if len(known) and has_letter else -1
                    names.append(languages[best] if best >= 0 else UNDETERMINED)
                    scores.append(min(max(float(cosines[best]), 0.0), 1.0) if best >= 0 else 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(run, docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language with prototypes learned from three quarters of the ids.

    Returns ``doc_id``, ``held_out`` (true for ids not learned from), ``lang_pred`` and
    ``score``.
    """
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    languages, prototypes = train(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text"), languages, prototypes)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
