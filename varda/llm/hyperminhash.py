"""HyperMinHash signatures of word-shingle sets: compact minima that keep their order of size.

One hash deals each shingle to a register and gives it a value there; the register holds its
smallest value, as the number of leading zeros and the bits that follow. A text with few
shingles leaves registers empty. Its shingles then walk on, one register a round, until every
register is filled. Two sets of Jaccard similarity J agree in a register with probability J,
plus a small chance that different minima look alike.
"""

from __future__ import annotations

import numpy as np

from varda.llm.texts import TokenReader, byte_codes, mix, row_of, words_by_space

#: Bands of registers that must agree in full to make two sets candidates. At a similarity of
#: 0.8, one pair in 300,000 agrees in none.
BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: Places that shingles are dealt to: the next prime, so that any walk with equal steps visits all.
PLACES = 163

_EMPTY = np.uint64(2**64 - 1)


def compress(minima: np.ndarray) -> np.ndarray:
    """Registers of 16 bits: leading zeros, then the bits after the leading one."""
    zeros = 63 - np.floor(np.log2(np.maximum(minima, np.uint64(1)).astype(np.float64))).astype(np.int64)
    zeros = np.clip(zeros, 0, 63)
    after = (minima << (zeros + 1).clip(max=63).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << MANTISSA_BITS | after.astype(np.int64)).astype(np.uint16)


class ShingleReader:
    """Distinct shingles of each text of a slice, as hashes.

    A to Z are lower-cased, and ASCII white space separates the words. A text with fewer
    words than a shingle has one shingle of all its words.
    """

    def __init__(self, words: int = 2):
        self.width = words
        self.tokens = TokenReader(words_by_space(), byte_codes(lower=True))

    def __call__(self, text: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shingles row by row, and the number of the first one of each row."""
        start, end, first = self.tokens.bounds(text, rows)
        words, row, counts = self.tokens.hashes(text, start, end), row_of(first), np.diff(first)
        shingles = np.zeros(len(words), np.uint64)
        for at in range(min(self.width, len(words))):
            inside = np.concatenate([row[at:] == row[: len(row) - at], np.zeros(at, bool)])
            following = np.concatenate([words[at:], np.zeros(at, np.uint64)])
            shingles = np.where(inside, mix(shingles * np.uint64(0x2545F4914F6CDD1D) + following), shingles)
        place = np.arange(len(words)) - first[row]
        whole = (place + self.width <= counts[row]) | (place == 0)
        shingles, row = shingles[whole], row[whole]
        order = np.lexsort((shingles, row))
        shingles, row = shingles[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
        return shingles[new], np.searchsorted(row[new], np.arange(len(rows)))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of registers for each text; texts without shingles have zeros."""
    texts, row = len(first) - 1, row_of(first)
    minima = np.full(texts * PLACES, _EMPTY)
    place = (shingles >> np.uint64(32)).astype(np.int64) % PLACES
    step = (shingles & np.uint64(0xFFFFFFFF)).astype(np.int64) % (PLACES - 1) + 1
    for salt in range(PLACES):
        at = row * PLACES + place
        empty = minima[at] == _EMPTY
        np.minimum.at(minima, at[empty], mix(shingles[empty] + np.uint64(salt)))
        if salt & (salt + 1) == 0:  # texts that are done leave after 1, 2, 4, 8... rounds
            going = (minima.reshape(texts, PLACES)[:, :REGISTERS] == _EMPTY).any(axis=1)[row]
            shingles, row, place, step = shingles[going], row[going], place[going], step[going]
        if not len(row):
            break
        place = (place + step) % PLACES
    registers = compress(minima.reshape(texts, PLACES)[:, :REGISTERS])
    registers[np.diff(first) == 0] = 0
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature; the band's number is part of it."""
    bands = registers.reshape(len(registers), BANDS, BAND_REGISTERS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for at in range(BAND_REGISTERS):
        keys = mix(keys * np.uint64(0x9FB21C651E98DF25) + bands[:, :, at])
    return keys.view(np.int64)


def chance_agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How likely the minima of different shingles look alike, for sets of sizes ``a`` and ``b``.

    The smallest of k values between 0 and 1 has density k (1 - x)^(k - 1). The product of both
    densities is integrated over each number of leading zeros, where registers tell apart
    values that lie 2^-MANTISSA_BITS of its range from each other.
    """
    k = [size / PLACES / -np.expm1(-size / PLACES) for size in (np.maximum(a, 1), np.maximum(b, 1))]
    power, low = (k[0] + k[1] - 1)[..., None], 0.5 ** np.arange(1, 50)
    inside = ((1 - low) ** power - (1 - 2 * low) ** power) * low
    return 2.0**-MANTISSA_BITS * k[0] * k[1] / power[..., 0] * inside.sum(axis=-1)


def estimate_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Estimated similarity of the signatures in the same rows, corrected for chance agreement."""
    chance = chance_agreement(size_a, size_b)
    return np.clip((np.mean(a == b, axis=-1) - chance) / (1 - chance), 0, 1)
