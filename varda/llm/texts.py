"""Vectorized reading of whole texts inside tasks: Arrow slices, tokens and their 64-bit hashes.

A text column is read as one run of UTF-8 bytes. A table gives each byte a class; a token is
a longest run of bytes of one non-zero class. Prefix sums of a polynomial give every token's
hash without a loop over tokens. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is taken whole.
SLICE_BYTES = 2 << 20
#: Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def words_by_space() -> np.ndarray:
    """Byte classes for words that only ASCII white space separates."""
    classes = np.ones(256, np.uint8)
    classes[list(ASCII_SPACE)] = 0
    return classes


def letter_runs() -> np.ndarray:
    """Byte classes for runs of letters, digits and non-ASCII characters; all else separates."""
    classes = np.zeros(256, np.uint8)
    classes[[b for b in range(256) if b >= 0x80 or chr(b).isalnum()]] = 1
    return classes


def words_and_marks() -> np.ndarray:
    """Byte classes for runs of letters and digits, and runs of punctuation."""
    classes = letter_runs() * 2
    classes[(classes == 0) & (words_by_space() == 1)] = 1
    return classes


def byte_codes(lower: bool, seed: int = 11) -> np.ndarray:
    """A random 64-bit number for each byte; with ``lower``, A-Z get those of a-z."""
    codes = np.random.default_rng(seed).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Split a text column into slices of at most ``limit`` bytes, or one longer text.

    Yields the rows, their bytes, and the bounds of each row in these bytes.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        stop = min(stop, len(column))
        yield slice(row, stop), data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


class TokenReader:
    """Finds the tokens of a slice of texts: their row, bounds and hash."""

    def __init__(self, classes: np.ndarray, codes: np.ndarray):
        self.classes, self.codes = classes, codes
        steps = np.full((2, SLICE_BYTES + 1), [[_BASE], [_BASE_INVERSE]], np.uint64)
        steps[:, 0] = 1
        self.powers, self.inverses = np.multiply.accumulate(steps, axis=1)

    def bounds(self, text: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each token, and the number of the first token of each row."""
        kind = self.classes[text]
        change = np.ones(len(text) + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
        change[rows] = True
        edges = np.flatnonzero(change)
        start, end = edges[:-1], edges[1:]
        inside = kind[start] != 0
        start, end = start[inside], end[inside]
        return start, end, np.searchsorted(start, rows)

    def hashes(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; starts and ends rise.

        The prefix sums of a long text are worked out slice by slice, and only those at the
        ends of spans are kept.
        """
        if len(text) > SLICE_BYTES:
            from_start, inverses = self._sums_at(text, start)
            return mix((self._sums_at(text, end)[0] - from_start) * inverses)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.codes[text] * self.powers[: len(text)], out=sums[1:])
        return mix((sums[end] - sums[start]) * self.inverses[start])

    def _sums_at(self, text: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The prefix sum and the inverse power at each of some rising places of a long text."""
        found, inverses = np.zeros((2, len(places)), np.uint64)
        before, power, inverse = np.uint64(0), self.powers[:1], self.inverses[:1]
        for low in range(0, len(text), SLICE_BYTES):
            part = text[low : low + SLICE_BYTES]
            sums = np.full(len(part) + 1, before)
            sums[1:] += np.cumsum(self.codes[part] * self.powers[: len(part)] * power, dtype=np.uint64)
            own = slice(*np.searchsorted(places, [low, low + len(part) + 1]))
            found[own], inverses[own] = sums[places[own] - low], self.inverses[places[own] - low] * inverse
            before, power, inverse = sums[-1], power * self.powers[SLICE_BYTES], inverse * self.inverses[SLICE_BYTES]
        return found, inverses


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of each token, from the number of the first token of each row."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sums_by_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum the tokens' values for each row; rows without tokens get 0."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def count_by_row(marked: np.ndarray, rows: np.ndarray) -> list[int]:
    """How many bytes of each row are marked; unlike sums, this takes no memory for each byte."""
    return [np.count_nonzero(marked[a:b]) for a, b in zip(rows, rows[1:])]
