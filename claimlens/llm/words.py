"""Vectorised hashing of words and word shingles, read straight from Arrow string buffers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer document is hashed in one piece.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C13
_MASK = (1 << 64) - 1
_WHITE_SPACE = [0x20, *range(0x09, 0x0E)]


class Words(NamedTuple):
    """Word hashes of consecutive rows; the words of row i are hashes[bounds[i]:bounds[i + 1]]."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word, counted from first_row."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class Alphabet:
    """What counts as a separator, and a random value for every other byte."""

    def __init__(self, fold: bool = False) -> None:
        values = np.random.default_rng(20_240).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.separator = np.zeros(256, bool)
        self.separator[_WHITE_SPACE] = True
        if fold:
            values[65:91] = values[97:123]
            self.separator[[b for b in range(128) if not chr(b).isalnum()]] = True
        self.values = np.where(self.separator, np.uint64(0), values)


#: Words are maximal runs without ASCII white space, unchanged.
EXACT = Alphabet()
#: ASCII letters in lower case; ASCII punctuation separates words too.
FOLDED = Alphabet(fold=True)

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        size = max(size, SLICE_BYTES + 1)
        steps = np.full((2, size), _BASE, np.uint64)
        steps[1] = pow(_BASE, -1, 1 << 64)
        steps[:, 0] = 1
        _powers = tuple(np.multiply.accumulate(steps, axis=1))
    return _powers


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _slice_words(data: np.ndarray, starts: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the rows that begin at starts[:-1], and the word count before each row."""
    size = len(data)
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = ~alphabet.separator[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = starts[starts < size]
    opens[borders] = inside[borders]
    borders = starts[starts > 0] - 1
    closes[borders] = inside[borders]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers, inverse = power_tables(size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(alphabet.values[data] * powers[:size], out=sums[1:])
    return mix((sums[last] - sums[first]) * inverse[first]), np.searchsorted(first, starts)


def hashed_words(texts: pa.Array | pa.ChunkedArray, alphabet: Alphabet = EXACT) -> Iterator[Words]:
    """Hash the words of every text, in slices of whole rows; a null text has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, side="right")) - 1)
        starts = ends[row : stop + 1] - ends[row]
        yield Words(row, *_slice_words(data[ends[row] : ends[stop]], starts, alphabet))
        row = stop


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` consecutive words that begin at each word, as far as there are enough."""
    count = max(0, len(words) - size + 1)
    hashes = np.zeros(count, np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(_BASE) + words[k : k + count]
    return mix(hashes)


def row_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first word of every shingle that lies within one row."""
    hashes, rows = shingles(words.hashes, size), words.rows()
    at = np.flatnonzero(rows[: len(hashes)] == rows[size - 1 :]) if len(hashes) else np.empty(0, np.int64)
    return hashes[at], rows[at], at
