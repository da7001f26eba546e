"""Interpolated Kneser-Ney models over characters, one for each class of text.

A model is a set of sorted hash arrays, one for each order, with the probabilities of all classes
beside each hash. Texts are read as letters in lower case; anything else is one space.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Characters scored at once.
BATCH_CHARACTERS = 1 << 18
_EDGE = 1
#: Symbols that a text may hold but the training texts don't.
_SPARE_SYMBOLS = 1000

_symbols: np.ndarray | None = None


def symbol_table() -> np.ndarray:
    """For every code point its letter in lower case, or 0."""
    global _symbols
    if _symbols is None:
        letters = (chr(c) for c in range(0x110000))
        _symbols = np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in letters), np.uint32, 0x110000)
    return _symbols


def ngrams(texts: list[str], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the 1- to order-grams that end at each character, and the text of each character."""
    edge = "\0" * (order - 1)
    joined = edge + edge.join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths + order - 1) - lengths
    text_of = np.repeat(np.arange(len(texts)), lengths + order - 1)
    symbols = symbol_table()[codes]
    own = np.ones(len(codes), bool)
    for k in range(1, order):
        own[starts - k] = False
    symbols[~own] = _EDGE
    kept = symbols != 0
    kept[1:] |= symbols[:-1] != 0
    symbols, own, text_of = symbols[kept].astype(np.uint64) + np.uint64(1), own[kept], text_of[kept]
    hashes = [symbols]
    for _ in range(1, order):
        longer = hashes[-1].copy()
        longer[1:] = hashes[-1][:-1] * _BASE + symbols[1:]
        hashes.append(longer)
    return hashes, np.where(own, text_of, -1)


class HashArray:
    """Sorted 64-bit hashes, with an index over their leading bits."""

    def __init__(self, keys: np.ndarray) -> None:
        mixed = keys * _BASE
        self.order = np.argsort(mixed)
        self.keys = np.append(mixed[self.order], np.uint64((1 << 64) - 1))
        self.shift = np.uint64(64 - max(1, len(keys).bit_length()))
        self.index = np.searchsorted(self.keys[:-1], np.arange(1 << int(64 - self.shift), dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        keys = keys * _BASE
        places = self.index[keys >> self.shift]
        found = self.keys[places]
        behind = np.flatnonzero(found < keys)
        while len(behind):
            places[behind] += 1
            found[behind] = self.keys[places[behind]]
            behind = behind[found[behind] < keys[behind]]
        places[(found != keys) | (places == len(self.keys) - 1)] = -1
        return places


def discount(counts: np.ndarray) -> float:
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return once / (once + 2 * twice) if once and twice else 0.5


class CharacterModels:
    """Kneser-Ney models of several classes over one set of n-grams."""

    def __init__(self, texts: dict[str, list[str]], order: int) -> None:
        self.order, self.labels = order, sorted(texts)
        grams = {label: ngrams(texts[label], order) for label in self.labels}
        self.arrays: list[HashArray] = []
        self.scores: list[np.ndarray] = []
        self.backoffs: list[np.ndarray] = []
        observed = []
        for n in range(order):
            keys, places = [], []
            for label in self.labels:
                hashes, text_of = grams[label]
                at = np.flatnonzero(text_of >= 0)
                unique, first, counts = np.unique(hashes[n][at], return_index=True, return_counts=True)
                at = at[first]
                context = hashes[n - 1][at - 1] if n else np.zeros(len(at), np.uint64)
                keys.append(unique)
                places.append((unique, counts, context, hashes[n - 1][at] if n else context))
            observed.append(places)
            self.arrays.append(HashArray(np.unique(np.concatenate(keys))))
        del grams
        columns = len(self.labels)
        previous = np.zeros((0, columns))
        for n in range(order):
            size = len(self.arrays[n].keys) - 1
            counts = np.zeros((size, columns))
            context, suffix = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
            for c, (unique, raw, before, after) in enumerate(observed[n]):
                at = self.arrays[n].find(unique)
                context[at], suffix[at] = before, after
                if n == order - 1:
                    counts[at, c] = raw
                else:
                    longer = self.arrays[n].find(observed[n + 1][c][3])
                    counts[:, c] = np.bincount(longer[longer >= 0], minlength=size)
                    counts[at, c] = np.maximum(counts[at, c], 1)
            contexts, of = np.unique(context, return_inverse=True)
            lower = previous[self.arrays[n - 1].find(suffix)] if n else np.full(counts.shape, 1 / (size + _SPARE_SYMBOLS))
            values, backoff = self._mixed(counts, of, len(contexts), lower)
            self.scores.append(np.log(values).astype(np.float32))
            if n:
                table = np.zeros((len(self.arrays[n - 1].keys), columns), np.float32)
                at = self.arrays[n - 1].find(contexts)
                table[at[at >= 0]] = np.log(backoff[at >= 0])
                table[-1] = 0
                self.backoffs.append(table)
            previous = values
        self.unseen = np.full(columns, -np.log(len(self.arrays[0].keys) - 1 + _SPARE_SYMBOLS), np.float32)
        for array in self.arrays:
            array.order = None

    @staticmethod
    def _mixed(counts, of, contexts, lower):
        """Discounted counts of a context plus its backoff weight times the lower estimate."""
        values, weights = np.empty_like(counts), np.ones((contexts, counts.shape[1]))
        for c in range(counts.shape[1]):
            own = counts[:, c]
            absolute = discount(own)
            totals = np.bincount(of, own, contexts)
            kinds = np.bincount(of, own > 0, contexts)
            seen = totals > 0
            weights[seen, c] = absolute * kinds[seen] / totals[seen]
            values[:, c] = np.maximum(own - absolute, 0) / np.maximum(totals, 1)[of] + weights[of, c] * lower[:, c]
        return values, weights

    def mean_scores(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean log-probability of a character of each text under each class, and its characters; 0 if none is a letter."""
        texts = [text or "" for text in texts]
        sums, sizes, at = np.zeros((len(texts), len(self.labels))), np.zeros(len(texts), np.int64), 0
        while at < len(texts):
            stop, size = at, 0
            while stop < len(texts) and (stop == at or size + len(texts[stop]) <= BATCH_CHARACTERS):
                size += len(texts[stop])
                stop += 1
            sums[at:stop], sizes[at:stop] = self._sums(texts[at:stop])
            at = stop
        return sums / np.maximum(sizes, 1)[:, None], sizes

    def _sums(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        hashes, text_of = ngrams(texts, self.order)
        left = np.flatnonzero(text_of >= 0)
        text_of, lettered = text_of[left], hashes[0][left] > _EDGE + 1
        values = np.zeros((len(left), len(self.labels)), np.float32)
        open_ = np.arange(len(left))
        for n in reversed(range(self.order)):
            places = self.arrays[n].find(hashes[n][left])
            hit = places >= 0
            values[open_[hit]] += self.scores[n][places[hit]]
            left, open_ = left[~hit], open_[~hit]
            if not len(left):
                break
            values[open_] += self.backoffs[n - 1][self.arrays[n - 1].find(hashes[n - 1][left - 1])] if n else self.unseen
        sizes = np.bincount(text_of, minlength=len(texts))
        sizes[np.bincount(text_of, lettered, len(texts)) == 0] = 0
        sums = np.stack([np.bincount(text_of, values[:, c], len(texts)) for c in range(len(self.labels))], axis=1)
        return sums, sizes
