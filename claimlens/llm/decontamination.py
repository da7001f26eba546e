"""Benchmark passages in training documents, found by spaced seeds.

A mask picks some of the words in a short span and ignores the rest, so a seed still matches when
ignored words were replaced. Short items have shorter and lighter masks. Wherever the replaced words
are, an overlap that is similar enough has a seed without them. Seeds of documents and benchmark
items meet in a join, and each hit is checked word by word along its alignment. A bitmap of the
items' seeds, of fixed size, keeps other seeds of documents out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.words import FOLDED, Words, hashed_words, mix

#: Places of the words that each mask reads, by the fewest words of the items that it is for. One of
#: an item's masks fits between any 4 replaced words of 20, 3 of 15, 2 of 10 or 1 of 5.
MASKS = {
    15: ((0, 1, 4, 7, 8, 9), (0, 1, 2, 4, 6, 7), (0, 1, 8, 10, 11, 12)),
    10: ((0, 3, 6, 7, 9), (0, 1, 2, 4, 5), (0, 1, 2, 7, 8)),
    5: ((0, 1, 2, 3), (0, 1, 3, 4), (0, 1, 2, 4), (0, 2, 3, 4)),
    4: ((0, 1, 2, 3),),
    3: ((0, 1, 2),),
    2: ((0, 1),),
    1: ((0,),),
}
_SPAN = 13
#: Words compared on either side of a hit's span.
MARGIN = 16
#: Aligned words that an overlap needs, or all words of a shorter item, and the share of equal ones.
OVERLAP_WORDS = 20
SIMILARITY = 0.8
#: Equal words in a row that are an overlap by themselves.
EXACT_WORDS = 13
_BITS = 1 << 24
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _seeds(words: np.ndarray, fewest: int) -> Iterator[tuple[np.ndarray, int]]:
    """For each mask of items with at least `fewest` words: the hash at each first word, and the span."""
    for number, mask in enumerate(MASKS[fewest], 1):
        span = mask[-1] + 1
        count = max(len(words) - span + 1, 0)
        hashes = np.full(count, fewest * len(MASKS) + number, np.uint64)
        for place in mask:
            hashes = (hashes + words[place : place + count]) * _STEP
        yield mix(hashes), span


def _around(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the words around each seed, in 32 bits; 0 where the text has ended."""
    padded = np.concatenate([np.zeros(MARGIN, np.uint64), words, np.zeros(MARGIN + _SPAN, np.uint64)])
    return (padded[at[:, None] + np.arange(_SPAN + 2 * MARGIN)] >> np.uint64(32)).astype(np.uint32)


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> np.uint64(40)).astype(np.int64), (hashes & np.uint64(_BITS - 1)).astype(np.int64)


def _rows(key: str, ids: np.ndarray, words: Words, rows: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """The seeds at the words `at`, each with the words around it that belong to its text."""
    around = _around(words.hashes, at)
    places = at[:, None] + np.arange(-MARGIN, _SPAN + MARGIN)
    around[(places < words.bounds[rows[at]][:, None]) | (places >= words.bounds[rows[at] + 1][:, None])] = 0
    blobs = pa.FixedSizeBinaryArray.from_buffers(pa.binary(around.shape[1] * 4), len(at), [None, pa.py_buffer(np.ascontiguousarray(around))]).cast(pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(ids[words.first_row + rows[at]], pa.int64()), pa.array(hashes.view(np.int64)), blobs], [key, "seed", key[:-3] + "_words"])


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All seeds of each item, by the masks for its number of words."""
    for batch in batches:
        ids = batch.column("item_id").to_numpy(zero_copy_only=False)
        for words in hashed_words(batch.column("text"), FOLDED):
            rows, sizes = words.rows(), np.diff(words.bounds)
            masks_of = np.array(sorted(MASKS))[np.searchsorted(sorted(MASKS), sizes, side="right") - 1]
            for fewest in np.unique(masks_of[sizes > 0]).tolist():
                for hashes, span in _seeds(words.hashes, fewest):
                    first = rows[: len(hashes)]
                    at = np.flatnonzero((first == rows[span - 1 :]) & (masks_of[first] == fewest))
                    yield _rows("item_id", ids, words, rows, at, hashes[at]).append_column("fewest", pa.array(np.full(len(at), fewest, np.int32)))


def _document_seeds(bitmap: Broadcast, used: list[int]):
    """The seeds of documents that may be seeds of items, by the masks that items use."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(bitmap.value).astype(bool)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for words in hashed_words(batch.column("text"), FOLDED):
                rows = words.rows()
                for fewest in used:
                    for hashes, span in _seeds(words.hashes, fewest):
                        first, second = _slots(hashes)
                        at = np.flatnonzero(known[first])
                        at = at[known[second[at]] & (rows[at] == rows[at + span - 1])]
                        yield _rows("doc_id", ids, words, rows, at, hashes[at])

    return emit


def _overlaps(similarity: float):
    """The best stretch of aligned words for each hit: its length and its share of equal words.

    Where that share is too low, a run of EXACT_WORDS equal words takes its place.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for c in ("doc_words", "item_words"))
            equal = np.cumsum(np.pad((ours == theirs) & (theirs != 0), ((0, 0), (1, 0))), axis=1)
            there = np.cumsum(np.pad(theirs != 0, ((0, 0), (1, 0))), axis=1)
            needed = np.minimum(OVERLAP_WORDS, there[:, -1])
            best = np.zeros(batch.num_rows)
            for size in np.unique(needed):
                own = needed == size
                whole = there[own][:, size:] - there[own][:, :-size] == size
                best[own] = np.where(whole, (equal[own][:, size:] - equal[own][:, :-size]) / size, 0).max(axis=1)
            exact = (best < similarity) & (equal[:, EXACT_WORDS:] - equal[:, :-EXACT_WORDS] == EXACT_WORDS).any(axis=1)
            columns = (pa.array(np.where(exact, EXACT_WORDS, needed)), pa.array(np.where(exact, 1.0, best)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), *columns], ["doc_id", "item_id", "n_words", "similarity"])

    return compare


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, item_id, n_words and similarity of each document that holds part of a benchmark item.

    A part is `n_words` aligned words: OVERLAP_WORDS, or the whole item if it is shorter. At least
    `similarity` of them are equal, without regard to case and punctuation. EXACT_WORDS equal words
    in a row are a part too. At a `similarity` below SIMILARITY, some parts have no seed and are
    missed. Reads doc_id and text, item_id and text. Null and empty texts have no words, and rows
    without an id are left out. Each pair comes once, with its longest part, and an empty table gives
    an empty result.
    """
    context = documents.sparkSession.sparkContext
    items = (
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL")
        .mapInArrow(_item_seeds, "item_id long, seed long, item_words binary, fewest int")
        .distinct()
    )
    bits = items.select("fewest", F.explode(F.array(F.shiftrightunsigned("seed", 40), F.col("seed").bitwiseAND(_BITS - 1))).alias("bit")).distinct().toPandas()
    bitmap = np.zeros(_BITS, bool)
    bitmap[bits["bit"].to_numpy(np.int64)] = True
    hits = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL").mapInArrow(
        _document_seeds(context.broadcast(np.packbits(bitmap)), sorted(set(bits["fewest"].tolist()))), "doc_id long, seed long, doc_words binary"
    )
    return (
        hits.join(items, "seed")
        .select("doc_id", "item_id", "doc_words", "item_words")
        .mapInArrow(_overlaps(similarity), "doc_id long, item_id long, n_words long, similarity double")
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("n_words", "similarity")).alias("best"))
        .select("doc_id", "item_id", "best.n_words", "best.similarity")
    )
