"""Near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Exact copies are grouped first; one text stands for each group.
2. Each text gets a BagMinHash signature: every shingle with weight w sends points of a Poisson
   process over [0, w) to random slots, and each slot keeps its earliest point. Two texts agree in a
   slot with a probability equal to their weighted Jaccard similarity. The weights are split at
   powers of two, so a shingle costs its logarithm, and points too late to matter are never drawn.
3. Texts that agree in a whole band of slots form a block. In each block every similar pair is found
   by the true overlap of shingles, or joined by others already.
4. Linked texts form a group, named by its smallest doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.set_search import similar_sets
from claimlens.llm.storage import checkpointed
from claimlens.llm.words import hashed_words, mix, row_shingles
from claimlens.operators.components import connected

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 16 bands of 4 slots: texts with a similarity of 0.8 share no band once in 4,500 times.
BANDS, BAND_SLOTS = 16, 4
_SLOTS = BANDS * BAND_SLOTS
_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of rows: first row, rows, then row, hash and weight of each different shingle.

    A text of fewer than `size` words, but not none, counts as one shingle.
    """
    for words in hashed_words(texts):
        hashes, rows, _ = row_shingles(words, size)
        counts = np.diff(words.bounds)
        short = np.flatnonzero((counts > 0) & (counts < size))
        whole = np.array([np.bitwise_xor.reduce(mix(words.hashes[words.bounds[r] : words.bounds[r + 1]] + np.arange(counts[r], dtype=np.uint64))) for r in short], np.uint64)
        hashes, rows = np.concatenate([hashes, whole]), np.concatenate([rows, short])
        _, first, weights = np.unique(mix(hashes + rows.astype(np.uint64) * _STEP), return_index=True, return_counts=True)
        yield words.first_row, len(counts), rows[first], hashes[first], weights


def signatures(count: int, rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """BagMinHash signatures of `count` rows; a row without shingles keeps infinity."""
    slots = np.full(count * _SLOTS, np.inf)
    totals = np.bincount(rows, weights, count)
    # The chance that a slot is still empty at this time is e^-6 / _SLOTS; such rows go on for longer.
    horizon, begin = (np.log(_SLOTS) + 6) / np.maximum(totals, 1), np.zeros(count)
    parts = []
    for level in range(int(weights.max(initial=1)).bit_length() + 1):
        low = (1 << level) >> 1
        at = np.flatnonzero(weights > low)
        parts.append((at, np.full(len(at), low), np.full(len(at), max(low, 1)), mix(hashes[at] + np.uint64((level + 1) * int(_STEP) % (1 << 64)))))
    at, low, width, state = (np.concatenate(x) for x in zip(*parts, strict=True))
    row, weight, time = rows[at], weights[at], np.zeros(len(at))
    late: list[tuple[np.ndarray, ...]] = []
    while len(row) or late:
        if not len(row):
            row, low, width, weight, state, time = (np.concatenate(x) for x in zip(*late, strict=True))
            late = []
            begin = horizon.copy()
            horizon = np.where(np.isinf(slots.reshape(count, _SLOTS)).any(axis=1), horizon * 2, 0)
            open_ = horizon[row] > 0
            row, low, width, weight, state, time = (x[open_] for x in (row, low, width, weight, state, time))
            inside = time <= horizon[row]
            _draw(slots, row[inside], low[inside], width[inside], weight[inside], state[inside], time[inside])
            late = [tuple(x[~inside] for x in (row, low, width, weight, state, time))]
            row, low, width, weight, state, time = (x[inside] for x in (row, low, width, weight, state, time))
            if not len(row) and not len(late[0][0]):
                break
        state = mix(state + _STEP)
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / (width * _SLOTS)
        inside = time <= horizon[row]
        late.append(tuple(x[~inside] for x in (row, low, width, weight, state, time)))
        row, low, width, weight, state, time = (x[inside] for x in (row, low, width, weight, state, time))
        _draw(slots, row, low, width, weight, state, time)
    return slots.reshape(count, _SLOTS)


def _draw(slots, row, low, width, weight, state, time) -> None:
    """Give each point its slot, unless it lies above the shingle's weight."""
    place = mix(state ^ _STEP)
    kept = low + ((place >> np.uint64(32)) % width.astype(np.uint64)).astype(np.int64) < weight
    np.minimum.at(slots, row[kept] * _SLOTS + (place[kept] % np.uint64(_SLOTS)).astype(np.int64), time[kept])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, count, rows, hashes, weights in weighted_shingles(batch.column("text")):
            slots = signatures(count, rows, hashes, weights)
            bits = slots.view(np.uint64).reshape(count, BANDS, BAND_SLOTS)
            bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (count, 1))
            for k in range(BAND_SLOTS):
                bands = mix(bands * _STEP + bits[:, :, k])
            filled = ~np.isinf(slots[:, 0])
            offsets = np.concatenate([[0], np.cumsum(np.where(filled, BANDS, 0))]).astype(np.int32)
            part = batch.slice(first, count)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("copy"), pa.ListArray.from_arrays(offsets, pa.array(bands[filled].ravel().view(np.int64)))], ["doc_id", "copy", "bands"]
            )


def _multisets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text, and for the k-th occurrence of one another hash.

    So the plain Jaccard similarity of these sets is the weighted one of the texts.
    """
    for batch in batches:
        for first, count, rows, hashes, weights in weighted_shingles(batch.column("text")):
            place = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
            rows, hashes = np.repeat(rows, weights), mix(np.repeat(hashes, weights) + place.astype(np.uint64) * _STEP)
            order = np.lexsort((hashes, rows))
            ends = np.searchsorted(rows[order], np.arange(count + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(ends, pa.array(hashes[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("text_id").slice(first, count), batch.column("block").slice(first, count), pa.array(np.diff(ends), pa.int64()), sets], ["set_id", "block", "n", "shingles"])


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id for every row of `documents`.

    Reads doc_id and text. class_id is the smallest doc_id among the documents joined by a chain of
    texts with at least `similarity`, in hundredths. Null and empty texts are copies of each other. Texts
    without a word are similar only to their copies. Rows without a doc_id are left out; repeated rows
    each give a row. An empty table gives an empty result.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    signed = checkpointed(rows.select("doc_id", F.md5("text").alias("copy"), "text").mapInArrow(_bands, "doc_id long, copy string, bands array<long>"))
    texts = signed.groupBy("copy").agg(F.min("doc_id").alias("text_id"), F.first("bands").alias("bands"))
    members = texts.select("text_id", F.explode("bands").alias("bucket"))
    least = members.groupBy("bucket").agg(F.min("text_id").alias("least"), F.count("*").alias("size")).where("size > 1")
    blocks = connected(members.join(least, "bucket").where("text_id > least").select(F.col("least").alias("a"), F.col("text_id").alias("b")))
    placed = rows.join(blocks.select(F.col("node").alias("doc_id"), F.col("component").alias("block")), "doc_id").select(F.col("doc_id").alias("text_id"), "block", "text")
    sets = checkpointed(placed.mapInArrow(_multisets, "set_id long, block long, n long, shingles array<long>"))
    groups = connected(similar_sets(sets, round(100 * similarity)))
    named = signed.select("doc_id", "copy").join(texts.select("copy", "text_id"), "copy")
    return named.join(groups, F.col("text_id") == F.col("node"), "left").select("doc_id", F.coalesce("component", "text_id").alias("class_id"))
