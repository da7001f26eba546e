"""Documents joined by the exact Jaccard similarity of their word shingles.

1. Texts with equal sets of shingles are one set from here on.
2. Each set is cut into segments by hash, more than two similar sets can differ in. So similar sets
   agree in a whole segment, and sets that agree in one form a block. This misses no pair and puts
   few others together.
3. In each block a T-occurrence search finds the sets that share enough shingles with a given one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.set_search import PART_SHINGLES, block_parts, similar_sets
from claimlens.llm.storage import checkpointed
from claimlens.llm.words import Alphabet, hashed_words, mix, row_shingles
from claimlens.operators.components import connected

SHINGLE_WORDS = 4
#: Least similarity of linked documents, in hundredths.
SIMILARITY = 85
#: Bytes of a segment's key that are sent.
KEY_BYTES = 5
#: Size of the bitmap that tells which texts to read again: 8 MB.
BITMAP_BITS = 1 << 26

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SALTS = np.array([0x2545F4914F6CDD1D, 0x9E6C63D0676A9A99], np.uint64)
_LOWER = Alphabet()
_LOWER.values[0x41:0x5B] = _LOWER.values[0x61:0x7B]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of rows: first row, rows, then row and hash of each different shingle, in order.

    A text of fewer than `size` words, but not none, counts as one shingle.
    """
    for words in hashed_words(texts, _LOWER):
        hashes, rows, _ = row_shingles(words, size)
        counts = np.diff(words.bounds)
        for k in range(1, size):
            short = np.flatnonzero(counts == k)
            whole = np.full(len(short), k, np.uint64)
            for j in range(k):
                whole = whole * _STEP + words.hashes[words.bounds[short] + j]
            hashes, rows = np.concatenate([hashes, mix(whole)]), np.concatenate([rows, short])
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        fresh = np.ones(len(rows), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        yield words.first_row, len(counts), rows[fresh], hashes[fresh]


def _described(size: int, with_shingles: bool):
    """Size and 128-bit digest of each row's set, and its shingles if wanted, after the row's other columns."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [name for name in batch.schema.names if name != "text"]
            for first, count, rows, hashes in shingle_sets(batch.column("text"), size):
                ends = np.searchsorted(rows, np.arange(count + 1))
                digests = []
                for salt in _SALTS:
                    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + salt))])
                    digests.append(pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)))
                columns = {name: batch.column(name).slice(first, count) for name in kept}
                columns |= {"n": pa.array(np.diff(ends)), "high": digests[0], "low": digests[1]}
                if with_shingles:
                    columns["shingles"] = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_pydict(columns)

    return describe


def size_classes(similarity: int) -> np.ndarray:
    """Smallest set of each size class; similar sets are in the same class or in neighbouring ones."""
    sizes = [1]
    while sizes[-1] < 1 << 40:
        sizes.append(sizes[-1] * 100 // similarity + 1)
    return np.array(sizes)


def segment_keys(rows: np.ndarray, hashes: np.ndarray, count: int, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of each segment of the rows' sets; similar but unequal sets have a key in common.

    Two sets of at most M shingles that are similar enough differ in at most d. Cut by hash into more
    than d segments, they agree in one. Each set is cut for the largest M of its own size class and of
    the next. Empty segments would bring strangers together, so a set names its empty ones only if it
    has no more than d others.
    """
    classes, sizes = size_classes(similarity), np.bincount(rows, minlength=count)
    own = np.searchsorted(classes, sizes, side="right") - 1
    found_rows, found_keys = [], []
    for ahead in (0, 1):
        scheme = own + ahead
        differ = (100 - similarity) * 2 * (classes[scheme + 1] - 1) // (100 + similarity)
        segments = differ + 2 + differ // 20
        at = np.flatnonzero(differ[rows] > 0)
        row, hashed = rows[at], hashes[at]
        segment = ((hashed >> np.uint64(32)) * segments[row].astype(np.uint64)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (segment[1:] != segment[:-1])])[: len(row)])
        if not len(first):
            continue
        sums = np.add.reduceat(mix(hashed + _STEP), first)
        row, segment = row[first], segment[first]
        few = np.flatnonzero((np.bincount(row, minlength=count) <= differ) & (differ > 0) & (sizes > 0))
        empty = [np.setdiff1d(np.arange(segments[r]), segment[row == r]).astype(np.uint64) for r in few]
        row = np.concatenate([row, np.repeat(few, [len(x) for x in empty])])
        segment, sums = np.concatenate([segment, *empty]), np.concatenate([sums, np.zeros(sum(map(len, empty)), np.uint64)])
        found_rows.append(row)
        found_keys.append(mix(sums + mix((scheme[row].astype(np.uint64) << np.uint64(40)) + segment)))
    if not found_rows:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(found_rows), np.concatenate(found_keys)


def _planes(numbers: np.ndarray, width: int) -> bytes:
    """The lowest `width` bytes of each number: all lowest bytes, then all next ones, so that zeros compress."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: bytes, width: int) -> np.ndarray:
    numbers = np.zeros((len(data) // width, 8), np.uint8)
    numbers[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return numbers.view("<u8")[:, 0]


def _packed_keys(size: int, similarity: int, buckets: int):
    """Segment keys with their documents, one row for each bucket of keys.

    Keys travel as their upper KEY_BYTES and documents as steps from one to the next. Keys that differ
    only in what is left out bring strangers into a block, where the search tells them apart.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column("doc_id").to_numpy(), []
            for first, count, rows, hashes in shingle_sets(batch.column("text"), size):
                rows, keys = segment_keys(rows, hashes, count, similarity)
                parts.append((keys.view(np.int64), ids[first + rows]))
            if not parts:
                continue
            keys, docs = map(np.concatenate, zip(*parts, strict=True))
            order = np.lexsort((docs, keys % buckets))
            used, first = np.unique((keys % buckets)[order], return_index=True)
            upper, docs = keys[order].view(np.uint64) >> np.uint64(64 - 8 * KEY_BYTES), docs[order]
            runs = [slice(a, b) for a, b in pairwise([*first.tolist(), len(order)])]
            packed = [_planes(upper[run], KEY_BYTES) for run in runs], [_planes(np.diff(docs[run], prepend=0), 8) for run in runs]
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(x, pa.binary()) for x in packed)], ["bucket", "keys", "docs"])

    return pack


def _agreeing(packed: pa.Table) -> pa.Table:
    """Of one bucket, each document that has a key in common with others, beside the smallest of them."""
    keys = np.concatenate([_from_planes(x.as_py(), KEY_BYTES) for x in packed["keys"]])
    docs = np.concatenate([np.cumsum(_from_planes(x.as_py(), 8).view(np.int64)) for x in packed["docs"]])
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    least = docs[np.flatnonzero(first)][np.cumsum(first) - 1]
    apart = docs != least
    return pa.table({"a": least[apart], "b": docs[apart]}).group_by(["a", "b"]).aggregate([])


def _likely(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """`rows` without most of those whose doc_id is not in `ids`, told by a bitmap of hashes.

    The bitmap has a fixed size, so every task can have it and the others' texts need not be shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS))
    number, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmap = ids.groupBy(number.alias("_number")).agg(F.bitmap_construct_agg(bit).alias("_bitmap"))
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bitmap), number == F.col("_number")).where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return found.select(*rows.columns)


def shingle_components(documents: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of `documents`.

    Reads doc_id and text. Words are runs without ASCII white space, A to Z in lower case. A document's
    set has its different shingles of `size` words; a shorter text is one shingle, and one without words
    has none and no links. Documents are linked if their sets' Jaccard similarity is at least `similarity`
    hundredths. component_id is the smallest doc_id that links lead to. Rows without a doc_id are left
    out; rows with the same one each give a row, by their own text. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    kind = "doc_id long, n long, high long, low long"
    rows = checkpointed(texts.mapInArrow(_described(size, False), kind).withColumn("row", F.monotonically_increasing_id()))
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.mapInArrow(_packed_keys(size, similarity, buckets), "bucket int, keys binary, docs binary")
    agreeing = packed.groupBy("bucket").applyInArrow(_agreeing, "a long, b long").distinct()
    blocks = connected(agreeing).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))

    digest = ["high", "low"]
    sets = checkpointed(rows.where("n > 0").groupBy(*digest).agg(F.min("row").alias("set_id"), F.min("doc_id").alias("first_doc"), F.max("n").alias("n"), F.count("*").alias("copies")))
    placed = checkpointed(sets.join(blocks, F.col("first_doc") == F.col("doc_id")).select("set_id", "block", "n", "doc_id", F.col("high").alias("set_high"), F.col("low").alias("set_low")))
    parts = block_parts(placed, part_shingles)
    wanted = placed.drop("n").join(parts, "block")
    # Texts meet their sets and blocks before their shingles are made, which are then shuffled once. Not a semi
    # join: Spark would move it before the bitmap.
    chosen = _likely(texts, wanted).join(wanted, "doc_id")
    known = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in chosen.schema if field.name != "text")
    described = chosen.mapInArrow(_described(size, True), f"{known}, n long, high long, low long, shingles array<long>")
    # Another text with the same doc_id is not the set's.
    searched = described.where("high = set_high AND low = set_low")
    if not parts.where("parts > 1").isEmpty():
        searched = checkpointed(searched.dropDuplicates(["set_id"]))
    groups = connected(similar_sets(searched, similarity, part_shingles, parts))

    # Only sets with copies or links need a name other than their document's own.
    member = sets.join(groups, F.col("set_id") == F.col("node"), "left").where("copies > 1 OR node IS NOT NULL").withColumn("component", F.coalesce("component", "set_id"))
    names = member.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = member.select(*digest, "component").join(names, "component").drop("component")
    own = F.when(F.col("n") > 0, F.col("component_id"))
    return rows.join(named, digest, "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce(own, "doc_id").alias("component_id"))
