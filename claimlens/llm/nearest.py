"""Nearest neighbours by inner product, over randomly rotated one-bit codes.

Each vector is rotated and kept as one sign bit a dimension, with a scalar that corrects the inner
products estimated from it. A query is scanned against all codes of a block by counting common bits.
The estimates' error bounds leave few vectors, which are compared exactly. Queries and vectors meet
block by block, so no task holds more than one block of each.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
BLOCK_QUERIES, BLOCK_VECTORS = 4096, 8192
#: Standard deviations of the estimate that count as possible.
CONFIDENCE = 3.0
#: Bits to which a rotated query is rounded.
_QUERY_BITS = 6


@cache
def _rotation(size: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


class OneBitCodes:
    def __init__(self, vectors: np.ndarray) -> None:
        self.norms = np.linalg.norm(vectors, axis=1)
        self.size = vectors.shape[1]
        rotated = vectors @ _rotation(self.size).T / self.norms[:, None]
        signs = rotated > 0
        self.codes = self._packed(signs)
        self.ones = signs.sum(axis=1)
        # Inner product of each unit vector with its own code; the estimates are divided by it.
        self.own = np.abs(rotated).sum(axis=1) / np.sqrt(self.size)
        self.error = CONFIDENCE * np.sqrt(np.maximum(1 - self.own**2, 0)) / self.own / np.sqrt(max(self.size - 1, 1)) * self.norms

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
        return np.packbits(padded, axis=1).view(np.uint64)

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest likely inner product of the query with each vector."""
        rotated = _rotation(self.size) @ query
        low, step = rotated.min(), max(np.ptp(rotated), 1e-300) / ((1 << _QUERY_BITS) - 1)
        levels = np.rint((rotated - low) / step).astype(np.int64)
        planes = self._packed((levels[None] >> np.arange(_QUERY_BITS)[:, None] & 1).astype(bool))
        common = sum(np.bitwise_count(self.codes & plane).sum(axis=1, dtype=np.int64) << k for k, plane in enumerate(planes))
        with_code = (2 * (common * step + low * self.ones) - (levels.sum() * step + low * self.size)) / np.sqrt(self.size)
        estimate = with_code / self.own * self.norms
        error = self.error * np.linalg.norm(query) + step / 2 * np.sqrt(self.size) / self.own * self.norms
        return estimate - error, estimate + error


def _matrices(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by dimension."""
    ids = table["vec_id"].to_numpy()
    vectors = table["embedding"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    found = {}
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        found[int(size)] = ids[own], vectors.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).reshape(len(own), size)
    return found


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _scan(count: int):
    def scan(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if queries.num_rows and vectors.num_rows:
            blocks = _matrices(vectors)
            for size, (query_ids, asked) in _matrices(queries).items():
                if size not in blocks:
                    continue
                ids, matrix = blocks[size]
                codes = OneBitCodes(matrix)
                for query_id, query in zip(query_ids, asked, strict=True):
                    low, high = codes.bounds(query)
                    low[ids == query_id] = high[ids == query_id] = -np.inf
                    least = np.partition(low, -count)[-count] if len(low) > count else -np.inf
                    near = np.flatnonzero((high >= least) & (ids != query_id))
                    scores = (matrix[near] * query).sum(axis=1)
                    best = np.lexsort((ids[near], -scores))[:count]
                    rows.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        return pa.Table.from_arrays([pa.array(np.concatenate(x), f.type) for x, f in zip(zip(*rows, strict=True), _FOUND, strict=True)], schema=_FOUND)

    return scan


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score of the `count` nearest vectors of each query.

    Both tables have vec_id and embedding. Scores are inner products in double precision; ties go to
    the smaller vec_id, and a query isn't its own neighbour. Vectors that are null, empty or zero, or
    hold a null, infinite or NaN component, take no part; neither do rows without a vec_id. Vectors
    of different dimensions don't meet. A query with fewer candidates gets all of them.
    """
    plain = lambda t: (
        t.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .where("vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)")
        .where("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    )
    query_blocks = -(-max(queries.count(), 1) // BLOCK_QUERIES)
    vector_blocks = -(-max(vectors.count(), 1) // BLOCK_VECTORS)
    block = lambda seed, blocks: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = plain(queries).select("vec_id", "embedding", block(1, query_blocks).alias("q"), every(vector_blocks).alias("v"))
    held = plain(vectors).select("vec_id", "embedding", every(query_blocks).alias("q"), block(2, vector_blocks).alias("v"))
    found = asked.groupBy("q", "v").cogroup(held.groupBy("q", "v")).applyInArrow(_scan(count), "query_id long, vec_id long, score double")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
