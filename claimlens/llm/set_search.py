"""All similar sets within blocks, by T-occurrence search.

The shingles' inverted lists are divided: the short ones are merged, the long ones probed by binary
search for what the merge leaves (DivideSkip). A set that is linked already need not search, unless
other components remain in its block.

A block too large for one task is dealt into parts that share one set. Sets outside the block's
largest component then search all other parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import checkpointed
from claimlens.operators.components import connected

#: Shingles of a block that one task searches.
PART_SHINGLES = 4_000_000
#: Weight of the lists' length in how many of them are probed, after the DivideSkip paper.
PROBE_WEIGHT = 0.01
#: Candidates and lists that are probed at once.
PROBES = 1 << 21


class ShingleIndex:
    """Inverted lists of the shingles of some sets, and a search for the sets that overlap one enough."""

    def __init__(self, sets: list[np.ndarray], similarity: int) -> None:
        self.similarity, self.sizes = similarity, np.array([len(x) for x in sets], np.int64)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(self.sizes)
        self.shingles = [numbers[end - size : end] for end, size in zip(ends, self.sizes, strict=True)]
        order = np.lexsort((owners, numbers))
        self.postings, self.lengths = owners[order], np.bincount(numbers)
        self.starts = np.cumsum(self.lengths) - self.lengths
        #: Sorted pairs of list and set, to probe any list for any set.
        self.places = numbers[order] * len(sets) + self.postings

    def similar(self, k: int, skip: np.ndarray) -> np.ndarray:
        """Sets similar to set k, but for those marked in `skip`."""
        size, lists = self.sizes[k], self.shingles[k]
        needed = -(-size * self.similarity // 100)
        lists = lists[self.lengths[lists] > 1]
        if len(lists) < needed:
            return np.empty(0, np.int64)
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        probed = min(needed - 1, int(needed / (PROBE_WEIGHT * np.log2(self.lengths[lists[-1]]) + 1)))
        short, long = lists[: len(lists) - probed], lists[len(lists) - probed :]
        merged = np.concatenate([self.postings[a : a + n] for a, n in zip(self.starts[short], self.lengths[short], strict=True)])
        found, shared = np.unique(merged, return_counts=True)
        sizes = self.sizes[found]
        near = (shared >= needed - probed) & ~skip[found] & (sizes * 100 >= size * self.similarity) & (size * 100 >= sizes * self.similarity)
        found, shared = found[near], shared[near]
        step = max(1, PROBES // max(1, len(long)))
        for at in range(0, len(found), step):
            wanted = long[:, None] * len(self.sizes) + found[None, at : at + step]
            place = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
            shared[at : at + step] += (self.places[place] == wanted).sum(axis=0)
        return found[shared * 100 >= (size + self.sizes[found] - shared) * self.similarity]


class _Components:
    """Components that grow together; the smaller one takes the other's name."""

    def __init__(self, count: int) -> None:
        self.of, self.members = np.arange(count), {k: [k] for k in range(count)}

    def join(self, a: int, b: int) -> bool:
        a, b = int(self.of[a]), int(self.of[b])
        if a == b:
            return False
        if len(self.members[a]) < len(self.members[b]):
            a, b = b, a
        moved = self.members.pop(b)
        self.of[moved] = a
        self.members[a] += moved
        return True


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def find_links(sets: list[np.ndarray], blocks: np.ndarray, asks: np.ndarray | None, similarity: int) -> list[tuple[int, int]]:
    """Links between `sets` that join all similar ones into components, each link between two components.

    Without `asks`, similar sets of a block end up in one component. With it, only the sets marked
    search, and what they find is joined.
    """
    index, groups, links = ShingleIndex(sets, similarity), _Components(len(sets)), []
    asked = np.zeros(len(sets), bool)

    def search(k: int) -> None:
        asked[k] = True
        links.extend((k, int(other)) for other in index.similar(k, groups.of == groups.of[k]) if groups.join(k, other))

    if asks is not None:
        for k in np.flatnonzero(asks):
            search(k)
        return links
    for k in range(len(sets)):
        if len(groups.members[int(groups.of[k])]) == 1:
            search(k)
    order = np.lexsort((groups.of, blocks))
    names, sizes = np.unique(np.stack([blocks[order], groups.of[order]]), axis=1, return_counts=True)
    largest = {}
    for block, group, size in zip(*names.tolist(), sizes.tolist(), strict=True):
        largest[block] = max(largest.get(block, (0, 0)), (size, group))
    outside = groups.of != np.array([largest[block][1] for block in blocks.tolist()])
    for k in np.flatnonzero(outside & ~asked):
        search(k)
    return links


def _searched(similarity: int):
    def search(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, column = rows["set_id"].to_numpy(), rows["shingles"].chunk(0)
        _, once = np.unique(ids, return_index=True)
        hashes, ends = column.flatten().to_numpy(), column.offsets.to_numpy() - column.offsets[0].as_py()
        asks = rows["asks"].to_numpy(zero_copy_only=False)[once] if rows["asks"].null_count == 0 else None
        links = find_links([hashes[ends[k] : ends[k + 1]] for k in once], rows["block"].to_numpy()[once], asks, similarity)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.Table.from_arrays([pa.array(ids[once[list(x)]], pa.int64()) for x in (a, b)], schema=_LINKS)

    return search


def block_parts(sets: DataFrame, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """Of each block with several sets, the number of its parts and the set that these share.

    `sets` has set_id, block and n.
    """
    sizes = sets.groupBy("block").agg(F.sum("n").alias("size"), F.count("*").alias("sets"), F.min("set_id").alias("shared")).where("sets > 1")
    return checkpointed(sizes.select("block", "shared", F.ceil(F.col("size") / part_shingles).alias("parts")))


def similar_sets(sets: DataFrame, similarity: int, part_shingles: int = PART_SHINGLES, parts: DataFrame | None = None) -> DataFrame:
    """Links (a, b) that join all similar sets of a block into components.

    `sets` has set_id, block, n and shingles (sorted, n different numbers). Sets are similar if their
    Jaccard similarity is at least `similarity` hundredths. With `parts`, from `block_parts`, `sets` has its
    columns already, so that the shingles need not be shuffled for them.
    """
    tasks = 4 * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    search = _searched(similarity)
    sized = sets
    if parts is None:
        parts = block_parts(sets, part_shingles)
        sized = sets.join(parts, "block")
    whole = sized.where("parts = 1").withColumn("task", F.pmod(F.xxhash64("block"), F.lit(tasks))).withColumn("part", F.lit(-1).cast("long"))
    columns = ("task", "part", "set_id", "block", "shingles")
    asks = F.lit(None).cast("boolean").alias("asks")
    if parts.where("parts > 1").isEmpty():
        return checkpointed(whole.select(*columns, asks).groupBy("task", "part").applyInArrow(search, "a long, b long"))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    large = checkpointed(sized.where("parts > 1").withColumn("task", F.col("block")).withColumn("own", own))
    everywhere = F.when(F.col("set_id") == F.col("shared"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array("own"))
    first = whole.select(*columns, asks).union(large.withColumn("part", F.explode(everywhere)).select(*columns, asks))
    links = checkpointed(first.groupBy("task", "part").applyInArrow(search, "a long, b long"))
    # What lies outside the largest component of a large block searches all its parts, some sets at a time.
    placed = large.join(connected(links), F.col("set_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_id"))
    main = placed.groupBy("block", "component").agg(F.count("*").alias("members")).groupBy("block").agg(F.max_by("component", "members").alias("main"))
    outside = checkpointed(placed.join(main, "block").where("component <> main").drop("component", "main"))
    rounds = outside.groupBy("block").agg(F.ceil(F.sum("n") / part_shingles).alias("rounds"))
    turn = F.pmod(F.xxhash64("set_id", F.lit("turn")), F.col("rounds"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asking = outside.join(rounds, "block").withColumn("turn", turn).withColumn("part", every("parts")).withColumn("asks", F.lit(True))
    asked = large.join(rounds, "block").withColumn("turn", every("rounds")).withColumn("part", F.col("own")).withColumn("asks", F.lit(False))
    columns = ("task", "part", "turn", "set_id", "block", "shingles", "asks")
    both = asking.select(*columns).union(asked.join(asking.select("block", "part", "turn", "set_id"), ["block", "part", "turn", "set_id"], "left_anti").select(*columns))
    return links.union(checkpointed(both.groupBy("task", "part", "turn").applyInArrow(search, "a long, b long")))
