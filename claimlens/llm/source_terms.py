"""How the words of each source differ from those of other sources and of its whole language.

Term strings are long and mostly rare, so they come late. The first pass over the texts shuffles a
64-bit digest for each term of a language, its key, with the counts, and finds the terms that enough
documents hold. The second pass fetches the strings of those alone. A key whose smallest and largest
strings differ stands for several terms: these are counted again by their strings. Only the terms that are reported
get their text back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.storage import checkpointed

#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Chances are whole numbers of this unit, so that sums don't depend on their order.
UNIT = 1_000_000_000
DIGEST_BITS = 64
#: Counts that a task gathers before it sends them on.
HELD_COUNTS = 1_000_000
#: Counts of common terms that one task compares.
BUCKET_COUNTS = 500_000
#: Chances of a table of terms and sources that are compared at once.
CELLS = 1 << 21
#: Common terms up to which their keys go to every task, 8 bytes each; more are joined.
SENT_KEYS = 2_000_000
_SLICE_BYTES = 1 << 22
_STEP = np.uint64(0x9E3779B97F4A7C15)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def terms_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """For slices of rows: the first row, the row of each term counted from it, and the terms.

    A term is a run of ASCII letters, in lower case, and of characters outside ASCII.
    """
    at = 0
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.empty(0)
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(sizes, before + _SLICE_BYTES, side="right")))
        part = pa.concat_arrays([texts.slice(at, stop - at)]).cast(pa.large_string())
        _, offsets, data = part.buffers()
        ends = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if ends[-1] > ends[0] else np.empty(0, np.uint8)
        starts = ends[:-1] - ends[0]
        inside = _LETTER[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        borders = starts[starts < len(data)]
        opens[borders] = inside[borders]
        first = np.flatnonzero(opens)
        letters = np.cumsum(inside, dtype=np.int64)
        bounds = np.append(letters[first] - 1, letters[-1] if len(letters) else 0)
        terms = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(_LOWER[data[inside]]))
        yield at, np.searchsorted(starts, first, side="right") - 1, terms
        at = stop


def _keys(terms: list[str], langs: np.ndarray, of: np.ndarray, bits: int) -> np.ndarray:
    """A digest for each pair of a language's hash and a term: terms[of[i]] in langs[i]."""
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))
    return ((digests[of] + langs.astype(np.uint64) * _STEP) >> np.uint64(64 - bits)).view(np.int64)


def _summed(keys: np.ndarray, groups: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """One entry for each key and group, in order, with its summed values."""
    order = np.lexsort((groups, keys))
    keys, groups = keys[order], groups[order]
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1])])[: len(keys)])
    return [keys[first], groups[first], *(np.add.reduceat(x[order], first) if len(first) else x for x in values)]


def _slice_counts(batch: pa.RecordBatch, bits: int) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray]]]:
    """For slices of rows: the terms, which of them each entry is, and its key, group, occurrences and documents."""
    langs, (names, groups) = batch.column("language").to_numpy(), np.unique(batch.column("group").to_numpy(), return_inverse=True)
    for at, rows, terms in terms_of(batch.column("text")):
        coded = terms.dictionary_encode()
        size = max(1, len(coded.dictionary))
        own, n = np.unique(rows * size + coded.indices.to_numpy(), return_counts=True)
        rows, codes = np.divmod(own, size)
        by_group, entry = np.unique(groups[at + rows] * size + codes, return_inverse=True)
        lang = np.zeros(len(by_group), np.int64)
        lang[entry] = langs[at + rows]
        group, code = np.divmod(by_group, size)
        group = names[group]
        keys = _keys(coded.dictionary.to_pylist(), lang, code, bits)
        yield coded.dictionary, code, [keys, group, np.bincount(entry, n, len(group)).astype(np.int64), np.bincount(entry, minlength=len(group))]


def _packed_counts(buckets: int, bits: int):
    """Counts by key and group, gathered over batches and packed into one row for each bucket of keys."""

    def pack(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        keys, groups, n, docs = _summed(*map(np.concatenate, zip(*parts, strict=True)))
        bucket = keys % buckets
        order = np.argsort(bucket, kind="stable")
        used, first = np.unique(bucket[order], return_index=True)
        ends = pa.array(np.append(first, len(order)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x[order], kind)) for x, kind in ((keys, pa.int64()), (groups, pa.int64()), (n, pa.int32()), (docs, pa.int32()))]
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *lists], ["bucket", "keys", "groups", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, _, part in _slice_counts(batch, bits):
                parts.append(part)
                held += len(part[0])
                if held > HELD_COUNTS:
                    yield pack(parts)
                    parts, held = [], 0
        if held:
            yield pack(parts)

    return count


_KEPT = pa.schema([("key", pa.int64()), ("group", pa.int64()), ("n", pa.int64()), ("n_lang", pa.int64()), ("first", pa.bool_())])


def _kept(least: int):
    """Of one bucket, the counts of the terms that at least `least` documents hold."""

    def keep(packed: pa.Table) -> pa.Table:
        keys, groups, n, docs = _summed(*(packed[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("keys", "groups", "n", "docs")))
        first = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
        starts, of = np.flatnonzero(first), np.cumsum(first) - 1
        common = np.add.reduceat(docs, starts)[of] >= least
        columns = (keys, groups, n, np.add.reduceat(n, starts)[of], first)
        return pa.Table.from_arrays([pa.array(x[common], f.type) for x, f in zip(columns, _KEPT, strict=True)], schema=_KEPT)

    return keep


def _strings(bits: int, wanted: Broadcast | None, counted: bool = False):
    """The terms behind each key, of the `wanted` keys only if these are given.

    If `counted`, each has its occurrences and documents by group.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_group = dict(zip(batch.column("group").to_pylist(), batch.column("language").to_pylist(), strict=True))
            for terms, code, (keys, groups, n, docs) in _slice_counts(batch, bits):
                kept = np.arange(len(keys))
                if wanted is not None:
                    kept = np.flatnonzero(wanted.value[np.minimum(np.searchsorted(wanted.value, keys), len(wanted.value) - 1)] == keys)
                if not counted:
                    kept = kept[np.lexsort((code[kept], keys[kept]))]
                    kept = kept[(np.diff(keys[kept], prepend=0) != 0) | (np.diff(code[kept], prepend=-1) != 0)]
                language = pa.array(map(of_group.__getitem__, groups[kept].tolist()), pa.int64())
                columns = {"key": pa.array(keys[kept]), "language": language, "term": terms.cast(pa.string()).take(pa.array(code[kept]))}
                if counted:
                    columns |= {"group": pa.array(groups[kept]), "n": pa.array(n[kept]), "docs": pa.array(docs[kept])}
                yield pa.RecordBatch.from_pydict(columns)

    return fetch


def common_terms(documents: DataFrame, least: int = LEAST_DOCUMENTS, bits: int = DIGEST_BITS, sent_keys: int = SENT_KEYS) -> tuple[DataFrame, DataFrame]:
    """Counts of the common terms and their strings.

    `documents` has text and the hashes of its language and its group (language and source). The counts
    are key, own, group, n, n_lang (over the language) and first (true once for each term); the strings
    are key, own and term. `own` is the term's string where its key stands for several terms, else null.
    """
    spark = documents.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = documents.mapInArrow(_packed_counts(buckets, bits), "bucket int, keys array<long>, groups array<long>, n array<int>, docs array<int>")
    counts = checkpointed(packed.groupBy("bucket").applyInArrow(_kept(least), "key long, group long, n long, n_lang long, first boolean"))
    keys = counts.where("first").select("key")
    wanted = None
    if 0 < keys.count() <= sent_keys:
        wanted = spark.sparkContext.broadcast(np.sort(keys.toArrow()["key"].to_numpy()))
    found = documents.mapInArrow(_strings(bits, wanted), "key long, language long, term string")
    if wanted is None:
        found = found.join(keys, "key", "left_semi")
    named = F.struct("language", "term")
    names = checkpointed(found.groupBy("key").agg(F.min(named).alias("least"), F.max(named).alias("last")))
    whole = F.lit(None).cast("string").alias("own")
    columns = ("group", "n", "n_lang", "first")
    shared = names.where("least < last").select("key")
    if shared.isEmpty():
        return counts.select("key", whole, *columns), names.select("key", whole, "least.term")
    again = documents.mapInArrow(_strings(bits, wanted, counted=True), "key long, language long, term string, group long, n long, docs long").join(shared, "key", "left_semi")
    term = Window.partitionBy("language", "term")
    sums = again.groupBy("language", "key", "term", "group").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    split = checkpointed(
        sums.select("*", F.sum("docs").over(term).alias("held"), F.sum("n").over(term).alias("n_lang"), (F.row_number().over(term.orderBy("group")) == 1).alias("first"))
        .where(F.col("held") >= least)
        .withColumn("own", F.concat_ws(" ", "language", "term"))
    )
    single = counts.join(shared, "key", "left_anti").select("key", whole, *columns)
    return single.union(split.select("key", "own", *columns)), names.where("least = last").select("key", whole, "least.term").union(split.where("first").select("key", "own", "term"))


def _chance(n: Column | str, total: str, terms: str) -> Column:
    """Smoothed share of a term in units; whole numbers throughout."""
    n = F.col(n) if isinstance(n, str) else n
    return F.lit(1) + F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(UNIT), (F.col(total) + 2 * F.col(terms)).cast("decimal(20,0)"))


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


_PAIRS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed divergence of each pair of a language's sources over one bucket of its terms."""
    if not sources.num_rows:
        return _PAIRS.empty_table()
    names, absent = sources["source"].to_pylist(), sources["absent"].to_numpy()
    column = {name: k for k, name in enumerate(names)}
    coded = terms["source"].combine_chunks().dictionary_encode()
    place = np.array([column[name] for name in coded.dictionary.to_pylist()], np.int64)[coded.indices.to_numpy()] if len(terms) else np.empty(0, np.int64)
    _, row = np.unique(terms["number"].to_numpy(), return_inverse=True)
    order = np.argsort(row, kind="stable")
    row, place, chances = row[order], place[order], terms["p"].to_numpy()[order]
    sums = np.zeros((len(names), len(names)), np.int64)
    step, count = max(1, CELLS // len(names)), int(row[-1]) + 1 if len(row) else 0
    for at in range(0, count, step):
        low, high = np.searchsorted(row, [at, at + step])
        table = np.tile(absent, (min(step, count - at), 1))
        table[row[low:high] - at, place[low:high]] = chances[low:high]
        for k in range(len(names)):
            gaps = table - table[:, k : k + 1]
            sums[k] += (gaps * gaps // (table + table[:, k : k + 1])).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    columns = (sources["lang"].combine_chunks().take(pa.array(one)), [names[k] for k in one], [names[k] for k in other], sums[one, other])
    return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(columns, _PAIRS, strict=True)], schema=_PAIRS)


def source_divergence(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, bits: int = DIGEST_BITS, sent_keys: int = SENT_KEYS) -> DataFrame:
    """Compare the sources of each language by the terms they use: lang, source, part, item, value and rank.

    Part `pair` has every other source of the language with its divergence, summed over all common
    terms. Part `term` has the `top` terms that the source uses more than its language does. Ranks go
    by value, ties by the item's UTF-8 form. A common term is in at least `least` documents of the
    language. Its chance in a source is p = 1 + floor(UNIT (n + 2) / (N + 2 V)), for n of the source's N
    common terms and V different ones; two chances diverge by floor((p - q)^2 / (p + q)).

    Reads text, lang and source; null counts as empty. Repeated rows count as documents of their own.
    A language without common terms has pairs of value 0; one with a single source has no pairs. An
    empty table gives an empty result.
    """
    documents = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    hashed = documents.select(F.xxhash64("lang").alias("language"), F.xxhash64("lang", "source").alias("group"), "text")
    counts, names = common_terms(hashed, least, bits, sent_keys)
    groups = checkpointed(documents.select("lang", "source").distinct().withColumn("group", F.xxhash64("lang", "source")))
    buckets = 1 + counts.count() // BUCKET_COUNTS
    counts = counts.join(groups, "group")
    langs = counts.groupBy("lang").agg(F.sum("n").alias("total_lang"), F.count_if("first").alias("terms"))
    totals = counts.groupBy("group").agg(F.sum("n").alias("total"))
    sources = checkpointed(groups.join(totals, "group", "left").join(langs, "lang", "left").fillna(0, ["total", "total_lang", "terms"]))
    chances = counts.select("key", "own", "group", "n", "n_lang").join(sources, "group").select(
        "lang", "source", "key", "own", _chance("n", "total", "terms").alias("p"), _chance("n_lang", "total_lang", "terms").alias("q")
    )

    number = F.when(F.col("own").isNull(), F.col("key")).otherwise(F.xxhash64("key", "own"))
    terms = chances.select("lang", "source", "p", number.alias("number")).withColumn("bucket", F.pmod("number", F.lit(buckets)).cast("int"))
    absent = F.when(F.col("terms") > 0, _chance(F.lit(0), "total", "terms")).otherwise(1)
    everywhere = sources.select("lang", "source", absent.alias("absent"), F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    pairs = (
        terms.groupBy("lang", "bucket").cogroup(everywhere.groupBy("lang", "bucket"))
        .applyInArrow(_compare, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )

    own = Window.partitionBy("lang", "source")
    above = chances.where("p > q").withColumn("value", _divergence(F.col("p"), F.col("q")))
    best = above.withColumn("place", F.rank().over(own.orderBy(F.desc("value")))).where(F.col("place") <= top)
    same = (best["key"] == names["key"]) & best["own"].eqNullSafe(names["own"])
    terms = best.join(names, same).select("lang", "source", F.col("term").alias("item"), "value")

    ranked = F.row_number().over(own.orderBy(F.desc("value"), "item")).alias("rank")
    columns = ("lang", "source", "part", "item", "value", ranked)
    return pairs.withColumn("part", F.lit("pair")).select(*columns).union(terms.withColumn("part", F.lit("term")).select(*columns).where(F.col("rank") <= top))
