"""Removal of passages that an earlier document already holds.

A phrase is `size` consecutive words. Every occurrence of a phrase is removed but those in the
document with the smallest id that holds it. The work runs in three steps:

1. Phrase hashes meet in buckets. They show which phrases recur, which document owns each (the one
   with the smallest id) and which shards of documents repeat it.
2. The owners' texts give the recurring passages in full, and each passage goes to the shards that
   need it: once to a shard, however many of its documents repeat the passage.
3. Each shard compiles an Aho-Corasick automaton from its passages and streams all its documents
   through it. Hits are extended word by word, so only real repeats are removed.

Hashes are compared in all 64 bits, and no step sees more than one bucket or shard at a time. Their
numbers follow the amount of text, so that each holds a bounded share of it. A phrase that very many
documents hold is thinned out before it is sent: each shard needs it only once.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.words import hashed_words, row_shingles

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PHRASE_WORDS = 13
#: Bytes of a phrase hash that are sent; the bucket has the leading byte.
_SENT = 7
#: Text whose phrases meet in one bucket, and text of one shard, in bytes on average.
BUCKET_BYTES, SHARD_BYTES = 1 << 23, 1 << 22
#: Fewest leading bits of a hash that tell its bucket, and fewest shards.
_LEAST_BITS, _LEAST_SHARDS = 8, 8
#: Phrases that are sorted into buckets at once.
SENT_PHRASES = 1 << 21
#: Leading bits of a hash by which common phrases are noticed, and how many phrases more than usual share them then.
_SLOT_BITS, _COMMON = 20, 64


def _pack(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :_SENT].tobytes()


def _unpack(blob: bytes) -> np.ndarray:
    wide = np.zeros((len(blob) // _SENT, 8), np.uint8)
    wide[:, :_SENT] = np.frombuffer(blob, np.uint8).reshape(-1, _SENT)
    return wide.view("<u8").ravel()


def _narrow(values: np.ndarray) -> bytes:
    """Differences of a mostly rising sequence, in the fewest bytes, after their width."""
    steps = np.diff(values, prepend=0)
    first, rest = steps[:1], steps[1:]
    width = next(w for w in (1, 2, 4, 8) if w == 8 or not len(rest) or np.abs(rest).max() < 1 << (8 * w - 1))
    return bytes([width]) + first.astype("<i8").tobytes() + rest.astype(f"<i{width}").tobytes()


def _widen(blob: bytes) -> np.ndarray:
    rest = np.frombuffer(blob, f"<i{blob[0]}", offset=9).astype(np.int64)
    return np.cumsum(np.concatenate([np.frombuffer(blob, "<i8", 1, 1), rest]))


def _groups(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each key of a sorted array with its slice."""
    if len(keys):
        edges = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            yield int(keys[a]), slice(a, b)


def _needed(hashes: np.ndarray, docs: np.ndarray, shards: int) -> np.ndarray:
    """Which occurrences tell all about their phrase: its first document, and whether each shard has a later one.

    Of a common phrase these are the smallest document of all and the largest of each shard. Other
    phrases stay whole.
    """
    slots = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
    at = np.flatnonzero((np.bincount(slots) > _COMMON + 4 * (len(slots) >> _SLOT_BITS))[slots]) if len(slots) else slots
    needed = np.ones(len(hashes), bool)
    if len(at):
        needed[at] = False
        shard = docs[at] % shards
        order = np.lexsort((docs[at], shard, hashes[at]))
        phrase, shard = hashes[at][order], shard[order]
        needed[at[order[np.append((phrase[1:] != phrase[:-1]) | (shard[1:] != shard[:-1]), True)]]] = True
        order = np.lexsort((docs[at], hashes[at]))
        phrase = hashes[at][order]
        needed[at[order[np.append(True, phrase[1:] != phrase[:-1])]]] = True
    return needed


def _phrase_buckets(size: int, bucket_bits: int, shards: int):
    """Send phrase hashes to their buckets, each with its document."""

    def rows(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, docs = (np.concatenate(x) for x in zip(*found, strict=True))
        needed = _needed(hashes, docs, shards)
        hashes, docs = hashes[needed], docs[needed]
        bucket = (hashes >> np.uint64(64 - bucket_bits)).astype(np.uint16 if bucket_bits <= 16 else np.int32)
        order = np.argsort(bucket, kind="stable")
        hashes, docs = hashes[order], docs[order]
        sent = [(key, _pack(hashes[part]), _narrow(docs[part])) for key, part in _groups(bucket[order])]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*sent, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["bucket", "phrases", "docs"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            for words in hashed_words(batch.column("text")):
                hashes, row, _ = row_shingles(words, size)
                found.append((hashes, ids[words.first_row + row]))
                waiting += len(hashes)
                if waiting >= SENT_PHRASES:
                    yield rows(found)
                    found, waiting = [], 0
        if waiting:
            yield rows(found)

    return send


_REQUESTS = pa.schema([("shard", pa.int32()), ("owners", pa.binary()), ("phrases", pa.binary()), ("targets", pa.binary())])


def _recurring(shards: int):
    """Of one bucket: the phrases of several documents, by owner, and the shards that repeat them."""

    def find(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([_unpack(x) for x in table["phrases"].to_pylist()])
        docs = np.concatenate([_widen(x) for x in table["docs"].to_pylist()])
        order = np.argsort(hashes)
        hashes = hashes[order]
        same = hashes[1:] == hashes[:-1]
        again = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        hashes, docs = hashes[again], docs[order[again]]
        first = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
        owners = np.minimum.reduceat(docs, np.flatnonzero(first))[np.cumsum(first) - 1] if len(docs) else docs
        later = docs > owners
        hashes, owners, targets = hashes[later], owners[later], docs[later] % shards
        once = np.lexsort((targets, hashes))
        once = once[np.append(True, (np.diff(hashes[once]) != 0) | (np.diff(targets[once]) != 0))[: len(once)]]
        once = once[np.lexsort((owners[once], owners[once] % shards))]
        hashes, owners, targets = hashes[once], owners[once], targets[once]
        rows = [(key, _narrow(owners[part]), _pack(hashes[part]), _narrow(targets[part])) for key, part in _groups(owners % shards)]
        return pa.Table.from_pylist([dict(zip(_REQUESTS.names, row, strict=True)) for row in rows], _REQUESTS)

    return find


_PASSAGES = pa.schema([("shard", pa.int32()), ("owner", pa.int64()), ("passage", pa.string())])


def _passages(size: int):
    """Cut the recurring passages out of their owners' texts, for each shard that repeats them."""

    def cut(documents: pa.Table, requests: pa.Table) -> pa.Table:
        if not requests.num_rows or not documents.num_rows:
            return _PASSAGES.empty_table()
        owners, phrases, targets = (np.concatenate([f(x) for x in requests[c].to_pylist()]) for c, f in (("owners", _widen), ("phrases", _unpack), ("targets", _widen)))
        order = np.lexsort((phrases, owners))
        owners, phrases, targets = owners[order], phrases[order], targets[order]
        requested = {owner: part for owner, part in _groups(owners)}
        ids = documents["doc_id"].to_numpy()
        documents = documents.take(np.flatnonzero(np.isin(ids, owners)))
        ids, texts, out = documents["doc_id"].to_pylist(), documents["text"].combine_chunks(), []
        for words in hashed_words(texts):
            hashes, rows, at = row_shingles(words, size)
            hashes &= np.uint64((1 << 8 * _SENT) - 1)
            for row, part in _groups(rows):
                owner = ids[words.first_row + row]
                own, starts = phrases[requested[owner]], at[part] - words.bounds[row]
                low = np.searchsorted(own, hashes[part])
                high = np.searchsorted(own, hashes[part], side="right")
                counts = high - low
                pick = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
                shard, start = targets[requested[owner]][pick], np.repeat(starts, counts)
                order = np.lexsort((start, shard))
                shard, start = shard[order], start[order]
                text = WORD.findall(texts[words.first_row + row].as_py())
                edges = np.flatnonzero((np.diff(shard) != 0) | (np.diff(start) > 1)) + 1
                for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(start)], strict=True):
                    if b > a:
                        out.append((int(shard[a]), owner, " ".join(text[start[a] : start[b - 1] + size])))
        return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out, strict=True), _PASSAGES, strict=True)], schema=_PASSAGES) if out else _PASSAGES.empty_table()

    return cut


class PhraseAutomaton:
    """Finds every run of at least `size` words that a text shares with one of the passages.

    The automaton reads each word as a short code of fixed width, and words of no passage as one
    unknown code. Each passage is cut into tiles of (size + 1) / 2 words. Any `size` consecutive words of a
    passage hold a whole tile, so the automaton meets every shared run in at least one tile.
    """

    def __init__(self, passages: list[tuple[int, str]], size: int) -> None:
        self.size, self.tile = size, (size + 1) // 2
        self.passages = [(owner, passage.split(" ")) for owner, passage in passages]
        numbers: dict[str, int] = {}
        for _, words in self.passages:
            for word in words:
                numbers.setdefault(word, len(numbers))
        self.width = max(1, (len(numbers).bit_length() + 5) // 6)
        self.codes = {word: "".join(chr(1 + 64 * (k > 0) + (n >> 6 * k) % 64) for k in range(self.width)) for word, n in numbers.items()}
        self.unknown = "\0" * self.width
        tiles: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words) in enumerate(self.passages):
            for at in range(0, len(words) - self.tile + 1, self.tile):
                tiles["".join(map(self.codes.__getitem__, words[at : at + self.tile]))].append((number, at))
        self.automaton = ahocorasick.Automaton()
        for tile, places in tiles.items():
            self.automaton.add_word(tile, places)
        if tiles:
            self.automaton.make_automaton()

    def repeated(self, doc_id: int, words: list[str]) -> np.ndarray:
        """Which words lie in a run that a passage of an earlier document holds too."""
        covered = np.zeros(len(words), bool)
        if len(words) < self.size or not len(self.automaton):
            return covered
        done: dict[tuple[int, int], int] = {}
        for end, places in self.automaton.iter("".join(map(self.codes.get, words, repeat(self.unknown)))):
            at = end // self.width - self.tile + 1
            for number, place in places:
                owner, passage = self.passages[number]
                if owner >= doc_id or done.get((number, at - place), -1) > at:
                    continue
                low, high = 0, self.tile
                while low < min(at, place) and words[at - low - 1] == passage[place - low - 1]:
                    low += 1
                while at + high < len(words) and place + high < len(passage) and words[at + high] == passage[place + high]:
                    high += 1
                done[number, at - place] = at + high
                if low + high >= self.size:
                    covered[at - low : at + high] = True
        return covered


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()), ("kept_sha256", pa.string())])


def _without_repeats(size: int, with_text: bool):
    def remove(documents: pa.Table, passages: pa.Table) -> pa.Table:
        automaton = PhraseAutomaton(sorted(set(zip(passages["owner"].to_pylist(), passages["passage"].to_pylist(), strict=True))), size)
        rows = []
        for chunk in documents.to_batches(max_chunksize=1000):
            for doc_id, text in zip(chunk["doc_id"].to_pylist(), chunk["text"].to_pylist(), strict=True):
                words = WORD.findall(text or "")
                covered = automaton.repeated(doc_id, words)
                removed = int(covered.sum())
                if removed:
                    words = [word for word, gone in zip(words, covered.tolist(), strict=True) if not gone]
                kept = " ".join(words)
                rows.append((doc_id, len(covered), removed, kept if with_text else None, hashlib.sha256(kept.encode()).hexdigest()))
        return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), _KEPT, strict=True)], schema=_KEPT) if rows else _KEPT.empty_table()

    return remove


def text_divisions(texts: DataFrame) -> tuple[int, int]:
    """Bits of a hash that tell its bucket, and the number of shards, for this much text.

    Each bucket writes a row to each shard that it has something for, so neither number may follow
    the session's shuffle partitions: many of them would mean many more rows than documents.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(_LEAST_BITS, (size // BUCKET_BYTES).bit_length()), max(_LEAST_SHARDS, -(-size // SHARD_BYTES))


def requested_phrases(texts: DataFrame, size: int, bucket_bits: int, shards: int) -> DataFrame:
    """The phrases of several documents, packed for the shard of their owner, with the shards that repeat them."""
    sent = texts.mapInArrow(_phrase_buckets(size, bucket_bits, shards), "bucket int, phrases binary, docs binary")
    return sent.groupBy("bucket").applyInArrow(_recurring(shards), "shard int, owners binary, phrases binary, targets binary")


def remove_repeated_phrases(documents: DataFrame, size: int = PHRASE_WORDS, with_text: bool = True) -> DataFrame:
    """Remove each word in a phrase of `size` words that also begins in a document with a smaller id.

    Reads `doc_id` and `text` and ignores other columns. Returns doc_id, n_words, n_removed,
    kept_text (kept words joined by one space; null without `with_text`) and kept_sha256 of its
    UTF-8 form. Words are runs without ASCII white space. A null or empty text has no words and
    stays as an empty one. Rows with the same doc_id count as one document, so they never remove
    each other's words, and each gives a row. Rows without a doc_id are left out, as they have no
    place in the order. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    bucket_bits, shards = text_divisions(texts)
    requests = requested_phrases(texts, size, bucket_bits, shards)
    sharded = texts.withColumn("shard", F.pmod("doc_id", F.lit(shards)).cast("int")).groupBy("shard")
    passages = sharded.cogroup(requests.groupBy("shard")).applyInArrow(_passages(size), "shard int, owner long, passage string")
    return sharded.cogroup(passages.groupBy("shard")).applyInArrow(
        _without_repeats(size, with_text), "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    )
