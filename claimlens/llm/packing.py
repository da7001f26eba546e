"""Packing tokenised documents into sequences of fixed length, by linear grouping.

1. Large pieces are sorted by length and dealt into groups of equal cardinality. Each counts as long
   as the largest of its group, so only a few sizes remain.
2. For these sizes the fullest configurations are found and used as often as the counts allow.
3. Actual pieces take the places of their groups, which frees what the rounding had added.
4. Small pieces go, longest first, where they fit best.

All of this is planned on the numbers of pieces of each length, at most one number for each length.
The plan names runs of alike sequences, so its size doesn't depend on the number of documents. Each
piece then finds its place by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import bisect
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from claimlens.llm.storage import checkpointed

SEQUENCE_TOKENS = 4096
#: Id after each document's last token.
END_OF_DOCUMENT = 1
GROUPS = 400
#: Pieces longer than this share of a sequence are large.
LARGE_SHARE = 1 / 3
#: Word pieces whose ids a Python worker keeps.
KEPT_PIECES = 500_000

_CHUNK = re.compile(r"[^\x20\x09-\x0D]+")
#: Characters whose lower case and Unicode normal form need no context, and how the vocabulary's own
#: pattern splits them.
_PLAIN = re.compile(r"[\x09-\x0D\x20-\x7E\xC0-\xFF]*")
_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xDF-\xF6\xF8-\xFF]+|[0-9]|[^\sa-z\xDF-\xF6\xF8-\xFF0-9]+")


class WordEncoder:
    """Ids of texts under a vocabulary whose tokens never span white space.

    The ids of a text are those of its pieces in order, so the tokenizer encodes each piece once.
    Chunks with characters out of the plain range, or with special tokens, go through it whole.
    """

    def __init__(self, file: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(file)
        self.model = self.tokenizer.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.symbols = {c: "".join(part for part, _ in level.pre_tokenize_str(chr(c))) for c in range(0x21, 0x100)}
        self.known: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        if "<|" not in text and _PLAIN.fullmatch(text):
            return _PIECE.findall(text.lower())
        pieces = []
        for chunk in _CHUNK.findall(text):
            pieces += _PIECE.findall(chunk.lower()) if "<|" not in chunk and _PLAIN.fullmatch(chunk) else [f" {chunk}"]
        return pieces

    def _encode(self, piece: str) -> bytes:
        if piece[0] == " ":
            ids = self.tokenizer.encode(piece[1:], add_special_tokens=False).ids
        else:
            ids = [token.id for token in self.model.tokenize(piece.translate(self.symbols))]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        pieces = self._pieces(text or "")
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        for piece in set(pieces).difference(self.known):
            self.known[piece] = self._encode(piece)
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4")


@cache
def word_encoder(file: str) -> WordEncoder:
    """One encoder for each Python worker."""
    return WordEncoder(file)


def tokenised_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each document's ids, with END_OF_DOCUMENT after them, into pieces of `capacity`.

    Returns doc_id, piece, start, length and ids. A null text counts as empty and gives one piece of
    one id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch, rows, parts = whole.slice(at, 500), [], []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                    ids = np.append(encoder.encode(text), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        rows.append((doc_id, piece, start, len(part)))
                        parts.append(part)
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)]
                ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(ends, np.concatenate(parts).view(np.int32))], ["doc_id", "piece", "start", "length", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids array<int>"
    )


class PackingPlan:
    """Where the pieces of each length go.

    A run is a number of sequences with equal contents: its first sequence, their count and what is
    filled. `places` has for each length the first rank, sequence and offset of each run it fills.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = GROUPS) -> None:
        self.capacity = capacity
        self.places: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        self.used = {length: 0 for length in counts}
        self.sequences = 0
        self.free: dict[int, list[tuple[int, int]]] = defaultdict(list)
        large = sorted((length for length in counts if length > capacity * LARGE_SHARE), reverse=True)
        self._place_large([(length, counts[length]) for length in large], groups)
        for length in sorted(set(counts) - set(large), reverse=True):
            self._best_fit(length, counts[length])

    def _put(self, length: int, count: int, sequence: int, filled: int) -> None:
        self.places[length].append((self.used[length], sequence, filled))
        self.used[length] += count

    def _place_large(self, lengths: list[tuple[int, int]], groups: int) -> None:
        total = sum(count for _, count in lengths)
        queues: list[list[list[int]]] = []
        dealt = 0
        for length, count in lengths:
            while count:
                room = -(-total * len(queues) // groups) - dealt
                if not queues or room <= 0:
                    queues.append([])
                    room = -(-total * len(queues) // groups) - dealt
                part = min(count, room)
                queues[-1].append([length, part])
                dealt += part
                count -= part
        sizes = [queue[0][0] for queue in queues]
        left = [sum(part for _, part in queue) for queue in queues]
        for first in range(len(queues)):
            while left[first]:
                configuration = self._fullest(sizes, left, first)
                times = min(left[group] // configuration.count(group) for group in set(configuration))
                for group in configuration:
                    left[group] -= times
                self._substitute(configuration, times, queues)

    def _fullest(self, sizes: list[int], left: list[int], first: int) -> list[int]:
        """Groups that fill a sequence best, beginning with `first`, by dynamic programming."""
        room = self.capacity - sizes[first]
        reached: dict[int, tuple[int, int] | None] = {0: None}
        for group in range(first, len(sizes)):
            spare = left[group] - (group == first)
            level = list(reached)
            for _ in range(min(spare, room // sizes[group])):
                level = [at + sizes[group] for at in level if at + sizes[group] <= room and at + sizes[group] not in reached]
                if not level:
                    break
                reached.update((at, (group, at - sizes[group])) for at in level)
            if room in reached:
                break
        configuration, at = [first], max(reached)
        while reached[at] is not None:
            group, at = reached[at]
            configuration.append(group)
        return configuration

    def _substitute(self, configuration: list[int], times: int, queues: list[list[list[int]]]) -> None:
        """Fill `times` new sequences with actual pieces, in runs of equal lengths."""
        runs = [(self.sequences, times, 0)]
        self.sequences += times
        for group in configuration:
            filled = []
            for sequence, count, used in runs:
                while count:
                    entry = queues[group][0]
                    part = min(count, entry[1])
                    self._put(entry[0], part, sequence, used)
                    filled.append((sequence, part, used + entry[0]))
                    sequence, count, entry[1] = sequence + part, count - part, entry[1] - part
                    if not entry[1]:
                        queues[group].pop(0)
            runs = filled
        for sequence, count, used in runs:
            if used < self.capacity:
                self.free[self.capacity - used].append((sequence, count))

    def _best_fit(self, length: int, count: int) -> None:
        rooms = sorted(room for room in self.free if room >= length)
        while count:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = self.capacity // length
                times = max(1, count // each)
                self.free[self.capacity] = [(self.sequences, times)]
                self.sequences += times
                rooms.append(self.capacity)
                continue
            room = rooms[at]
            sequence, number = self.free[room].pop()
            if not self.free[room]:
                del self.free[room]
                rooms.pop(at)
            each = min(room // length, max(1, count // number))
            part = min(number, count)
            for k in range(each):
                self._put(length, part, sequence, self.capacity - room + k * length)
            count -= part * each
            for start, size, rest in ((sequence, part, room - each * length), (sequence + part, number - part, room)):
                if size and rest:
                    if rest not in self.free and rest >= length:
                        bisect.insort(rooms, rest)
                    self.free[rest].append((start, size))

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of length and first rank, with each run's first sequence and offset."""
        rows = sorted(((length << 48) + rank, sequence, offset) for length, runs in self.places.items() for rank, sequence, offset in runs)
        return tuple(np.array(rows, np.int64).reshape(-1, 3).T)


def _narrowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids as bytes, two for each where they fit, else four."""
    for batch in batches:
        ids = batch.column("ids")
        values, ends = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
        width = 2 if values.max(initial=0) < 1 << 16 else 4
        buffers = [None, pa.py_buffer((ends * width).astype(np.int32)), pa.py_buffer(values.astype(f"<u{width}"))]
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.Array.from_buffers(pa.binary(), len(ids), buffers))


def _widened(column: pa.BinaryArray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece's ids end, and all ids as little-endian 32-bit numbers."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    _, offsets, data = column.buffers()
    places = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    widths = np.diff(places) // lengths
    if (widths == 2).all():
        return ends, np.frombuffer(data, "<u2", ends[-1], places[0]).astype("<i4")
    return ends, np.concatenate([np.frombuffer(data, f"<u{w}", n, at).astype("<i4") for w, n, at in zip(widths, lengths, places, strict=False)])


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> DataFrame:
    """`pieces` with their places, in as few sequences of `capacity` as the plan finds.

    Reads doc_id, piece, length (1 to `capacity`) and ids, and keeps all columns. Adds ids_crc32 (of
    the packed ids as little-endian 32-bit numbers), sequence_id and offset. The pieces of a sequence
    follow each other without gaps. Repeated rows are packed each. An empty table stays empty.
    """
    columns = [f"`{field.name}` {'binary' if field.name == 'ids' else field.dataType.simpleString()}" for field in pieces.schema]
    result = StructType([*pieces.schema, *(StructField(name, LongType()) for name in ("ids_crc32", "sequence_id", "offset"))])
    pieces = checkpointed(pieces.mapInArrow(_narrowed, ", ".join(columns)))
    spread = 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(spread)))
    sizes = pieces.groupBy("length", "part").count()
    before = sizes.select(
        F.col("length").alias("of_length"), F.col("part").alias("of_part"), (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before")
    )
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(PackingPlan(counts, capacity, groups).arrays())
    ranked = (
        pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1)
        .join(before, (F.col("length") == F.col("of_length")) & (F.col("part") == F.col("of_part")))
        .withColumn("rank", F.col("rank") + F.col("before"))
        .drop("part", "of_part", "of_length", "before")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sequences, offsets = plan.value
        for batch in batches:
            key = (batch.column("length").to_numpy() << 48) + batch.column("rank").to_numpy()
            run = np.searchsorted(keys, key, side="right") - 1
            ends, values = _widened(batch.column("ids"), batch.column("length").to_numpy())
            batch = batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.ListArray.from_arrays(ends.astype(np.int32), values))
            kept = [name for name in batch.schema.names if name != "rank"]
            digests = pa.array([zlib.crc32(values[start:end]) for start, end in zip(ends, ends[1:], strict=False)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), digests, pa.array(sequences[run] + key - keys[run]), pa.array(offsets[run])], [*kept, "ids_crc32", "sequence_id", "offset"]
            )

    return ranked.mapInArrow(place, result)
