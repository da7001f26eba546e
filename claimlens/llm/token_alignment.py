"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

One is a byte-level tokenizer with character offsets (A), the other a piece tokenizer with byte
spans (B). Both are read from the vocabulary files of their libraries. Where the tokens of both end
at the same byte, a group of tokens ends, and its last two tokens are linked.

Tokens that spell a text end where their own bytes do. The libraries' offsets are coarser: tokens within
a character of several bytes all carry the span of the whole character.

Neither vocabulary has a token that goes on from a word into a space. So a text is cut at such
spaces, and each worker tokenises and aligns a stretch once, however often it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import checkpointed

#: Stretches of text whose alignment a Python worker keeps.
KEPT_STRETCHES = 400_000
#: Texts aligned at once.
SLICE_ROWS = 500

_SPACE = "▁"
_BORDER = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def byte_ends(spans: list[tuple[int, int]], tokens: list[bytes]) -> list[int]:
    """Where each token ends, from the bytes that the library says it spans.

    Tokens that share a character have overlapping or empty spans; the end of each of them but the
    last is found by its own bytes.
    """
    ends, at = [], 0
    for k, (_, end) in enumerate(spans):
        following = spans[k + 1][0] if k + 1 < len(spans) else end
        at = end if at < end <= following and end - at == len(tokens[k]) else at + len(tokens[k])
        ends.append(at)
    return ends


def _written_numbers(count: int) -> np.ndarray:
    """The digits of each number below `count` in a row of bytes, after zeros, with room for one more byte."""
    width = len(str(count))
    return np.frombuffer(b"".join(str(k).encode().rjust(width, b"\0") + b"\0" for k in range(count)), np.uint8).reshape(count, width + 1)


class TokenAligner:
    """Aligns the tokens of a tokenizers file (A) and a sentencepiece model (B)."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        letters = _byte_letters()
        self.a_bytes = {i: bytes(map(letters.__getitem__, token)) for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes.fromhex(m[1]) if (m := _BYTE_PIECE.fullmatch(piece)) else piece.replace(_SPACE, " ").encode() for piece in pieces]
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_sizes[list(self.a_bytes)] = list(map(len, self.a_bytes.values()))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.written = _written_numbers(max(len(self.a_sizes), len(pieces)))
        #: A link is the number a * pieces + b.
        self.pieces = len(pieces)
        self.border = None if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces) else _BORDER
        self.known: dict[str, tuple[str, bytes, int, int] | None] = {}

    def _spelled(self, ids: list[list[int]], tokens: dict[int, bytes] | list[bytes], texts: list[bytes]) -> np.ndarray:
        """Whether the tokens of each stretch spell it."""
        return np.array([b"".join(map(tokens.__getitem__, own)) == text for own, text in zip(ids, texts, strict=True)], bool)

    def _align(self, texts: list[str]) -> Iterator[tuple[str, bytes, int, int] | None]:
        """Groups, links and numbers of tokens of each stretch; None if the tokens don't spell it."""
        data = [f" {text}".encode() for text in texts]
        a_ids = [found.ids for found in self.a.encode_batch([f" {text}" for text in texts], add_special_tokens=False)]
        b_ids = self.b.encode(texts, out_type=int, num_threads=1)
        spelled = self._spelled(a_ids, self.a_bytes, data) & self._spelled(b_ids, self.b_bytes, data)
        sides = []
        for ids, sizes in ((a_ids, self.a_sizes), (b_ids, self.b_sizes)):
            own = [x for x, kept in zip(ids, spelled.tolist(), strict=True) if kept]
            flat = np.fromiter(chain.from_iterable(own), np.int64)
            sides.append((flat, np.cumsum(sizes[flat]), np.fromiter(map(len, own), np.int64, len(own))))
        (a, a_ends, n_a), (b, b_ends, n_b) = sides
        # Both sides spell the same bytes, so the places in all stretches together can be compared.
        _, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        links = a[a_last] * self.pieces + b[b_last]
        # Even numbers are the A sides of groups, odd ones the B sides.
        side = np.concatenate([2 * np.searchsorted(a_last, np.arange(len(a))), 2 * np.searchsorted(b_last, np.arange(len(b))) + 1])
        order = np.argsort(side, kind="stable")
        side, written = side[order], self.written[np.concatenate([a, b])[order]]
        ends_side = np.concatenate([side[1:] != side[:-1], [True]])[: len(side)]
        written[:, -1] = np.where(ends_side, np.where(side % 2, ord(";"), ord("|")), ord(","))
        places = np.concatenate([[0], np.cumsum(np.count_nonzero(written, axis=1))])[np.concatenate([[0], np.cumsum(n_a + n_b)])].tolist()
        groups, linked = written[written != 0].tobytes().decode(), links.tobytes()
        link_ends = 8 * np.searchsorted(a_last, np.concatenate([[0], np.cumsum(n_a)]))
        found = zip(pairwise(places), pairwise(link_ends.tolist()), n_a.tolist(), n_b.tolist(), strict=True)
        for kept in spelled.tolist():
            if kept:
                (first, end), (first_link, link_end), own_a, own_b = next(found)
                yield groups[first : end - 1], linked[first_link:link_end], own_a, own_b
            else:
                yield None

    def align(self, texts: list[str | None]) -> list[tuple[str, np.ndarray, int, int]]:
        """Groups, links and numbers of tokens of each text."""
        split = self.border.split if self.border else lambda text: [text]
        parts = [split(text) if text else [] for text in texts]
        if len(self.known) > KEPT_STRETCHES:
            self.known.clear()
        new = list(set().union(*parts).difference(self.known))
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            self.known.update(zip(some, self._align(some), strict=True))
        found = []
        for own in parts:
            aligned = list(map(self.known.__getitem__, own))
            if not own or None in aligned:
                found.append(("", np.empty(0, np.int64), 0, 0))
            else:
                groups, links, n_a, n_b = (map(itemgetter(k), aligned) for k in range(4))
                found.append((";".join(groups), np.frombuffer(b"".join(links), np.int64), sum(n_a), sum(n_b)))
        return found


@cache
def token_aligner(byte_file: str, piece_file: str) -> TokenAligner:
    """One aligner for each Python worker."""
    return TokenAligner(byte_file, piece_file)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values) if values else [], kind))


def align_tokens(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The token groups of each text: doc_id, n_a, n_b, groups and links.

    Reads doc_id and text; each row gives a row. `groups` lists the ids of both sides, as in
    `a1,a2|b1;a3|b2,b3`. `links` has for each group its last tokens, as a * pieces + b for the
    piece vocabulary's size. A text that is null or empty, or that the tokens don't spell with a space
    before it, has no tokens. Special tokens in a text are plain text. An empty table gives an empty
    result.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = token_aligner(byte_file, piece_file)
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                groups, links, n_a, n_b = zip(*aligner.align(batch.column("text").to_pylist()), strict=True)
                columns = [batch.column("doc_id"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), _lists(links, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "groups", "links"])

    return documents.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, n_a long, n_b long, groups string, links array<long>")


def count_links(aligned: DataFrame) -> DataFrame:
    """Occurrences of each link over all rows: link and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link, n = np.unique(batch.column("links").flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(link), pa.array(n)], ["link", "n"])

    return aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame, pieces: int) -> DataFrame:
    """`aligned` with n_best and count_sum in place of its links.

    A link's count is how often it occurs in all rows. `count_sum` adds these counts up; `n_best` counts
    the links that no other link of their B token exceeds.

    The counts go to every task. Of two linked tokens the shorter is an ending of the longer, so there
    are never more different links than the tokens of both vocabularies have bytes.
    """
    counts = count_links(aligned).orderBy("link").toArrow()
    link, n = counts["link"].to_numpy(), counts["n"].to_numpy()
    highest = np.zeros(pieces, np.int64)
    np.maximum.at(highest, link % pieces, n)
    shared = aligned.sparkSession.sparkContext.broadcast((link, n, n == highest[link % pieces]))
    kept = [field for field in aligned.schema if field.name != "links"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = shared.value
        for batch in batches:
            column = batch.column("links")
            ends = column.offsets.to_numpy() - column.offsets[0].as_py()
            at = np.searchsorted(link, column.flatten().to_numpy())
            sums = [np.concatenate([[0], np.cumsum(values[at])])[ends] for values in (best.astype(np.int64), n)]
            yield pa.RecordBatch.from_arrays([*(batch.column(field.name) for field in kept), *(pa.array(np.diff(x)) for x in sums)], [*(field.name for field in kept), "n_best", "count_sum"])

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in kept)
    return aligned.mapInArrow(rate, f"{schema}, n_best long, count_sum long")


def alignment_summary(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row for each document: its tokens, groups and links, how common the links are, and a digest.

    Columns doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best and count_sum. See
    `align_tokens` and `rate_links`; a text without tokens has zeros and an empty digest.
    """
    size = F.size("links").cast("long")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(documents, byte_file, piece_file).select(
        "doc_id", "n_a", "n_b", size.alias("n_groups"), size.alias("n_links"), digest.alias("groups_sha256"), "links"
    )
    return rate_links(checkpointed(aligned), token_aligner(byte_file, piece_file).pieces)
