"""Repeated phrases, near duplicates, benchmark passages and packing against plain Python."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from claimlens.llm.decontamination import benchmark_overlaps
from claimlens.llm.jobs import packed_sequences
from claimlens.llm.near_duplicates import near_duplicates
from claimlens.llm.packing import PackingPlan, pack_pieces, tokenised_pieces
from claimlens.llm.repeated_phrases import _needed, remove_repeated_phrases, requested_phrases, text_divisions

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture
def rows(words):
    """Copies, near copies, shared passages, odd white space, and texts that are null, empty or long."""
    base, shared = words(200), words(13)
    edited = base.split()
    edited[50] = "changed"
    return [
        (1, base), (2, base), (3, " ".join(edited)), (4, f"{words(40)} {shared} {words(30)}"), (5, f"{words(9)}\t{shared.replace(' ', '  ')}\n{words(9)}"),
        (6, None), (7, ""), (8, " \n"), (9, words(3)), (10, f"{words(20_000)} {shared}"), (11, "é ü " * 40), (12, shared), (12, shared), (13, " ".join(shared.split()[:12])),
    ]


def test_repeated_phrases_equal_a_plain_search(table, rows):
    first: dict[tuple, int] = {}
    texts = [(i, SPLIT.findall(text or "")) for i, text in rows]
    for i, own in texts:
        for k in range(len(own) - 12):
            phrase = tuple(own[k : k + 13])
            first[phrase] = min(first.get(phrase, i), i)
    expected = []
    for i, own in texts:
        gone = [False] * len(own)
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < i:
                gone[k : k + 13] = [True] * 13
        kept = " ".join(word for word, x in zip(own, gone, strict=True) if not x)
        expected.append((i, len(own), sum(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    assert sorted(map(tuple, remove_repeated_phrases(table(rows)).collect())) == sorted(expected)


def test_near_duplicates_group_copies_and_leave_others(table, rows):
    found = near_duplicates(table(rows)).collect()
    assert len(found) == len(rows)
    groups = {row.doc_id: row.class_id for row in found}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, 10: 10, 11: 11, 12: 12, 13: 12}


def test_groups_hold_every_similar_pair_of_a_large_group(table, words):
    """Texts a few edits from one original: many are near the threshold, and some are like a few others only."""
    pick, base, texts = random.Random(11), words(200).split(), []
    for k in range(400):
        own = list(base)
        for place in pick.sample(range(200), 2 + k % 5):
            own[place] = f"w{pick.randrange(10**6)}"
        texts.append(" ".join(own))
    texts += ["a b c d e " * 30, "a b c d e " * 36, "a b c d e " * 60]
    group = {row.doc_id: row.class_id for row in near_duplicates(table([*enumerate(texts)])).collect()}
    bags = [collections.Counter(zip(*(text.split()[k:] for k in range(5)), strict=False)) for text in texts]
    pairs = [(i, j) for j in range(len(bags)) for i in range(j) if (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total()]
    assert len(pairs) > 100 and all(group[i] == group[j] for i, j in pairs)
    assert group[400] == group[401] != group[402]


def test_benchmark_passages_are_found_with_replaced_words(spark, table, words):
    item = words(40)
    replaced = item.split()
    for k in (5, 17, 30):
        replaced[k] = "other"
    documents = table([(1, f"{words(50)} {item.upper()}. {words(50)}"), (2, f"{words(9)} {' '.join(replaced)}"), (3, words(300)), (4, None), (5, " ".join(item.split()[:9])), (1, item)])
    items = spark.createDataFrame([(7, item), (8, None), (9, "short"), (7, item)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_overlaps(documents, items).collect()) == [(1, 7), (2, 7)]


@pytest.mark.parametrize(("n", "changed"), [(20, 4), (19, 3), (15, 3), (14, 2), (10, 2), (9, 1), (5, 1), (4, 0), (1, 0)])
def test_benchmark_items_are_found_wherever_words_are_replaced(spark, table, words, n, changed):
    item = words(n, "abcdefghijklmnop").split()
    places = list(itertools.combinations(range(n), changed))
    documents = [(k, " ".join([words(3, "xyz"), *("other" if i in own else word for i, word in enumerate(item)), words(3, "xyz")])) for k, own in enumerate(places)]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert benchmark_overlaps(table(documents), items).count() == len(places)


def test_exact_excerpts_of_benchmark_items_are_found(spark, table, words):
    item = words(40).split()
    documents = table([(n, " ".join([words(20, "xyz"), *item[9 : 9 + n], words(20, "xyz")])) for n in (12, 13, 15, 20)])
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.similarity) for r in benchmark_overlaps(documents, items).collect()}
    assert found == {13: (13, 1.0), 15: (13, 1.0), 20: (20, 1.0)}


@pytest.mark.parametrize("lengths", [[4096] * 3 + [1] * 2, [2049] * 7, [3000, 1096] * 9, random.Random(3).sample(range(1, 4097), 3000)])
def test_plan_packs_without_gaps(lengths):
    counts = collections.Counter(lengths)
    plan = PackingPlan(dict(counts), 4096)
    filled = collections.defaultdict(list)
    for length, count in counts.items():
        starts = [*plan.places[length], (count, 0, 0)]
        for (rank, sequence, offset), (after, _, _) in zip(starts, starts[1:], strict=False):
            for k in range(after - rank):
                filled[sequence + k].append((offset, length))
    assert sum(map(len, filled.values())) == len(lengths)
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(filled) <= max(-(-sum(lengths) // 4096) * 1.03, sum(length > 2048 for length in lengths))


def test_packed_pieces_hold_the_library_s_ids(table, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    odd = [*rows, (20, "Don't ΑΣ İ x<|endoftext|>y 12½ “q” á")]
    pieces = collections.defaultdict(list)
    for row in pack_pieces(tokenised_pieces(table(odd), file)).collect():
        pieces[row.doc_id].append(row)
    for doc_id, text in odd:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[doc_id], key=lambda row: row.piece)
        if doc_id == 12:  # there twice
            own = own[:1]
        assert [x for row in own for x in row.ids] == ids
        assert all(row.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in row.ids)) for row in own)


def test_the_packing_job_writes_every_token(spark, table, rows, tmp_path):
    documents = table(rows)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = packed_sequences(spark, str(tmp_path)).collect()
    assert found and all(len(row.ids) == row.length and row.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in row.ids)) for row in found)
    last = corpus_pipeline.packed(spark, documents, str(tmp_path)).collect()
    assert sorted((row.doc_id, row.piece, row.ids) for row in last) == sorted((row.doc_id, row.piece, row.ids) for row in found)


def test_empty_tables_give_empty_results(spark, table):
    empty = table([])
    items = spark.createDataFrame([], "item_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (remove_repeated_phrases(empty), near_duplicates(empty), benchmark_overlaps(empty, items), pack_pieces(tokenised_pieces(empty, file))):
        assert result.count() == 0


def test_common_phrases_are_thinned_without_loss():
    """Each phrase keeps its first document and, for each shard, whether a later document holds it."""
    pick = np.random.default_rng(5)
    common = pick.integers(0, 1 << 64, 5, dtype=np.uint64)
    hashes = np.concatenate([pick.choice(common, 4000), pick.integers(0, 1 << 64, 1000, dtype=np.uint64)])
    docs = pick.integers(-50, 3000, len(hashes))

    def facts(hashes, docs):
        first = {}
        for phrase, doc in zip(hashes.tolist(), docs.tolist(), strict=True):
            first[phrase] = min(first.get(phrase, doc), doc)
        return first, {(phrase, doc % 16) for phrase, doc in zip(hashes.tolist(), docs.tolist(), strict=True) if doc > first[phrase]}

    needed = _needed(hashes, docs, 16)
    assert needed[4000:].all() and needed[:4000].sum() <= 5 * 17
    assert facts(hashes[needed], docs[needed]) == facts(hashes, docs)


def test_passage_of_very_many_documents_stays_in_the_first_only(table, words):
    shared = words(13)
    texts = [(k, f"before{k} {shared} after{k}") for k in range(300)]
    assert {row.doc_id: row.n_removed for row in remove_repeated_phrases(table(texts)).collect()} == {k: 13 * (k > 0) for k in range(300)}


def test_rows_between_buckets_and_shards_do_not_follow_the_partitions(spark, table, words):
    shared = words(400)
    texts = table([(k, f"{shared} {k}") for k in range(200)]).select("doc_id", "text")
    partitions, rows = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for number in ("8", "200"):
            spark.conf.set("spark.sql.shuffle.partitions", number)
            rows.append(requested_phrases(texts, 13, *text_divisions(texts)).count())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert rows[0] == rows[1] <= 400
