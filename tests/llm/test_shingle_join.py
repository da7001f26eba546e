"""The shingle join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from claimlens.llm.set_search import block_parts, find_links, similar_sets
from claimlens.llm.shingle_join import _from_planes, _likely, _planes, segment_keys, shingle_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if 0 < len(words) < 4:
        return {tuple(words)}
    return {tuple(words[k : k + 4]) for k in range(len(words) - 3)}


def plain(rows):
    """Components over all pairs of rows."""
    sets, group = [shingles(text) for _, text in rows], list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            shared = len(one & sets[j])
            if one and 100 * shared >= 85 * (len(one) + len(sets[j]) - shared) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        least[g] = min(least.get(g, doc_id), doc_id)
    return sorted((doc_id, len(own), least[g]) for (doc_id, _), own, g in zip(rows, sets, group, strict=True))


def edited(text, times, pick):
    words = text.split(" ")
    for _ in range(times):
        words[pick.randrange(len(words))] = f"w{pick.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture
def rows(words):
    pick = random.Random(3)
    close, common = words(160), words(60)
    texts = [edited(close, 2 + k % 5, pick) for k in range(150)]
    texts += [f"{common} {words(n)}" for n in range(3, 60)]
    for n in (1, 3, 4, 8, 9, 10, 12, 20, 40, 90):
        base = words(n)
        texts += [base, base.upper(), f"{base} end", *(edited(base, k, pick) for k in (1, 1, 2))]
    texts += [None, "", " \n", close, close, f"{words(9000)} x", "É a b c d", "é a b c d"]
    pick.shuffle(texts)
    return [*enumerate(texts), (4, texts[4]), (5, "another text of the same document")]


@pytest.mark.parametrize("part", [4_000_000, 3_000])
def test_components_equal_a_comparison_of_all_pairs(table, rows, part):
    found = sorted(map(tuple, shingle_components(table(rows), part_shingles=part).collect()))
    assert found == plain(rows)


def test_similar_sets_agree_in_a_segment():
    pick = np.random.default_rng(5)
    for size in [*range(6, 60), 100, 500]:
        for _ in range(20):
            shared, extra = pick.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2), pick.integers(0, 1 << 63, size, dtype=np.uint64)
            differ = 15 * size // 85
            left = int(pick.integers(0, differ + 1))
            sets = [np.sort(np.concatenate([shared, extra[:left]])), np.sort(np.concatenate([shared, extra[left:differ]]))]
            row, key = segment_keys(np.repeat([0, 1], [len(x) for x in sets]), np.concatenate(sets), 2, 85)
            assert not differ or np.intersect1d(key[row == 0], key[row == 1]).size


def test_marked_sets_search_all_others():
    sets = [np.arange(k, k + 100) for k in (0, 4, 8, 300)]
    blocks = np.zeros(4, np.int64)
    assert find_links(sets, blocks, np.array([False, True, False, False]), 85) == [(1, 0), (1, 2)]
    assert len(find_links(sets, blocks, None, 85)) == 2


def test_an_empty_table_has_no_components(table):
    assert shingle_components(table([])).count() == 0


def test_keys_are_sent_short_and_few_other_texts_are_read_again(spark):
    keys = np.array([5, 1 << 39, 7], np.uint64)
    assert len(_planes(keys, 5)) == 15 and _from_planes(_planes(keys, 5), 5).tolist() == keys.tolist()
    rows = spark.range(-500, 20_000).withColumnRenamed("id", "doc_id")
    wanted = {row.doc_id for row in rows.where("doc_id % 100 = 0").collect()}
    kept = [row.doc_id for row in _likely(rows, rows.where("doc_id % 100 = 0")).collect()]
    assert wanted <= set(kept) and len(kept) < len(wanted) + 20


def test_another_text_with_the_same_id_is_not_taken_for_the_set(table, words):
    # Texts made up for this test; two different ones share an id.
    first, other = words(60), words(60)
    rows = [(1, first), (1, other), (2, first + " end"), (3, other + " end")]
    assert sorted(map(tuple, shingle_components(table(rows)).select("doc_id", "component_id").collect())) == [(1, 1), (1, 1), (2, 1), (3, 1)]


def test_shingles_of_known_blocks_are_shuffled_once(spark):
    sets = spark.createDataFrame([(k, 0, 100, list(range(k, k + 100))) for k in (0, 4, 300)], "set_id long, block long, n long, shingles array<long>")
    parts = block_parts(sets)
    joined = sets.join(parts, "block")
    assert similar_sets(joined, 85, parts=parts).collect() == similar_sets(sets, 85).collect() != []
