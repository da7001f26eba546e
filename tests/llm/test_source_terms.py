"""Divergence of sources against plain Python, also with digests that clash."""

from __future__ import annotations

import collections
import re

import pytest

from claimlens.llm.source_terms import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top):
    counts, held, sources = collections.defaultdict(collections.Counter), collections.Counter(), collections.defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        own = [term.translate(UPPER) for term in TERM.findall(text or "")]
        sources[lang].add(source)
        counts[lang, source].update(own)
        held.update((lang, term) for term in set(own))
    found = set()
    for lang, names in sources.items():
        kept = [term for (of, term), n in held.items() if of == lang and n >= least]

        def chances(count, kept=kept):
            total = sum(count[term] for term in kept)
            return {term: 1 + 1_000_000_000 * (count[term] + 2) // (total + 2 * len(kept)) for term in kept}

        def gap(p, q):
            return (p - q) * (p - q) // (p + q)

        whole = chances(sum((counts[lang, name] for name in names), collections.Counter()))
        own = {name: chances(counts[lang, name]) for name in names}
        for name in names:
            pairs = [(-sum(gap(own[name][t], own[other][t]) for t in kept), other) for other in names if other != name]
            terms = [(-gap(own[name][t], whole[t]), t) for t in kept if counts[lang, name][t] and own[name][t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, name, part, item, -value, k) for k, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize(("bits", "sent_keys"), [(64, 1000), (5, 1000), (5, 0)])
def test_divergence_equals_a_plain_count(table, words, bits, sent_keys):
    rows = [(k, f"{words(30, 'abc')} Été, don't {'X1y ' * (k % 4)}", ("en", "fr", None)[k % 3], f"s{k % 5 if k % 7 else ''}") for k in range(90)]
    rows += [(100, None, "en", "empty"), (101, "", "de", "one"), (102, "12 .", "de", None), (103, f"{words(3000, 'abcd')}", "en", "s1"), (103, "twice abc", "en", "s1"), (103, "twice abc", "en", "s1")]
    found = [tuple(row) for row in source_divergence(table(rows), least=4, top=6, bits=bits, sent_keys=sent_keys).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, 4, 6)


def test_an_empty_table_has_no_sources(table):
    assert source_divergence(table([])).count() == 0
