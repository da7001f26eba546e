"""Alike names against a comparison of all pairs, and ranks over many ranges."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import support
from claimlens.operators.aliases import alias_candidates
from claimlens.operators.ranking import rank_all
from claimlens.plans.common import load_clean

FIELDS = ("service_category", "claim_specialty")


def distance(a: str, b: str, most: int) -> int:
    if abs(len(a) - len(b)) > most:
        return most + 1
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def plain(counts):
    """field, name, suggested and rows over all pairs of names."""
    names = sorted(counts)
    group = {name: name for name in names}
    for i, one in enumerate(names):
        for other in names[:i]:
            a, b = one[1].upper(), other[1].upper()
            most = max(len(a), len(b)) // 10
            if one[0] == other[0] and group[one] != group[other] and distance(a, b, most) <= most:
                old, new = group[one], group[other]
                group = {name: new if g == old else g for name, g in group.items()}
    found = []
    for name, g in group.items():
        own = [other for other in names if group[other] == g]
        if len(own) > 1:
            found.append((*name, min(own, key=lambda n: (-counts[n], n[1]))[1], counts[name]))
    return sorted(found)


def made_up_names():
    """Invented names: edited, cased, long and very short ones."""
    pick = random.Random(5)
    names = ["", "a", "A", "ab", "Été clinic", "ETE CLINIC"]
    for n in [*range(8, 34), 60, 99, 150]:
        base = "".join(pick.choice("abcde fgh") for _ in range(n))
        names += [base, base.upper()]
        for edits in (1, n // 10, n // 10 + 1):
            text = list(base)
            for _ in range(edits):
                at = pick.randrange(len(text))
                text[at : at + pick.randrange(2)] = pick.choice(["", "x", "yz"[: pick.randrange(1, 3)]])
            names.append("".join(text))
    return names


def test_groups_of_made_up_names_equal_a_full_comparison(spark):
    names = made_up_names()
    rows = [(name, names[-k]) for k, name in enumerate(names) for _ in range(1 + k % 3)] + [(None, None)]
    counts = {}
    for row in rows[:-1]:
        for key in zip(FIELDS, row, strict=True):
            counts[key] = counts.get(key, 0) + 1
    found = alias_candidates(spark.createDataFrame(rows, "service_category string, claim_specialty string"), FIELDS)
    assert sorted(map(tuple, found.collect())) == plain(counts)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_groups_of_claim_names_equal_a_full_comparison(spark, folder):
    data_dir = os.path.join(support.data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} data folder")
    clean = load_clean(spark, data_dir)
    counts = {(f, row[0]): row[1] for f in FIELDS for row in clean.groupBy(f).count().collect()}
    assert sorted(map(tuple, alias_candidates(clean, FIELDS).collect())) == plain(counts)


def test_ranks_run_on_from_range_to_range(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = spark.range(5000).select(((F.col("id") * 7919) % 1000).alias("v"), "id")
    ranked = rank_all(values, F.desc("v"), F.asc("id")).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [row.rank for row in sorted(ranked, key=lambda row: (-row.v, row.id))] == list(range(1, 5001))
