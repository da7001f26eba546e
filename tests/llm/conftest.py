"""Invented words and documents for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, label string, bucket string, component long, number int"


@pytest.fixture
def words():
    """A function that makes up a text of n words."""
    pick = random.Random(7)

    def make(n: int, letters: str = "abcdefghij") -> str:
        return " ".join("".join(pick.choice(letters) for _ in range(pick.randint(2, 7))) for _ in range(n))

    return make


@pytest.fixture
def table(spark):
    """A documents table from (doc_id, text, lang, source), with extra columns named like working columns."""

    def make(rows) -> object:
        return spark.createDataFrame([(*(*row, None, None)[:4], len(row[1] or ""), "x", "y", 1, 2) for row in rows], COLUMNS)

    return make
