"""Every query with reference SQL returns the same rows in Spark and DuckDB."""

from __future__ import annotations

import os

import pytest

import support
from claimlens.plans import compare, members, mix, quality, reference_sql, risk, settling, trends

JOBS = {}
for module in (quality, trends, compare, members, mix, risk, settling):
    for name in dir(module):
        if not name.startswith("_") and callable(getattr(module, name)):
            JOBS.setdefault(name, getattr(module, name))

NAMES = reference_sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name):
    data_dir = os.path.join(support.data_root(), "sf0.001")
    df = JOBS[name](spark, data_dir)
    cols, expected = support.duckdb_rows(data_dir, reference_sql.reference_sql(name))
    assert df.columns == cols
    problem = support.diff(df.collect(), expected)
    assert not problem, problem
