"""Shared operator helpers: month grids and materialized aggregates."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import support
from claimlens.operators.common import materialize, month_grid
from claimlens.plans import risk, trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_grid_pairs_every_member_with_every_month(spark):
    members = spark.createDataFrame([("a",), ("b",), (None,)], "payer string")
    months = spark.createDataFrame(
        [(dt.date(2023, m, 1),) for m in (3, 1, 2, 1)], "month date"
    ).distinct()
    grid = month_grid(members, months)
    rows = sorted(grid.collect(), key=lambda r: (r.payer or "", r.month))
    expected = sorted(
        [(p, dt.date(2023, m, 1)) for p in ("a", "b", None) for m in (1, 2, 3)],
        key=lambda r: (r[0] or "", r[1]),
    )
    assert [(r.payer, r.month) for r in rows] == expected
    plan = _plan(grid)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_month_grid_of_no_months_is_empty(spark):
    members = spark.createDataFrame([("a",)], "payer string")
    months = spark.createDataFrame([], "month date")
    assert month_grid(members, months).count() == 0


def test_materialize_keeps_rows_and_schema(spark):
    df = spark.range(100).select(
        (F.col("id") % 7).alias("k"), F.col("id").cast("decimal(18,2)").alias("v")
    ).groupBy("k").agg(F.sum("v").alias("total"))
    stored = materialize(df)
    assert stored.schema == df.schema
    assert sorted(stored.collect()) == sorted(df.collect())
    assert "Aggregate" not in _plan(stored)


@pytest.mark.parametrize("job", [trends.monthly_net_trend, trends.monthly_by_payer, trends.payer_shares_top, risk.scoring_rows])
def test_reports_follow_their_input_and_leave_nothing_cached(spark, job, tmp_path):
    source = os.path.join(support.data_root(), "sf0.001")
    for table in ("claim_payments", "category_rules", "specialty_aliases"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    before = sorted(map(str, job(spark, str(tmp_path)).collect()))
    half = spark.read.parquet(f"{source}/claim_payments.parquet").where("claim_id % 2 = 0")
    half.write.mode("overwrite").parquet(f"{tmp_path}/claim_payments.parquet")
    after = sorted(map(str, job(spark, str(tmp_path)).collect()))
    assert before != after
    assert after == sorted(map(str, job(spark.newSession(), str(tmp_path)).collect()))
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
