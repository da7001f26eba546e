"""Payer combination-mix jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import compare, mix, trends
from claimlens.operators.common import materialize
from claimlens.operators.panel import observed_months
from claimlens.plans.common import load_clean, output_dir, write_table

M_PREV = "2023-10-01"
M_CUR = "2023-11-01"


def combo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category x specialty pairs with their display label."""
    return mix.combo_labels(load_clean(spark, data_dir))


def payer_combo_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payer's top eight combos plus Other over its complete months."""
    return mix.payer_combo_mix(load_clean(spark, data_dir), 8, "net")


def _top_payer_delta(clean: DataFrame, top_n: int, m_prev: str, m_cur: str):
    sums = materialize(mix.payer_combo_sums(clean, "net"))
    by_payer = sums.groupBy("month", "payer").agg(F.sum("value").alias("net"))
    top = trends.top_payers(clean, 3, 12, by_payer)
    months = compare.comparison_months(observed_months(sums), m_prev, m_cur)
    combo_mix = mix.payer_combo_mix(clean, top_n, "net", sums=mix.select_payers(sums, top))
    return combo_mix, mix.payer_combo_delta(combo_mix, months)


def payer_combo_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-combo change between the comparison months for the top payers."""
    return _top_payer_delta(load_clean(spark, data_dir), 15, M_PREV, M_CUR)[1]


def payer_combo_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    m_prev: str = M_PREV, m_cur: str = M_CUR,
) -> DataFrame:
    """Top-payer mix and month-pair change, written one folder per payer."""
    clean = load_clean(spark, data_dir)
    combo_mix, delta = _top_payer_delta(clean, 15, m_prev, m_cur)
    base = output_dir(spark, "payer_combo_report", data_dir, out_dir)
    write_table(combo_mix, os.path.join(base, "mix"), ("payer",), read_back=False)
    return write_table(delta, os.path.join(base, "delta"), ("payer",))


def write_payer_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Every payer's combo mix as a table partitioned by payer, read back."""
    combo_mix = mix.payer_combo_mix(load_clean(spark, data_dir), 8, "net")
    path = os.path.join(output_dir(spark, "write_payer_reports", data_dir, out_dir), "payer_combo_mix")
    return write_table(combo_mix, path, ("payer",))
