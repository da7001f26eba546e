"""Two-month comparison jobs (defaults: October against November 2023)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import compare
from claimlens.operators.common import materialize
from claimlens.operators.panel import observed_months
from claimlens.plans.common import load_clean, output_dir, write_table

M_PREV = "2023-10-01"
M_CUR = "2023-11-01"
TOP = 15


def comparison_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resolved month pair for the default comparison."""
    return compare.comparison_months(observed_months(load_clean(spark, data_dir)), M_PREV, M_CUR)


def category_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories whose net fell most."""
    return compare.net_changes(load_clean(spark, data_dir), "service_category", M_PREV, M_CUR, TOP)


def payer_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payers whose net fell most."""
    return compare.net_changes(load_clean(spark, data_dir), "payer", M_PREV, M_CUR, TOP)


def category_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories whose net rose most."""
    return compare.net_changes(
        load_clean(spark, data_dir), "service_category", M_PREV, M_CUR, TOP, falls_first=False
    )


def payer_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payers whose net rose most."""
    return compare.net_changes(
        load_clean(spark, data_dir), "payer", M_PREV, M_CUR, TOP, falls_first=False
    )


def specialty_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specialties whose net fell most, and those whose net rose most."""
    clean = load_clean(spark, data_dir)
    sides = [
        compare.net_changes(clean, "claim_specialty", M_PREV, M_CUR, TOP, falls_first=falls)
        .select(F.lit(name).alias("direction"), "*")
        for name, falls in (("drop", True), ("gain", False))
    ]
    return sides[0].unionByName(sides[1])


def category_volume_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross change per category split into volume and price."""
    return compare.volume_price(load_clean(spark, data_dir), "service_category", M_PREV, M_CUR, TOP)


def payer_volume_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross change per payer split into volume and price."""
    return compare.volume_price(load_clean(spark, data_dir), "payer", M_PREV, M_CUR, TOP)


def drop_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specialties that fell most within the three categories that fell most."""
    return compare.drop_drilldown(load_clean(spark, data_dir), M_PREV, M_CUR)


def two_month_root_cause(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    m_prev: str = M_PREV, m_cur: str = M_CUR,
) -> DataFrame:
    """The whole root-cause run, cleaning the feed once.

    Every output rolls up from one set of sums per month, category, specialty
    and payer. Returns the specialty drill-down.
    """
    keys = ("service_category", "claim_specialty", "payer")
    pair = materialize(compare.month_member_sums(load_clean(spark, data_dir), keys, m_prev, m_cur))
    gross = {"amount": "gross", "lines": "gross_lines"}
    base = output_dir(spark, "two_month_root_cause", data_dir, out_dir)
    outputs = {
        "category_drops": compare.net_changes(pair, "service_category", m_prev, m_cur, TOP),
        "payer_drops": compare.net_changes(pair, "payer", m_prev, m_cur, TOP),
        "category_gains": compare.net_changes(pair, "service_category", m_prev, m_cur, TOP, False),
        "payer_gains": compare.net_changes(pair, "payer", m_prev, m_cur, TOP, False),
        "category_volume_price": compare.volume_price(pair, "service_category", m_prev, m_cur, TOP, **gross),
        "payer_volume_price": compare.volume_price(pair, "payer", m_prev, m_cur, TOP, **gross),
    }
    for name, df in outputs.items():
        write_table(df, os.path.join(base, name), read_back=False)
    drill = compare.drop_drilldown(pair, m_prev, m_cur)
    return write_table(drill, os.path.join(base, "drop_drilldown"))


def payer_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in each payer's share of net, apart from changes in volume."""
    return compare.share_shift(load_clean(spark, data_dir), "payer", M_PREV, M_CUR)
