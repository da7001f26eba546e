"""Monthly trend, share and payer-trend jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import trends
from claimlens.operators.common import materialize
from claimlens.operators.forecast import forecast_net
from claimlens.operators.mix import select_payers
from claimlens.operators.panel import (
    dense_panel,
    drop_latest_month,
    hhi_by_month,
    monthly_totals,
    pivot_wide,
)
from claimlens.functions import safe_ratio
from claimlens.plans.common import load_clean, output_dir, write_table


def monthly_net_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pos, neg, net and net_ma3 without the incomplete latest month."""
    return trends.monthly_net_trend(load_clean(spark, data_dir))


def monthly_net_trend_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last twelve trend rows rounded to whole dollars."""
    return trends.net_trend_display(trends.monthly_net_trend(load_clean(spark, data_dir)), 12)


def monthly_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled month x category net panel."""
    return dense_panel(load_clean(spark, data_dir), "service_category")


def monthly_category_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month x category panel with one column per category."""
    return pivot_wide(dense_panel(load_clean(spark, data_dir), "service_category"),
                      "service_category", "net")


def monthly_totals_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """pos, neg, net and rows per (month, payer) with claims."""
    return monthly_totals(load_clean(spark, data_dir), ("payer",)).select(
        "month", "payer", "pos", "neg", "net", "rows"
    )


def monthly_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled month x payer net panel."""
    return trends.payer_panel(load_clean(spark, data_dir))


def net_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payer's net in the next three months with a range, and past forecasts beside what came."""
    panel = trends.payer_panel(load_clean(spark, data_dir))
    return forecast_net(materialize(drop_latest_month(panel)))


def payer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payer's monthly net and share of the month."""
    return trends.payer_shares(trends.payer_panel(load_clean(spark, data_dir)))


def payer_shares_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of the eight largest payers plus Other, latest month left out."""
    return trends.payer_shares_top(trends.payer_sums(load_clean(spark, data_dir)), 8)


def payer_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sum of squared payer shares."""
    return hhi_by_month(trends.payer_panel(load_clean(spark, data_dir)), "net", "payer")


def gross_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean of positive lines per month and category."""
    clean = load_clean(spark, data_dir)
    positive = clean.filter(F.col("paid_amount") > 0)
    agg = positive.groupBy("month", "service_category").agg(
        F.sum("paid_amount").alias("sum_pos"), F.count(F.lit(1)).alias("rows")
    )
    return agg.withColumn("avg_pos", safe_ratio(F.col("sum_pos"), F.col("rows")))


def specialty_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net of the ten largest specialties plus Other."""
    return trends.specialty_monthly(load_clean(spark, data_dir), 10, "net", None)


def specialty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly shares of the ten largest specialties plus Other."""
    return trends.member_shares(trends.specialty_monthly(load_clean(spark, data_dir), 10))


def specialty_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of the ten largest specialties plus Other."""
    return trends.member_mom(trends.specialty_monthly(load_clean(spark, data_dir), 10))


def specialty_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top six specialties plus Other over the last twelve months."""
    return trends.specialty_trend(load_clean(spark, data_dir), 6, "net", 12)


def top_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three payers with the largest net over the last twelve months."""
    return trends.top_payers(load_clean(spark, data_dir), 3, 12)


def _top_trends(clean: DataFrame) -> DataFrame:
    sums = trends.payer_sums(clean)
    panel = trends.payer_panel(clean, sums)
    top = trends.top_payers(clean, 3, 12, sums)
    return trends.payer_trends(select_payers(panel, top))


def top_payer_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net, MA3 and MoM of the three largest payers, latest month left out."""
    return _top_trends(load_clean(spark, data_dir))


def median_abs_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median |MoM| of every payer over its last twelve defined changes."""
    panel = trends.payer_panel(load_clean(spark, data_dir))
    stable = trends.payer_stability(trends.payer_trends(panel, min_rows=0))
    payers = panel.select("payer").distinct()
    return payers.join(stable.select("payer", "median_abs_mom"), "payer", "left")


def payer_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable or Volatile for the three largest payers."""
    return trends.payer_stability(_top_trends(load_clean(spark, data_dir)))


def payer_trends_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net, MA3 and MoM for every payer, latest month left out."""
    return trends.payer_trends(trends.payer_panel(load_clean(spark, data_dir)))


def payer_stability_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable or Volatile for every payer."""
    return trends.payer_stability(trends.payer_trends(trends.payer_panel(load_clean(spark, data_dir))))


def payer_trend_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Top-payer trends with each payer's stability, written one folder per payer."""
    series = _top_trends(load_clean(spark, data_dir))
    labels = trends.payer_stability(series)
    report = series.join(labels, "payer", "left").select(
        "payer", "month", "net", "net_ma3", "mom", "median_abs_mom", "label"
    )
    path = os.path.join(output_dir(spark, "payer_trend_report", data_dir, out_dir), "trends")
    return write_table(report, path, ("payer",))


def payer_gross_net_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payer's monthly share of gross beside its share of net."""
    return trends.gross_net_shares(load_clean(spark, data_dir))


def monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures to hand out, for the total and each category, payer and specialty."""
    return trends.monthly_scorecard(
        load_clean(spark, data_dir), ("service_category", "payer", "claim_specialty")
    )
