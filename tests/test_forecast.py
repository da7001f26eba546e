"""Forecasts of net: no look ahead, and closer than the latest month."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimlens.operators.forecast import forecast_net
from claimlens.plans.trends import net_forecast


def test_forecasts_beat_the_latest_month_and_ranges_hold_most_months(spark, sf001):
    rows = net_forecast(spark, sf001).toPandas()
    assert not rows[["forecast", "low", "high"]].isna().any(axis=None)
    assert ((rows.low <= rows.forecast) & (rows.forecast <= rows.high)).all()
    assert not rows.duplicated(["payer", "origin", "month"]).any()
    known = rows.dropna(subset="actual").copy()
    known["actual"] = known.actual.astype(float)
    nets = known.drop_duplicates(["payer", "month"]).set_index(["payer", "month"]).actual
    latest = known.join(nets.rename("latest"), on=["payer", "origin"]).dropna(subset="latest")
    assert (latest.forecast - latest.actual).abs().sum() < (latest.latest - latest.actual).abs().sum()
    assert 0.65 <= known.actual.between(known.low, known.high).mean() <= 0.95


def test_later_months_change_no_forecast(spark):
    months = spark.range(16).select(F.add_months(F.lit("2022-01-01").cast("date"), F.col("id").cast("int")).alias("month"), "id")
    panel = months.select(F.lit("A").alias("payer"), "month", (F.col("id") * 10).cast("decimal(28,2)").alias("net"))
    changed = panel.withColumn("net", F.when(F.col("month") > "2023-01-01", F.lit(999)).otherwise(F.col("net")).cast("decimal(28,2)"))
    early = [forecast_net(p).where("origin <= '2023-01-01'").select("origin", "month", "forecast", "low", "high").orderBy("origin", "month").collect() for p in (panel, changed)]
    assert early[0] == early[1]
    assert [str(r.origin) for r in early[0]] == ["2022-12-01"] * 3 + ["2023-01-01"] * 3
    assert early[0][0].forecast == 85.0


def test_a_short_history_has_one_origin(spark):
    panel = spark.sql("SELECT 'A' AS payer, DATE'2023-01-01' AS month, 5.00BD AS net")
    rows = forecast_net(panel).orderBy("month").collect()
    assert [(r.forecast, r.low, r.high, r.actual) for r in rows] == [(5.0, 5.0, 5.0, None)] * 3
