"""Forecasts of monthly net from each payer's own recent months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.panel import observed_months, ranked_months

#: Months ahead of the origin.
HORIZON = 3
#: Latest months whose mean is the forecast, and months whose spread gives the range.
LEVEL_MONTHS, SPREAD_MONTHS = 6, 12
#: Standard deviations on each side that hold 80% of a normal distribution.
RANGE_WIDTH = 1.28


def forecast_net(panel: DataFrame, horizon: int = HORIZON, min_months: int = 12) -> DataFrame:
    """Net expected of each payer in the ``horizon`` months after each origin.

    ``panel`` has payer, month and net for every observed month. Origins are the last month, and every
    earlier one that has ``min_months`` months up to and with itself. The forecast is the mean of the
    latest half year. The range adds the spread of the latest year, and that of the mean itself. Both
    read only the payer's months up to the origin. ``actual`` is what came, null if not known yet.
    """
    months = ranked_months(observed_months(panel))
    first = months.select(F.max("month_rank")).scalar() - min_months + 1
    origins = F.broadcast(months.where((F.col("month_rank") == 1) | (F.col("month_rank") <= first)).select("month"))
    own = Window.partitionBy("payer").orderBy("month")
    net = F.col("net").cast("double")
    level = F.avg(net).over(own.rowsBetween(1 - LEVEL_MONTHS, 0))
    spread = F.stddev_pop(net).over(own.rowsBetween(1 - SPREAD_MONTHS, 0))
    margin = F.col("spread") * (RANGE_WIDTH * (1 + 1 / LEVEL_MONTHS) ** 0.5)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    expected = (
        panel.select("payer", "month", level.alias("forecast"), spread.alias("spread"))
        .join(origins, "month")
        .withColumn("ahead", ahead)
        .select("payer", F.col("month").alias("origin"), F.add_months("month", F.col("ahead")).alias("month"), "forecast", (F.col("forecast") - margin).alias("low"), (F.col("forecast") + margin).alias("high"))
    )
    return expected.join(panel.select("payer", "month", F.col("net").alias("actual")), ["payer", "month"], "left").select(
        "payer", "origin", "month", "forecast", "low", "high", "actual"
    )
