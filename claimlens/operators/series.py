"""Per-member monthly series: lags, month-over-month change, moving averages.

Windows are partitioned by member and ordered by month over panel rows, so a
partition holds one member's months: bounded by the calendar, not by claims.
Frames count rows (observed months), never calendar distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(partition: tuple[str, ...]) -> Window:
    """Window over one member's months in order."""
    return Window.partitionBy(*partition).orderBy("month")


def mom_change(value: Column, previous: Column) -> Column:
    """value / previous - 1 in doubles, signed base; null on a 0 or missing base."""
    return F.try_divide(value.cast("double"), previous.cast("double")) - F.lit(1.0)


def with_series(
    panel: DataFrame,
    value: str,
    partition: tuple[str, ...],
    ma_col: str | None = "ma3",
    mom_col: str | None = "mom",
    lag_col: str | None = None,
    ma_rows: int = 3,
) -> DataFrame:
    """Add the previous value, MoM change and trailing moving average.

    The moving average is the exact decimal sum over this and up to
    ``ma_rows - 1`` earlier rows, divided by the rows present, as a double.
    """
    w = series_window(partition)
    v = F.col(value)
    prev = F.lag(v).over(w)
    if lag_col:
        panel = panel.withColumn(lag_col, prev.cast("double"))
    if mom_col:
        panel = panel.withColumn(mom_col, mom_change(v, prev))
    if ma_col:
        frame = w.rowsBetween(-(ma_rows - 1), 0)
        panel = panel.withColumn(
            ma_col, F.sum(v).over(frame).cast("double") / F.count(F.lit(1)).over(frame)
        )
    return panel


def drop_label(value: Column, following: Column, threshold: float = 0.30) -> Column:
    """1.0 if the next value falls by more than ``threshold``, else 0.0.

    From a zero base any negative next value is a fall. Computed in doubles,
    so 100 then 70 counts as a fall. A missing next value gives 0.
    """
    v = value.cast("double")
    nxt = following.cast("double")
    fell = F.when(v == 0, nxt < 0).otherwise(nxt / v - F.lit(1.0) < F.lit(-threshold))
    return F.when(fell, F.lit(1.0)).otherwise(F.lit(0.0))


def median_abs_mom(
    series: DataFrame, partition: tuple[str, ...], mom: str = "mom", last_n: int = 12
) -> DataFrame:
    """Median |MoM| over each member's ``last_n`` latest defined changes.

    Null changes are removed first. The median of an even count is the mean
    of the two middle values. Members with no defined change get null.
    """
    defined = series.filter(F.col(mom).isNotNull())
    order = Window.partitionBy(*partition).orderBy(F.col("month").desc())
    recent = defined.withColumn("_cl_rn", F.row_number().over(order)).filter(
        F.col("_cl_rn") <= last_n
    )
    medians = recent.groupBy(*partition).agg(F.median(F.abs(F.col(mom))).alias("median_abs_mom"))
    members = series.select(*partition).distinct()
    return members.join(medians, list(partition), "left")


def stability_label(median: Column, threshold: float = 0.10) -> Column:
    """``Stable`` below ``threshold``, otherwise (or when null) ``Volatile``."""
    return F.when(median < threshold, F.lit("Stable")).otherwise(F.lit("Volatile"))
