"""Monthly trend reports over clean claims.

Every report reduces claims once by month (and member), then works on the
aggregated rows: moving averages and changes by member window, shares by
month window, top-N pooling before zero-filling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import month_text, round_half_even, safe_ratio
from claimlens.operators.common import materialize, months_broadcast
from claimlens.operators.panel import (
    dense_panel,
    drop_latest_month,
    last_n_months,
    monthly_sums,
    monthly_totals,
    observed_months,
    ranked_months,
    with_share,
    zero_fill,
)
from claimlens.operators.ranking import pool_rest, top_members
from claimlens.operators.series import median_abs_mom, mom_change, stability_label, with_series


def monthly_net_trend(clean: DataFrame, skip_last: bool = True) -> DataFrame:
    """pos, neg, net and the three-month moving average of net per month.

    The latest month is incomplete and left out when ``skip_last``; the
    average of the earlier months does not depend on it.
    """
    trend = with_series(monthly_totals(clean), "net", (), ma_col="net_ma3", mom_col=None)
    if skip_last:
        trend = ranked_months(trend).where(F.col("month_rank") > 1)
    return trend.select("month", "pos", "neg", "net", "net_ma3")


def net_trend_display(trend: DataFrame, last_n: int = 12) -> DataFrame:
    """The ``last_n`` latest rows, month as ``YYYY-MM``, amounts to whole numbers."""
    recent = last_n_months(trend, last_n)
    whole = [
        round_half_even(F.col(c), 0).cast("bigint").alias(c) for c in ("pos", "neg", "net", "net_ma3")
    ]
    return recent.select(month_text(F.col("month")).alias("month"), *whole)


def specialty_monthly(
    clean: DataFrame, top_n: int = 10, value: str = "net", last_n: int | None = None,
    dim: str = "claim_specialty",
) -> DataFrame:
    """Monthly value of the top ``top_n`` members of ``dim`` plus ``Other``.

    Members rank by their total over the kept months (the ``last_n`` latest,
    or all). The grid is zero-filled after pooling, so it holds at most
    ``top_n + 1`` members per month.
    """
    sums = last_n_months(materialize(monthly_sums(clean, (dim,), value)), last_n)
    totals = sums.groupBy(dim).agg(F.sum("value").alias("total"))
    pooled = pool_rest(sums, top_members(totals, dim, top_n), dim, top_n)
    filled = zero_fill(pooled, (dim, "is_other", "rank"), observed_months(sums), ("value",))
    return filled.select("month", dim, "is_other", "rank", "value")


def member_shares(monthly: DataFrame, dim: str = "claim_specialty") -> DataFrame:
    """Share of each output member in its month's total; null when it is 0."""
    return with_share(monthly, "value").select("month", dim, "is_other", "rank", "share")


def member_mom(monthly: DataFrame, dim: str = "claim_specialty") -> DataFrame:
    """Month-over-month change of each output member over the kept months."""
    series = with_series(monthly, "value", (dim, "is_other"), ma_col=None, mom_col="mom")
    return series.select("month", dim, "is_other", "rank", "mom")


def specialty_trend(
    clean: DataFrame, top_n: int = 6, value: str = "net", last_n: int | None = 12,
    dim: str = "claim_specialty",
) -> DataFrame:
    """Value, share and MoM of the top members plus ``Other`` in one frame."""
    monthly = specialty_monthly(clean, top_n, value, last_n, dim)
    shared = with_share(monthly, "value")
    series = with_series(shared, "value", (dim, "is_other"), ma_col=None, mom_col="mom")
    return series.select("month", dim, "is_other", "rank", "value", "share", "mom")


def payer_sums(clean: DataFrame, value: str = "net") -> DataFrame:
    """Net per (month, payer) with claims, materialized for reuse.

    With another ``value`` (``pos`` or ``neg``), column ``net`` holds that measure.
    """
    return materialize(monthly_sums(clean, ("payer",), value, out="net"))


def payer_panel(clean: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Zero-filled month x payer net panel over observed months.

    ``sums`` may hold :func:`payer_sums` of ``clean`` computed already, also of
    another measure.
    """
    return dense_panel(clean, "payer", "net", out="net", sums=sums)


def payer_shares(panel: DataFrame) -> DataFrame:
    """Every payer's monthly net and its share of the month's total."""
    return with_share(panel.withColumnRenamed("net", "value"), "value").select(
        "month", "payer", "value", "share"
    )


def payer_shares_top(sums: DataFrame, top_n: int = 8, skip_last: bool = True) -> DataFrame:
    """Shares of the ``top_n`` payers by all-time total plus pooled ``Other``.

    ``sums`` is :func:`payer_sums`. The rest is pooled before absent months are
    filled, so the grid has at most ``top_n + 1`` rows a month. ``Other`` is 0
    in a month whose total is 0 (where each share is undefined).
    """
    totals = sums.groupBy("payer").agg(F.sum("net").alias("total"))
    pooled = pool_rest(sums, top_members(totals, "payer", top_n), "payer", top_n, "net")
    filled = zero_fill(pooled, ("payer", "is_other", "rank"), observed_months(sums), ("net",))
    shares = with_share(filled, "net")
    if skip_last:
        shares = drop_latest_month(shares)
    share = F.when(F.col("is_other"), F.coalesce("share", F.lit(0.0))).otherwise(F.col("share"))
    return shares.select("month", "payer", "is_other", "rank", share.alias("share"))


def top_payers(
    clean: DataFrame, k: int = 3, last_n: int | None = 12, sums: DataFrame | None = None
) -> DataFrame:
    """The ``k`` payers with the largest net over the ``last_n`` latest months.

    ``sums`` may hold :func:`payer_sums` of ``clean`` computed already.
    """
    sums = last_n_months(payer_sums(clean) if sums is None else sums, last_n)
    totals = sums.groupBy("payer").agg(F.sum("net").cast("decimal(28,2)").alias("total"))
    return top_members(totals, "payer", k, "total").select("payer", "total", "rank")


def payer_trends(panel: DataFrame, skip_last: bool = True, min_rows: int = 2) -> DataFrame:
    """Net, three-month average and MoM per payer, without the latest month.

    Payers with fewer than ``min_rows`` remaining rows are left out.
    """
    if skip_last:
        panel = drop_latest_month(panel)
    series = with_series(panel, "net", ("payer",), ma_col="net_ma3", mom_col="mom")
    counted = series.withColumn(
        "_cl_rows", F.count(F.lit(1)).over(Window.partitionBy("payer"))
    )
    return counted.filter(F.col("_cl_rows") >= min_rows).select(
        "payer", "month", "net", "net_ma3", "mom"
    )


def payer_stability(trends: DataFrame, threshold: float = 0.10, last_n: int = 12) -> DataFrame:
    """``Stable`` or ``Volatile`` per payer by its median |MoM|."""
    medians = median_abs_mom(trends, ("payer",), "mom", last_n)
    return medians.select(
        "payer", "median_abs_mom", stability_label(F.col("median_abs_mom"), threshold).alias("label")
    )


def gross_net_shares(clean: DataFrame, dim: str = "payer") -> DataFrame:
    """Each member's monthly share of gross beside its share of net, and their gap."""
    sums = materialize(monthly_totals(clean, (dim,)).select("month", dim, "pos", "net"))
    panel = zero_fill(sums, (dim,), observed_months(sums), ("pos", "net"))
    shares = with_share(with_share(panel, "pos", "share_pos"), "net", "share_net")
    gap = (F.col("share_net") - F.col("share_pos")).alias("gap")
    return shares.select("month", dim, "pos", "net", "share_pos", "share_net", gap)


def monthly_scorecard(clean: DataFrame, dims: tuple[str, ...]) -> DataFrame:
    """Rounded net, share, monthly and yearly change of the total and all members.

    Every row counts towards the total and one member of each of ``dims`` in
    the same aggregation. The latest month is incomplete and left out.
    """
    members = [F.struct(F.lit("total").alias("dimension"), F.lit("All").alias("member"))]
    members += [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("member")) for d in dims]
    counted = clean.select("month", "paid_amount", F.inline(F.array(*members)))
    sums = drop_latest_month(materialize(monthly_sums(counted, ("dimension", "member"), out="net")))
    panel = zero_fill(sums, ("dimension", "member"), observed_months(sums), ("net",))
    totals = months_broadcast(sums.where("dimension = 'total'").select("month", F.col("net").alias("total")))
    number = F.year("month") * 12 + F.month("month")
    series = Window.partitionBy("dimension", "member")
    before = F.lag("net").over(series.orderBy("month"))
    year_before = F.max("net").over(series.orderBy(number).rangeBetween(-12, -12))
    return panel.join(totals, "month").select(
        month_text(F.col("month")).alias("month"),
        "dimension",
        "member",
        round_half_even(F.col("net"), 0).cast("bigint").alias("net"),
        round_half_even(safe_ratio(F.col("net"), F.col("total")) * 100, 1).alias("share_pct"),
        round_half_even(mom_change(F.col("net"), before), 3).alias("mom"),
        round_half_even(mom_change(F.col("net"), year_before), 3).alias("yoy"),
    )


__all__ = [
    "gross_net_shares",
    "member_mom",
    "member_shares",
    "monthly_net_trend",
    "monthly_scorecard",
    "net_trend_display",
    "payer_panel",
    "payer_sums",
    "payer_shares",
    "payer_shares_top",
    "payer_stability",
    "payer_trends",
    "ranked_months",
    "specialty_monthly",
    "specialty_trend",
    "top_payers",
    "zero_fill",
]
