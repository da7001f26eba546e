"""Two-month comparisons: net changes, volume and price, drill-downs.

Each comparison is one aggregation with conditional sums per period, so a
member absent from one month is 0 there, and no self-join is needed. Month
filters run before the shuffle; rankings run on member rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import safe_ratio, sum0
from claimlens.operators.common import materialize
from claimlens.operators.panel import ranked_months


def as_date(value: str | dt.date) -> Column:
    """A DATE literal from an ISO string or a date."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def comparison_months(
    months: DataFrame, m_prev: str | dt.date, m_cur: str | dt.date, fallback_rank: int = 3
) -> DataFrame:
    """One row (month_prev, month_cur) for a requested comparison.

    ``month_cur`` is ``m_cur`` if observed, else null. ``month_prev`` is
    ``m_prev`` if observed, else the ``fallback_rank``-th latest month (null
    when there are fewer months). Only the base month has a fallback.
    """
    ranked = ranked_months(months.select("month").distinct())
    prev, cur = as_date(m_prev), as_date(m_cur)
    return ranked.agg(
        F.coalesce(
            F.max(F.when(F.col("month") == prev, F.col("month"))),
            F.max(F.when(F.col("month_rank") == fallback_rank, F.col("month"))),
        ).alias("month_prev"),
        F.max(F.when(F.col("month") == cur, F.col("month"))).alias("month_cur"),
    )


def _ranked(df: DataFrame, order: list[Column], top: int | None,
            partition: tuple[str, ...] = ()) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("rank") <= top) if top else ranked


def period_deltas(
    clean: DataFrame, keys: tuple[str, ...], m_prev, m_cur, amount: str = "paid_amount"
) -> DataFrame:
    """net_prev, net_cur and delta per ``keys`` with rows in either month."""
    prev, cur = as_date(m_prev), as_date(m_cur)
    a = F.col(amount)
    pair = clean.filter(F.col("month").isin(prev, cur))
    agg = pair.groupBy(*keys).agg(
        sum0(F.when(F.col("month") == prev, a)).alias("net_prev"),
        sum0(F.when(F.col("month") == cur, a)).alias("net_cur"),
    )
    return agg.withColumn("delta", F.col("net_cur") - F.col("net_prev"))


def month_member_sums(clean: DataFrame, keys: tuple[str, ...], m_prev, m_cur) -> DataFrame:
    """Both months' sums per ``keys``, from which coarser comparisons roll up.

    ``paid_amount`` is the net, ``gross`` the sum and ``gross_lines`` the number
    of positive lines.
    """
    a = F.col("paid_amount")
    pair = clean.filter(F.col("month").isin(as_date(m_prev), as_date(m_cur)))
    return pair.groupBy("month", *keys).agg(
        sum0(a).alias("paid_amount"),
        sum0(F.when(a > 0, a)).alias("gross"),
        F.count_if(a > 0).alias("gross_lines"),
    )


def net_changes(
    clean: DataFrame, dim: str, m_prev, m_cur, top: int = 15, falls_first: bool = True,
    amount: str = "paid_amount",
) -> DataFrame:
    """The ``top`` members of ``dim`` by net change, lowest (or highest) first.

    Not filtered by sign: with few falls, gains appear among the drops.
    """
    deltas = period_deltas(clean, (dim,), m_prev, m_cur, amount)
    delta = F.col("delta").asc() if falls_first else F.col("delta").desc()
    return _ranked(deltas, [delta, F.col(dim).asc()], top).select(
        dim, "net_prev", "net_cur", "delta", "rank"
    )


def volume_price(
    clean: DataFrame, dim: str, m_prev, m_cur, top: int = 15, amount: str = "paid_amount",
    lines: str | None = None,
) -> DataFrame:
    """Change in gross paid split into line count and average line amount.

    Only positive lines count. Sorted by ``d_sum`` ascending, then ``dim``.
    For rows from :func:`month_member_sums`, ``lines`` names their line count.
    """
    prev, cur = as_date(m_prev), as_date(m_cur)
    a, n = F.col(amount), F.col(lines) if lines else F.lit(1)
    pair = clean.filter(F.col("month").isin(prev, cur) & (a > 0))
    agg = pair.groupBy(dim).agg(
        sum0(F.when(F.col("month") == prev, a)).alias("sum_prev"),
        sum0(F.when(F.col("month") == cur, a)).alias("sum_cur"),
        F.sum(F.when(F.col("month") == prev, n).otherwise(0)).alias("rows_prev"),
        F.sum(F.when(F.col("month") == cur, n).otherwise(0)).alias("rows_cur"),
    )
    agg = (
        agg.withColumn("avg_prev", safe_ratio(F.col("sum_prev"), F.col("rows_prev")))
        .withColumn("avg_cur", safe_ratio(F.col("sum_cur"), F.col("rows_cur")))
        .withColumn("d_sum", F.col("sum_cur") - F.col("sum_prev"))
        .withColumn("d_rows", F.col("rows_cur") - F.col("rows_prev"))
        .withColumn("d_avg", F.col("avg_cur") - F.col("avg_prev"))
    )
    return _ranked(agg, [F.col("d_sum").asc(), F.col(dim).asc()], top).select(
        dim, "sum_prev", "sum_cur", "rows_prev", "rows_cur", "avg_prev", "avg_cur",
        "d_sum", "d_rows", "d_avg", "rank",
    )


def drop_drilldown(
    clean: DataFrame, m_prev, m_cur, focus: int = 3, top: int = 15,
    group: str = "service_category", detail: str = "claim_specialty",
    group_rank: str = "category_rank", amount: str = "paid_amount",
) -> DataFrame:
    """Within the ``focus`` groups that fell most, the details that fell most.

    One aggregation keyed by (group, detail) feeds both levels: group deltas
    are its roll-up, so the claims are shuffled once; the small (group,
    detail) deltas are materialized for the two levels. The focus list has at
    most ``focus`` rows and is broadcast.
    """
    fine = materialize(period_deltas(clean, (group, detail), m_prev, m_cur, amount))
    coarse = fine.groupBy(group).agg(
        F.sum("net_prev").alias("net_prev"), F.sum("net_cur").alias("net_cur")
    ).withColumn("delta", F.col("net_cur") - F.col("net_prev"))
    worst = _ranked(coarse, [F.col("delta").asc(), F.col(group).asc()], focus).select(
        group, F.col("rank").alias(group_rank)
    )
    worst = F.broadcast(worst)
    joined = fine.join(worst, group, "inner")
    return _ranked(
        joined, [F.col("delta").asc(), F.col(detail).asc()], top, partition=(group,)
    ).select(group, group_rank, detail, "delta", "rank")


def share_shift(clean: DataFrame, dim: str, m_prev, m_cur) -> DataFrame:
    """Each member's change in share between two months, and what moved its net.

    The change in net is a volume effect (the old share of the change in the
    total) plus a mix effect (the change in share of the new total). Shares and
    what follows from them are null where a month's total is 0.
    """
    nets = materialize(period_deltas(clean, (dim,), m_prev, m_cur))
    sides = ("prev", "cur")
    totals = nets.agg(F.struct(*[F.sum(f"net_{s}").cast("double").alias(s) for s in sides])).scalar()
    shares = nets.withColumn("total", totals)
    for s in sides:
        shares = shares.withColumn(f"share_{s}", safe_ratio(F.col(f"net_{s}"), F.col(f"total.{s}")))
    squares = [F.coalesce(F.sum(F.col(f"share_{s}") * F.col(f"share_{s}")), F.lit(0.0)).alias(s) for s in sides]
    hhi = shares.agg(F.struct(*squares)).scalar()
    change = F.col("share_cur") - F.col("share_prev")
    return shares.withColumn("hhi", hhi).select(
        dim,
        "net_prev",
        "net_cur",
        "share_prev",
        "share_cur",
        change.alias("share_change"),
        (F.col("share_prev") * (F.col("total.cur") - F.col("total.prev"))).alias("volume_effect"),
        (change * F.col("total.cur")).alias("mix_effect"),
        F.col("hhi.prev").alias("hhi_prev"),
        F.col("hhi.cur").alias("hhi_cur"),
    )
