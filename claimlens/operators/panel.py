"""Monthly aggregates and zero-filled month x member panels.

The time axis is always the set of *observed* months: a month absent from the
whole table is skipped, never generated. Claim rows are reduced by one
partial/final aggregation keyed by month and member; everything after that
(zero-filling, shares, concentration) runs on aggregated rows whose count is
bounded by months x members, independent of the claim volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import neg_part, pos_part, safe_ratio, sum0
from claimlens.operators.common import materialize, month_grid, months_broadcast

VALUES = ("net", "pos", "neg")


def value_expr(value: str, amount: str = "paid_amount") -> Column:
    """The per-row measure summed by a report: ``net``, ``pos`` or ``neg``."""
    a = F.col(amount)
    if value == "net":
        return a
    if value == "pos":
        return pos_part(a)
    if value == "neg":
        return neg_part(a)
    raise ValueError(f"value must be one of {VALUES}, got {value!r}")


def observed_months(df: DataFrame) -> DataFrame:
    """Distinct months present in ``df``."""
    return df.select("month").distinct()


def monthly_totals(
    clean: DataFrame, keys: tuple[str, ...] = (), amount: str = "paid_amount"
) -> DataFrame:
    """pos, neg, net and row count per month (and ``keys``) with claims."""
    a = F.col(amount)
    return clean.groupBy("month", *keys).agg(
        sum0(pos_part(a)).alias("pos"),
        sum0(neg_part(a)).alias("neg"),
        sum0(a).alias("net"),
        F.count(F.lit(1)).alias("rows"),
    )


def monthly_sums(
    clean: DataFrame, keys: tuple[str, ...], value: str = "net", amount: str = "paid_amount",
    out: str = "value",
) -> DataFrame:
    """Sum of ``value`` per month and ``keys``, for the pairs that have claims."""
    return clean.groupBy("month", *keys).agg(sum0(value_expr(value, amount)).alias(out))


def zero_fill(
    sums: DataFrame, keys: tuple[str, ...], months: DataFrame, value_cols: tuple[str, ...]
) -> DataFrame:
    """Every member of ``sums`` in every month of ``months``, absent values 0.

    ``sums`` has one row per month and ``keys``. A member's months are gathered
    in one map, whose size the calendar bounds, and the month axis is exploded
    beside it. So one shuffle by member fills the grid, and the member windows
    that follow need no other.
    """
    found = F.map_from_entries(F.collect_list(F.struct("month", F.struct(*value_cols))))
    grid = month_grid(sums.groupBy(*keys).agg(found.alias("_cl_found")), months)
    value = F.try_element_at("_cl_found", F.col("month"))
    filled = [F.coalesce(value[c], F.lit(0).cast(sums.schema[c].dataType)).alias(c) for c in value_cols]
    return grid.select("month", *keys, *filled)


def dense_panel(
    clean: DataFrame | None, dim: str, value: str = "net", amount: str = "paid_amount", out: str = "net",
    sums: DataFrame | None = None,
) -> DataFrame:
    """Month x ``dim`` panel of ``value`` over observed months, zero-filled.

    The sums are materialized: the month axis, the members and the values
    all read them, and the feed is scanned once. Sums computed already
    (columns month, ``dim``, ``out``) can be passed as ``sums``.
    """
    if sums is None:
        sums = materialize(monthly_sums(clean, (dim,), value, amount, out))
    return zero_fill(sums, (dim,), observed_months(sums), (out,))


def with_share(panel: DataFrame, value: str, out: str = "share") -> DataFrame:
    """``value`` divided by its month's total; null when that is 0.

    The totals are one row a month and joined back, so a month's members never
    have to meet in one task.
    """
    totals = panel.groupBy("month").agg(F.sum(value).alias("_cl_total"))
    joined = panel.join(months_broadcast(totals), "month")
    return joined.withColumn(out, safe_ratio(F.col(value), F.col("_cl_total"))).drop("_cl_total")


def hhi_by_month(panel: DataFrame, value: str = "net", dim: str = "payer") -> DataFrame:
    """Sum of squared member shares per month; 0 when the month total is 0."""
    shared = with_share(panel, value)
    return shared.groupBy("month").agg(
        F.coalesce(F.sum(F.col("share") * F.col("share")), F.lit(0.0)).alias("hhi")
    )


def drop_latest_month(df: DataFrame, partition: tuple[str, ...] = ()) -> DataFrame:
    """Rows before the latest month, of the whole frame or per ``partition``.

    The whole-frame cut ranks the distinct months only and keeps the rest by
    a broadcast semi-join, so no window ever holds all member rows at once.
    """
    if partition:
        latest = F.max("month").over(Window.partitionBy(*partition))
        return df.withColumn("_cl_latest", latest).filter(
            F.col("month") < F.col("_cl_latest")
        ).drop("_cl_latest")
    kept = ranked_months(observed_months(df)).filter(F.col("month_rank") > 1).select("month")
    return df.join(months_broadcast(kept), "month", "left_semi")


def ranked_months(months: DataFrame) -> DataFrame:
    """Distinct months with ``month_rank`` 1 for the latest."""
    order = Window.orderBy(F.col("month").desc())
    return months.withColumn("month_rank", F.row_number().over(order))


def last_n_months(df: DataFrame, n: int | None) -> DataFrame:
    """Rows in the ``n`` latest months present in ``df``; all when n is falsy."""
    if not n:
        return df
    kept = ranked_months(observed_months(df)).filter(F.col("month_rank") <= n).select("month")
    return df.join(months_broadcast(kept), "month", "left_semi")


def pivot_wide(panel: DataFrame, dim: str, value: str) -> DataFrame:
    """Month rows with one column per member of ``dim`` (for export).

    Column names ignore case when a table is written, so of members that
    differ only in case the later ones, by name, get a number behind theirs.
    Meant for dimensions of few members, as each becomes a column.
    """
    members = [row[0] for row in panel.select(dim).distinct().orderBy(dim).collect()]
    taken = {"month"}
    names = []
    for member in members:
        name, number = str(member), 1
        while name.lower() in taken:
            number += 1
            name = f"{member} ({number})"
        taken.add(name.lower())
        names.append(name)
    cells = [
        F.coalesce(F.first(F.when(F.col(dim).eqNullSafe(member), F.col(value)), ignorenulls=True), F.lit(0)).alias(name)
        for member, name in zip(members, names, strict=True)
    ]
    return panel.groupBy("month").agg(*cells).orderBy("month")
