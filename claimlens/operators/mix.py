"""Category x specialty combinations ("combos") and each payer's combo mix.

All payers are processed in one plan keyed by payer, instead of one pass per
payer. Claims are reduced to (payer, month, combo) sums once; ranking,
pooling into ``Other`` and zero-filling run on those sums, and the grid is
built only for the pooled members, at most ``top_n + 1`` per payer and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import safe_ratio, strip_ws, sum0
from claimlens.operators.common import materialize
from claimlens.operators.compare import as_date
from claimlens.operators.panel import value_expr
from claimlens.operators.ranking import pool_other

SEPARATOR = " · "  # space, middle dot, space


def combo_part(c: Column) -> Column:
    """A stripped combo part; empty, ``nan`` or ``None`` becomes ``Unknown``."""
    s = strip_ws(c)
    return F.when(s.isNull() | s.isin("", "nan", "None"), F.lit("Unknown")).otherwise(s)


def combo_label(category: Column, specialty: Column, sep: str = SEPARATOR) -> Column:
    """``category · specialty`` display label."""
    return F.concat(combo_part(category), F.lit(sep), combo_part(specialty))


def combo_labels(clean: DataFrame) -> DataFrame:
    """Distinct (category, specialty) pairs with their label and row count."""
    counts = clean.groupBy("service_category", "claim_specialty").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select(
        "service_category",
        "claim_specialty",
        combo_label(F.col("service_category"), F.col("claim_specialty")).alias("combo"),
        "rows",
    )


def payer_combo_sums(clean: DataFrame, value: str = "net") -> DataFrame:
    """Sum of ``value`` per (payer, month, combo) with claims."""
    combo = combo_label(F.col("service_category"), F.col("claim_specialty"))
    return clean.groupBy("payer", "month", combo.alias("combo")).agg(
        sum0(value_expr(value)).alias("value")
    )


def payer_combo_mix(
    clean: DataFrame, top_n: int = 8, value: str = "net", skip_last: bool = True,
    sums: DataFrame | None = None,
) -> DataFrame:
    """Monthly value and share of each payer's top combos plus ``Other``.

    A payer's months are those with its claims; its combos are all it has,
    even those seen only in its latest month (they rank with total 0). With
    ``skip_last`` the payer's own latest month is left out of ranking and
    output. A payer with a single month yields nothing.
    """
    if sums is None:
        sums = materialize(payer_combo_sums(clean, value))
    payer_months = sums.select("payer", "month").distinct()
    if skip_last:
        latest = payer_months.groupBy("payer").agg(F.max("month").alias("_cl_last"))
        kept_months = payer_months.join(latest, "payer").filter(
            F.col("month") < F.col("_cl_last")
        ).select("payer", "month")
    else:
        kept_months = payer_months
    kept_sums = sums.join(kept_months, ["payer", "month"], "left_semi")
    combos = sums.select("payer", "combo").distinct()
    totals = combos.join(
        kept_sums.groupBy("payer", "combo").agg(F.sum("value").alias("total")),
        ["payer", "combo"],
        "left",
    ).withColumn("total", F.coalesce("total", F.lit(0).cast("decimal(38,2)")))
    pooled, members = pool_other(kept_sums, totals, "combo", top_n, "value", ("payer",))
    grid = members.join(kept_months, "payer", "inner")
    filled = grid.join(pooled, ["payer", "month", "combo", "is_other", "rank"], "left")
    filled = filled.withColumn(
        "value", F.coalesce(F.col("value"), F.lit(0).cast(pooled.schema["value"].dataType))
    )
    # At most top_n + 1 rows share a payer and month here.
    total = F.sum("value").over(Window.partitionBy("payer", "month"))
    share = safe_ratio(F.col("value"), total).alias("share")
    return filled.select("payer", "month", "combo", "is_other", "rank", "value", share)


def payer_combo_delta(mix: DataFrame, months: DataFrame) -> DataFrame:
    """Change per combo between the two months of ``months`` (one row).

    A payer contributes only if both months are among its output months.
    ``is_drop`` flags a negative change.
    """
    pair = F.broadcast(months.select("month_prev", "month_cur"))
    joined = mix.join(pair, F.col("month").isin(F.col("month_prev"), F.col("month_cur")))
    agg = joined.groupBy("payer", "combo", "is_other", "month_prev", "month_cur").agg(
        F.sum(F.when(F.col("month") == F.col("month_prev"), F.col("value"))).alias("v_prev"),
        F.sum(F.when(F.col("month") == F.col("month_cur"), F.col("value"))).alias("v_cur"),
        F.count_if(F.col("month") == F.col("month_prev")).alias("n_prev"),
        F.count_if(F.col("month") == F.col("month_cur")).alias("n_cur"),
    )
    both = agg.filter((F.col("n_prev") > 0) & (F.col("n_cur") > 0))
    delta = (F.col("v_cur") - F.col("v_prev")).cast("decimal(29,2)")
    return both.select(
        "payer",
        "combo",
        "is_other",
        "month_prev",
        "month_cur",
        delta.alias("delta"),
        (delta < 0).alias("is_drop"),
    )


def select_payers(df: DataFrame, payers: DataFrame) -> DataFrame:
    """Rows of ``df`` whose payer is in ``payers`` (a short, bounded list)."""
    return df.join(F.broadcast(payers.select("payer")), "payer", "left_semi")


__all__ = [
    "SEPARATOR",
    "as_date",
    "combo_label",
    "combo_labels",
    "combo_part",
    "payer_combo_delta",
    "payer_combo_mix",
    "payer_combo_sums",
    "select_payers",
]
