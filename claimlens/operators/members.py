"""Insured members behind the claims: coverage, use and cost.

Payer names are compared without outer white space and in upper case, as the
claim feed and the eligibility desk write them differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import safe_ratio, strip_ws, sum0
from claimlens.functions.numbers import SUM_TYPE
from claimlens.operators.common import materialize, month_grid
from claimlens.operators.panel import drop_latest_month, last_n_months, observed_months
from claimlens.operators.ranking import rank_with_running_total


def payer_key(payer: str = "payer") -> Column:
    """The payer's name as both sources agree on it."""
    return F.upper(strip_ws(F.col(payer))).alias("payer")


def audit_coverage(clean: DataFrame, claim_members: DataFrame, coverage: DataFrame) -> DataFrame:
    """Payments (claim and payer) whose payer didn't cover the member on the day of service.

    ``status`` is the first that applies: ``no_member``, ``no_date``, ``other_payer`` (``covered_by``
    names those who did) or ``not_covered``. A member's distinct spans travel as one array, so each
    payment meets its member once and isn't multiplied by the spans.
    """
    payments = (
        clean.select("claim_id", payer_key(), "paid_amount")
        .repartition("claim_id")
        .groupBy("claim_id", "payer")
        .agg(sum0(F.col("paid_amount")).alias("net"))
    )
    spans = coverage.groupBy("member_id").agg(F.collect_set(F.struct(payer_key(), "covered_from", "covered_to")).alias("_cl_spans"))
    day = F.col("service_date")
    covers = F.filter("_cl_spans", lambda s: (s["covered_from"] <= day) & (s["covered_to"].isNull() | (s["covered_to"] >= day)))
    by = F.coalesce(F.array_sort(F.array_distinct(F.transform(covers, lambda s: s["payer"]))), F.array().cast("array<string>"))
    status = (
        F.when(F.col("member_id").isNull(), "no_member")
        .when(day.isNull(), "no_date")
        .when(F.size("_cl_by") > 0, "other_payer")
        .otherwise("not_covered")
    )
    audited = payments.join(claim_members, "claim_id", "left").join(spans, "member_id", "left").withColumn("_cl_by", by)
    return audited.where(~F.array_contains("_cl_by", F.col("payer"))).select(
        "claim_id", "payer", "member_id", "service_date", "net", status.alias("status"), F.when(status == "other_payer", F.col("_cl_by")).alias("covered_by")
    )


def covered_members(coverage: DataFrame, months: DataFrame) -> DataFrame:
    """Members whom each payer covers on at least one day of each of ``months``.

    A member's spans with a payer are merged where they touch the same or the next month. Each
    merged span then counts one from its first month and one less after its last, so spans aren't
    repeated for every month and no member is counted twice. Months without members have no row.
    """
    first, last = months.select(F.min("month")).scalar(), months.select(F.max("month")).scalar()
    start = F.greatest(F.trunc("covered_from", "month"), first)
    end = F.least(F.trunc("covered_to", "month"), last)
    valid = F.col("covered_to").isNull() | (F.col("covered_to") >= F.col("covered_from"))
    spans = coverage.where(valid).select("member_id", payer_key(), start.alias("start"), end.alias("end")).where("start <= end")
    own = Window.partitionBy("payer", "member_id").orderBy("start", "end")
    until = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    # What a span adds to the months that the earlier ones already reach.
    added = spans.withColumn("_cl_until", until).where("_cl_until IS NULL OR end > _cl_until")
    begins = F.greatest(F.col("start"), F.add_months("_cl_until", 1))
    steps = F.inline(
        F.array(F.struct(begins.alias("month"), F.lit(1).alias("step")), F.struct(F.add_months("end", 1).alias("month"), F.lit(-1).alias("step")))
    )
    changes = materialize(added.select("payer", steps).groupBy("payer", "month").agg(F.sum("step").alias("step")))
    asked = month_grid(changes.select("payer").distinct(), months).select("payer", "month", F.lit(0).cast("bigint").alias("step"), F.lit(True).alias("asked"))
    so_far = Window.partitionBy("payer").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = changes.withColumn("asked", F.lit(False)).unionByName(asked).withColumn("members", F.sum("step").over(so_far))
    return counted.where("asked AND members > 0").select("month", "payer", "members")


def member_days(clean: DataFrame, claim_members: DataFrame) -> DataFrame:
    """Net of each member's day of service by month and payer, and whether any amount was positive.

    Claim lines meet their member before they are summed: a sum by claim would hardly have fewer
    rows, and a task would hold it in memory beside the join's own rows.
    """
    lines = clean.select("claim_id", "month", payer_key(), "paid_amount").join(claim_members, "claim_id", "left")
    paid = F.coalesce(F.max(F.col("paid_amount") > 0), F.lit(False))
    return lines.groupBy("month", "payer", "member_id", "service_date").agg(sum0(F.col("paid_amount")).alias("net"), paid.alias("paid"))


def utilisation(clean: DataFrame, claim_members: DataFrame, coverage: DataFrame) -> DataFrame:
    """Members, visits and net per month and payer, without the latest month, which is incomplete.

    A visit is a member's day of service with a positive amount. Claims are first summed by member and
    day, which counts each visit once without holding a payer's visits in one task.
    """
    days = member_days(clean, claim_members)
    visit = F.col("paid") & F.col("member_id").isNotNull() & F.col("service_date").isNotNull()
    use = drop_latest_month(materialize(days.groupBy("month", "payer").agg(F.count_if(visit).alias("visits"), sum0(F.col("net")).cast(SUM_TYPE).alias("net"))))
    joined = use.join(covered_members(coverage, observed_months(use)), ["month", "payer"], "full")
    none = F.lit(0).cast("bigint")
    return joined.select("month", "payer", F.coalesce("members", none).alias("members"), F.coalesce("visits", none).alias("visits"), F.coalesce("net", F.lit(0).cast(SUM_TYPE)).alias("net")).select(
        "*",
        safe_ratio(F.col("visits") * 1000, F.col("members")).alias("visits_per_1000"),
        safe_ratio(F.col("net"), F.col("visits")).alias("net_per_visit"),
        safe_ratio(F.col("net"), F.col("members")).alias("net_per_member"),
    )


def rank_member_costs(clean: DataFrame, claim_members: DataFrame, months: int = 12) -> DataFrame:
    """All members of each payer by net over the latest ``months``, with running shares.

    Claims without a known member are left out. Shares are null where the payer's total is 0.
    """
    known = claim_members.where("member_id IS NOT NULL").select("claim_id", "member_id")
    recent = last_n_months(clean, months).select("claim_id", payer_key(), "paid_amount")
    costs = recent.join(known, "claim_id").groupBy("payer", "member_id").agg(sum0(F.col("paid_amount")).alias("net"))
    return rank_with_running_total(costs, "payer", "member_id", "net").select(
        "payer", "member_id", "net", "rank", safe_ratio(F.col("net"), F.col("total")).alias("share"), safe_ratio(F.col("running"), F.col("total")).alias("running_share")
    )
