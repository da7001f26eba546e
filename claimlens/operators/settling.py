"""Late and repeated lines: settling reversals, and completing recent months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import safe_ratio, sum0
from claimlens.operators.common import months_broadcast


def settle_claims(clean: DataFrame) -> DataFrame:
    """One row per delivered line, each reversal in the month of its payment.

    Rows that differ at most in when and in which file they arrived are one
    line: the earliest stays, with the number of ``copies``. A negative row
    moves to the earliest month with a positive amount for its claim line, if
    that is before its own; ``booked_month`` keeps the month it came with.
    Both steps work within a claim line, so the rows are shuffled once.
    """
    same = [c for c in clean.columns if c not in ("received_at", "source_file")]
    lines = (
        clean.repartition("claim_id", "line_no")
        .groupBy(*same)
        .agg(F.min(F.struct("received_at", "source_file")).alias("first"), F.count(F.lit(1)).alias("copies"))
    )
    line = Window.partitionBy("claim_id", "line_no")
    paid = F.min(F.when(F.col("paid_amount") > 0, F.col("month"))).over(line)
    moves = (F.col("paid_amount") < 0) & (F.col("paid_month") < F.col("month"))
    return lines.withColumn("paid_month", paid).select(
        "claim_id",
        "line_no",
        F.when(moves, F.col("paid_month")).otherwise(F.col("month")).alias("month"),
        F.col("month").alias("booked_month"),
        "service_category",
        "claim_specialty",
        "payer",
        "paid_amount",
        "first.received_at",
        "first.source_file",
        "copies",
    )


def settling_effect(settled: DataFrame) -> DataFrame:
    """Net per month and payer before and after :func:`settle_claims`."""
    amount = F.col("paid_amount")
    none = F.lit(None).cast("decimal(38,2)")
    sides = F.inline(
        F.array(
            F.struct(F.col("booked_month").alias("month"), (amount * F.col("copies")).cast("decimal(38,2)").alias("before"), none.alias("after")),
            F.struct(F.col("month").alias("month"), none.alias("before"), amount.cast("decimal(38,2)").alias("after")),
        )
    )
    return settled.select("payer", sides).groupBy("month", "payer").agg(
        sum0(F.col("before")).alias("net_before"), sum0(F.col("after")).alias("net_after")
    )


def _utc_day(time: Column) -> Column:
    return F.to_date(F.to_utc_timestamp(time, F.current_timezone()))


def match_reversals(settled: DataFrame) -> DataFrame:
    """Each reversal of :func:`settle_claims` with the payment that it takes back.

    Within a claim line, the n-th reversal of an amount takes back the n-th
    payment of the opposite amount, so no payment is used twice. ``status`` is
    ``matched``, ``other_amount`` (the line has only other payments) or
    ``no_payment``. ``days`` runs from the payment's arrival to the reversal's,
    in UTC. All steps work within a claim line, where the settled rows already are.
    """
    amount = F.col("paid_amount")
    line = ["claim_id", "line_no"]
    order = Window.partitionBy(*line, "paid_amount").orderBy("received_at", "booked_month", "payer")
    pair = Window.partitionBy(*line, F.abs(amount), "_cl_turn")
    payment = F.when(amount > 0, F.struct("booked_month", "received_at"))
    placed = (
        settled.where(amount != 0)
        .withColumn("_cl_turn", F.row_number().over(order))
        .withColumn("_cl_payment", F.max(payment).over(pair))
        .withColumn("_cl_paid", F.max(amount > 0).over(Window.partitionBy(*line)))
    )
    status = F.when(F.col("_cl_payment").isNotNull(), "matched").when(F.col("_cl_paid"), "other_amount").otherwise("no_payment")
    return placed.where(amount < 0).select(
        *line,
        "payer",
        F.col("booked_month").alias("month"),
        "paid_amount",
        "received_at",
        status.alias("status"),
        F.col("_cl_payment.booked_month").alias("payment_month"),
        F.col("_cl_payment.received_at").alias("payment_received_at"),
        F.date_diff(_utc_day(F.col("received_at")), _utc_day(F.col("_cl_payment.received_at"))).cast("bigint").alias("days"),
    )


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def received_by_age(clean: DataFrame) -> DataFrame:
    """What each month had come to by the end of each calendar month after it.

    Columns month, age (months from ``month`` to the last complete month of
    arrival), after (0 to age) and net_received. Lines that arrive later than
    that last month don't count. Months are told apart in UTC.
    """
    arrived = _month_number(F.to_utc_timestamp("received_at", F.current_timezone()))
    last = clean.agg(F.max(arrived) - 1).scalar()
    after = F.greatest(arrived - _month_number(F.col("month")), F.lit(0))
    parts = clean.groupBy("month", after.cast("long").alias("after")).agg(sum0(F.col("paid_amount")).alias("part"))
    ages = clean.select("month").distinct().withColumn("age", (last - _month_number(F.col("month"))).cast("long")).where("age >= 0")
    grid = ages.withColumn("after", F.explode(F.sequence(F.lit(0).cast("long"), "age")))
    so_far = Window.partitionBy("month").orderBy("after")
    return grid.join(parts, ["month", "after"], "left").select(
        "month", "age", "after", F.coalesce(F.sum("part").over(so_far), F.lit(0)).cast("decimal(28,2)").alias("net_received")
    )


def complete_months(received: DataFrame) -> DataFrame:
    """Estimate of each month's final net from :func:`received_by_age`.

    Growth from one age to the next is taken over all months that have reached
    both. A month's factor is the product of the growth still ahead of it. The
    tables here have one row per month or age, which the calendar bounds.
    """
    later = F.lead("net_received").over(Window.partitionBy("month").orderBy("after"))
    growth = (
        received.withColumn("later", later)
        .where("after < age")
        .groupBy(F.col("after").alias("age"))
        .agg(F.coalesce(safe_ratio(F.sum("later"), F.sum("net_received")), F.lit(1.0)).alias("growth"))
    )
    ahead = F.product("growth").over(Window.orderBy(F.col("age").desc()))
    factors = months_broadcast(growth.select("age", ahead.alias("factor")))
    factor = F.coalesce("factor", F.lit(1.0))
    return received.where("after = age").join(factors, "age", "left").select(
        "month", "age", "net_received", factor.alias("factor"), (F.col("net_received").cast("double") * factor).alias("net_estimate")
    )
