"""Data-quality profiles of clean claims.

Every profile is a single aggregation. Partial (map-side) aggregation keeps
the shuffle at one row per group and task, so a dominant payer or category
costs no more than any other. Rankings run on the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import neg_part, pos_part, safe_ratio, sum0
from claimlens.operators.common import materialize
from claimlens.operators.ranking import rank_all

#: Hashes of repeated rows up to which they go to every task, 8 bytes each.
SENT_HASHES = 1_000_000


def table_profile(clean: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, simple type and row count."""
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(pos).cast("int").alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
        )
        for pos, field in enumerate(clean.schema.fields, start=1)
    ]
    counted = clean.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(F.inline(F.array(*entries)), "rows")


def _row_hash(columns: list[str], salt: int) -> Column:
    """64-bit hash of a row, telling apart where its nulls are."""
    return F.xxhash64(F.lit(salt), *[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def duplicate_groups(clean: DataFrame) -> DataFrame:
    """Rows that occur more than once (nulls equal), with their copy count.

    A first pass shuffles a hash of each row and finds those that repeat. Only rows with such a hash
    are then compared in full. Up to ``SENT_HASHES`` hashes go to every task, so that other rows
    are never shuffled; more of them are joined.
    """
    cols = clean.columns
    keyed = clean.withColumn("_cl_hash", _row_hash(cols, 0))
    repeated = materialize(keyed.groupBy("_cl_hash").count().where(F.col("count") > 1).select("_cl_hash"))
    if repeated.count() <= SENT_HASHES:
        repeated = F.broadcast(repeated)
    return (
        keyed.join(repeated, "_cl_hash", "left_semi")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def duplicate_count(clean: DataFrame) -> DataFrame:
    """Rows minus distinct rows over all columns; nulls compare equal.

    Rows are told apart by 128 bits of hash, which is all that is shuffled.
    """
    cols = clean.columns
    rows = clean.select(_row_hash(cols, 1).alias("one"), _row_hash(cols[::-1], 2).alias("two"))
    copies = rows.groupBy("one", "two").agg((F.count(F.lit(1)) - 1).alias("more"))
    return copies.agg(F.coalesce(F.sum("more"), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def member_counts(clean: DataFrame, dim: str) -> DataFrame:
    """Distinct values of ``dim`` with their row counts."""
    return clean.groupBy(dim).agg(F.count(F.lit(1)).alias("rows"))


def distinct_months(clean: DataFrame) -> DataFrame:
    """Observed months with row counts; rank 1 is the latest month."""
    counts = member_counts(clean, "month")
    order = Window.orderBy(F.col("month").desc())
    return counts.withColumn("rank", F.row_number().over(order).cast("bigint"))


def amount_totals(clean: DataFrame, amount: str = "paid_amount") -> DataFrame:
    """Gross, reversed and net totals and the reversed share of gross."""
    a = F.col(amount)
    totals = clean.agg(
        sum0(pos_part(a)).alias("pos"), sum0(neg_part(a)).alias("neg"), sum0(a).alias("net")
    )
    return totals.withColumn("neg_share", safe_ratio(F.col("neg"), F.col("pos")))


def sign_counts(clean: DataFrame, amount: str = "paid_amount") -> DataFrame:
    """Rows with positive, negative, zero and missing amounts."""
    a = F.col(amount)
    return clean.agg(
        F.count_if(a > 0).alias("positive"),
        F.count_if(a < 0).alias("negative"),
        F.count_if(a == 0).alias("zero"),
        F.count_if(a.isNull()).alias("missing"),
    )


def claim_measures(clean: DataFrame, keys: tuple[str, ...], amount: str = "paid_amount") -> DataFrame:
    """Row counts by sign and summed amounts per ``keys``; coarser profiles roll up from them."""
    a = F.col(amount)
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(a > 0).alias("positive"),
        F.count_if(a < 0).alias("negative"),
        F.count_if(a == 0).alias("zero"),
        F.count_if(a.isNull()).alias("missing"),
        sum0(pos_part(a)).alias("pos"),
        sum0(neg_part(a)).alias("neg"),
        sum0(a).alias("net"),
    )


def roll_up(measures: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """:func:`claim_measures` summed to fewer ``keys``."""
    counts = ("rows", "positive", "negative", "zero", "missing")
    return measures.groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[sum0(F.col(c)).cast("decimal(28,2)").alias(c) for c in ("pos", "neg", "net")],
    )


def rank_quality(measures: DataFrame, dim: str) -> DataFrame:
    """Zero and reversal rates and amounts per value of ``dim``, from its measures.

    Ranked by ``neg_share_amt`` descending (nulls last), then
    ``neg_rows_share`` descending, then ``dim`` ascending.
    """
    rated = measures.select(
        dim,
        F.col("rows").alias("rows_total"),
        F.col("zero").alias("rows_zero"),
        F.col("negative").alias("rows_neg"),
        safe_ratio(F.col("zero"), F.col("rows")).alias("zero_rows_share"),
        safe_ratio(F.col("negative"), F.col("rows")).alias("neg_rows_share"),
        F.col("pos").alias("pos_amt"),
        F.col("neg").alias("neg_amt"),
        safe_ratio(F.col("neg"), F.col("pos")).alias("neg_share_amt"),
        F.col("net").alias("net_amt"),
    )
    return rank_all(rated, F.desc_nulls_last("neg_share_amt"), F.desc_nulls_last("neg_rows_share"), F.asc(dim))


def member_quality(clean: DataFrame, dim: str) -> DataFrame:
    """Per value of ``dim``: row counts, zero and reversal rates and amounts, ranked."""
    return rank_quality(claim_measures(clean, (dim,)), dim)


def member_totals(measures: DataFrame, dim: str) -> DataFrame:
    """Net per value of ``dim``, from its measures; rank 1 for the largest, ties by name."""
    return rank_all(measures.select(dim, "net"), F.desc("net"), F.asc(dim))


def quality_summary(measures: DataFrame, duplicates: DataFrame, columns: int) -> DataFrame:
    """One row: size, invalid months, duplicates, amount totals and sign counts.

    ``measures`` are those of clean rows and of rows without a month, with
    ``month``; ``duplicates`` is :func:`duplicate_count`.
    """
    clean = roll_up(measures.where("month IS NOT NULL"))
    invalid = measures.where("month IS NULL").agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint")).scalar()
    return clean.select(
        "rows",
        F.lit(columns).cast("int").alias("columns"),
        invalid.alias("invalid_months"),
        duplicates.scalar().alias("duplicate_rows"),
        "pos",
        "neg",
        "net",
        safe_ratio(F.col("neg"), F.col("pos")).alias("neg_share"),
        "positive",
        "negative",
        "zero",
        "missing",
    )
