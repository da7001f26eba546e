"""Top-N members with the rest pooled as ``Other``.

Ranking runs on member totals (one row per member), pooling runs on monthly
sums, and zero-filling happens after pooling so the grid has at most
``top_n + 1`` members per month (per partition), however many members exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import sum0
from claimlens.operators.common import materialize

OTHER = "Other"


def rank_all(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank`` by ``order`` over all rows, without bringing them into one task.

    The rows are dealt into ranges, ranked within each and moved up by the sizes of the ranges
    before. There are no more ranges than shuffle partitions, so their sizes fit a broadcast.
    """
    dealt = materialize(df.repartitionByRange(*order).withColumn("_cl_range", F.spark_partition_id()))
    sizes = dealt.groupBy(F.col("_cl_range").alias("_cl_of")).count()
    before = F.sum("count").over(Window.orderBy("_cl_of")) - F.col("count")
    starts = F.broadcast(sizes.select("_cl_of", before.alias("_cl_before")))
    own = F.row_number().over(Window.partitionBy("_cl_range").orderBy(*order))
    ranked = dealt.join(starts, F.col("_cl_range") == F.col("_cl_of")).withColumn("rank", own + F.col("_cl_before"))
    return ranked.select(*df.columns, F.col("rank").cast("bigint").alias("rank"))


def rank_with_running_total(df: DataFrame, key: str, member: str, value: str) -> DataFrame:
    """Rank the members of each ``key`` by ``value``, the largest first and ties by member.

    Adds ``rank``, ``running`` (the sum down to this rank) and ``total`` (over the key). A key with very
    many members spans several ranges of rows. Each range is ranked and summed by itself, then moved
    up by what the key has in the ranges before, so no task holds more than a range.
    """
    order = [F.col(value).desc(), F.col(member)]
    dealt = materialize(df.repartitionByRange(key, *order).withColumn("_cl_range", F.spark_partition_id()))
    part = ["_cl_range", key]
    sizes = dealt.groupBy(*part).agg(F.count(F.lit(1)).alias("_cl_rows"), F.sum(value).cast("decimal(38,2)").alias("_cl_sum"))
    earlier = Window.partitionBy(key).orderBy("_cl_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(
        *part,
        F.coalesce(F.sum("_cl_rows").over(earlier), F.lit(0)).alias("_cl_rank"),
        F.coalesce(F.sum("_cl_sum").over(earlier), F.lit(0)).alias("_cl_running"),
        F.sum("_cl_sum").over(Window.partitionBy(key)).alias("total"),
    )
    own = Window.partitionBy(*part).orderBy(*order)
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = dealt.withColumn("rank", F.row_number().over(own)).withColumn("running", F.sum(value).over(so_far))
    return ranked.join(before, part).select(
        *df.columns,
        (F.col("rank") + F.col("_cl_rank")).cast("bigint").alias("rank"),
        (F.col("running") + F.col("_cl_running")).alias("running"),
        "total",
    )


def rank_members(
    totals: DataFrame, member: str, total: str = "total", partition: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``rank``: 1 for the largest total, ties by member ascending."""
    order = Window.partitionBy(*partition).orderBy(F.col(total).desc(), F.col(member).asc())
    return totals.withColumn("rank", F.row_number().over(order).cast("bigint"))


def top_members(
    totals: DataFrame, member: str, k: int, total: str = "total", partition: tuple[str, ...] = ()
) -> DataFrame:
    """The ``k`` members with the largest total (per partition), ranked 1..k."""
    return rank_members(totals, member, total, partition).filter(F.col("rank") <= k)


def pool_rest(
    sums: DataFrame, top: DataFrame, member: str, top_n: int, value: str = "value"
) -> DataFrame:
    """Monthly sums of the members in ``top``, the rest pooled into ``Other``.

    ``sums`` has (month, member, value); ``top`` holds (member, rank) of at most
    ``top_n`` members and is broadcast. Members outside it are never ranked, so
    their number doesn't matter. ``Other`` exists only if there are such members.
    """
    value_type = sums.schema[value].dataType
    labelled = sums.join(F.broadcast(top.select(member, "rank")), member, "left")
    is_other = F.col("rank").isNull()
    return labelled.groupBy(
        "month",
        F.when(is_other, F.lit(OTHER)).otherwise(F.col(member)).alias(member),
        is_other.alias("is_other"),
        F.coalesce("rank", F.lit(top_n + 1)).cast("bigint").alias("rank"),
    ).agg(sum0(F.col(value)).cast(value_type).alias(value))


def pool_other(
    sums: DataFrame,
    totals: DataFrame,
    member: str,
    top_n: int,
    value: str = "value",
    partition: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Pool all but the ``top_n`` largest members of each partition into ``Other``.

    ``sums`` has (partition, month, member, value) and ``totals`` (partition,
    member, total) for every member. Returns the pooled monthly sums and the
    output members, each as (partition, member, is_other, rank). Only the top
    members are ranked; the rest are counted. ``Other`` exists only when there
    are more than ``top_n`` members; a real member named ``Other`` stays apart
    through ``is_other``.
    """
    top = top_members(totals, member, top_n, partition=partition).select(*partition, member, "rank")
    pooled_member = (F.lit(OTHER).alias(member), F.lit(True).alias("is_other"), F.lit(top_n + 1).cast("bigint").alias("rank"))
    many = totals.groupBy(*partition).agg(F.count(F.lit(1)).alias("_cl_members")).where(F.col("_cl_members") > top_n)
    members = top.select(*partition, member, F.lit(False).alias("is_other"), "rank").union(many.select(*partition, *pooled_member))
    is_other = F.col("rank").isNull()
    labelled = sums.join(top, [*partition, member], "left").select(
        *partition,
        "month",
        F.when(is_other, F.lit(OTHER)).otherwise(F.col(member)).alias(member),
        is_other.alias("is_other"),
        F.coalesce("rank", F.lit(top_n + 1)).cast("bigint").alias("rank"),
        value,
    )
    keys = [*partition, "month", member, "is_other", "rank"]
    return labelled.groupBy(*keys).agg(sum0(F.col(value)).cast(sums.schema[value].dataType).alias(value)), members
