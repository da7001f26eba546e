"""Helpers shared by operators: month axes, reused aggregates and the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Months carry a proven bound: years 1-9999 give at most 119,988 distinct
# months, so a month axis always fits a broadcast.
MAX_MONTHS = 9999 * 12


def months_broadcast(months: DataFrame) -> DataFrame:
    """A month axis, broadcast: its size is bounded by the calendar."""
    return F.broadcast(months)


def month_grid(members: DataFrame, months: DataFrame) -> DataFrame:
    """Each row of ``members`` repeated once per month of ``months``.

    The month axis is gathered into one sorted array by a scalar subquery (its
    length is bounded by the calendar) and exploded beside each member row, so
    the grid is generated inside the member partitions without a join.
    """
    axis = months.select(F.sort_array(F.collect_list("month"))).scalar()
    return members.withColumn("month", F.explode(axis))


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed now, once, for the several branches of one plan that read it.

    For small aggregates (month x member sums, two-month deltas). Each branch
    prunes different columns, so Spark could not reuse one exchange and would
    scan and clean the feed once per branch. The rows go to the session's shared
    checkpoint folder: they outlive a lost executor, take no memory, and belong
    to this call only, so the next call reads the input as it is then.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses the session's ``spark.checkpoint.dir``, or a folder in its warehouse
    where that is unset. A cluster shares both among its machines.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    current = spark.conf.get("spark.checkpoint.dir", None) or (jdir.get() if jdir.isDefined() else None)
    if not current:
        current = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/claimlens-work"
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")
