"""A month x payer summary kept current by merging each arriving batch.

A streaming aggregation keyed by (month, payer) holds the running totals in
the checkpointed state store and, in update mode, emits the new totals of the
keys a batch touched. Each batch writes them to one of a few slots, with its
number, and readers take the latest totals of each key.

Before the slots are used again, the latest totals of all keys go to one of two
bases, in turn. The other base and the slots still hold the same totals until
that write is complete. So a crash at any point loses no rows, a replayed batch
writes the same values again, and the number of folders stays the same however
many batches arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimlens.functions import neg_part, pos_part, sum0
from claimlens.operators.cleaning import clean_claims
from claimlens.operators.common import work_dir
from claimlens.streaming.feed import read_claim_stream, run_until_drained

SUMMARY_COLUMNS = ("month", "payer", "pos", "neg", "net", "rows", "last_received_at")
#: Batches between two gatherings of all totals.
SLOTS = 20


def payer_month_totals(clean: DataFrame) -> DataFrame:
    """Running totals per (month, payer), with the latest arrival time."""
    a = F.col("paid_amount")
    return clean.groupBy("month", "payer").agg(
        sum0(pos_part(a)).alias("pos"),
        sum0(neg_part(a)).alias("neg"),
        sum0(a).alias("net"),
        F.count(F.lit(1)).alias("rows"),
        F.max("received_at").alias("last_received_at"),
    )


def write_totals(spark: SparkSession, summary_dir: str, updates: DataFrame, batch_id: int) -> None:
    """Keep a batch's totals in its slot; after the last slot, gather all totals in a base."""
    rows = updates.select(*SUMMARY_COLUMNS).withColumn("batch", F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").parquet(f"{summary_dir}/part=slot-{batch_id % SLOTS}")
    if batch_id % SLOTS == SLOTS - 1:
        base = batch_id // SLOTS % 2
        # The base written before last is out of date: all it holds is in the other base or in the slots.
        current = written_totals(spark, summary_dir, rows.schema).where(F.col("part") != f"base-{base}")
        _latest(current).write.mode("overwrite").parquet(f"{summary_dir}/part=base-{base}")


def written_totals(spark: SparkSession, summary_dir: str, schema: StructType) -> DataFrame:
    """All written totals, with the ``part`` of the table that holds them."""
    return spark.read.schema(StructType([*schema.fields, StructField("part", StringType())])).parquet(summary_dir)


def _latest(totals: DataFrame) -> DataFrame:
    found = F.max_by(F.struct(*SUMMARY_COLUMNS[2:], "batch"), "batch").alias("latest")
    return totals.groupBy("month", "payer").agg(found).select("month", "payer", "latest.*")


def read_summary(spark: SparkSession, summary_dir: str, schema: StructType) -> DataFrame:
    """The latest totals of every (month, payer)."""
    written = StructType([*schema.fields, StructField("batch", LongType())])
    return _latest(written_totals(spark, summary_dir, written)).select(*SUMMARY_COLUMNS)


def payer_month_summary_upsert(
    spark: SparkSession,
    landing_dir: str,
    rules: DataFrame,
    aliases: DataFrame,
    out_dir: str,
    stop_after_batches: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge what has landed into the summary; return the summary table."""
    work_dir(spark)
    summary_dir = os.path.join(out_dir, "payer_month_summary")
    checkpoint = os.path.join(out_dir, "_checkpoints", "payer_month_summary")
    raw = read_claim_stream(spark, landing_dir, max_files_per_trigger)
    totals = payer_month_totals(clean_claims(raw, rules, None))

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_totals(spark, summary_dir, batch, batch_id)

    def starter(trigger):
        return (
            totals.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(merge)
            .trigger(**trigger)
            .start()
        )

    run_until_drained(starter, stop_after_batches)
    return read_summary(spark, summary_dir, totals.select(*SUMMARY_COLUMNS).schema)
