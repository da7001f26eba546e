"""A month-partitioned clean table kept current by rewriting touched months.

Each arriving batch of raw lines is first stored in the raw history, by service
month and micro-batch id, so a replayed batch replaces its own folders instead
of adding a copy. The months that the batch's kept lines fall in are then
recomputed from their folders of the raw history alone, and replace those month
partitions of the clean table. So a batch reads and writes as much as its months
hold, however long the history is.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from claimlens.functions import null_tokens_to_null, parse_month
from claimlens.operators.cleaning import CLEAN_COLUMNS, CLEAN_SCHEMA, clean_claims
from claimlens.operators.common import work_dir
from claimlens.sources.tables import CLAIM_COLUMNS, RAW_CLAIM_SCHEMA
from claimlens.streaming.feed import read_claim_stream, run_until_drained

BATCH_COLUMN = "ingest_batch"
MONTH_COLUMN = "service_month"
HISTORY_SCHEMA = StructType(
    [*RAW_CLAIM_SCHEMA.fields, StructField(MONTH_COLUMN, DateType()), StructField(BATCH_COLUMN, LongType())]
)


def history_of_months(spark: SparkSession, raw_dir: str, months: list[dt.date]) -> DataFrame:
    """Raw lines of ``months``; the other months' folders are not read.

    A month's files differ widely in size, so its lines are dealt anew to tasks
    of even size, which then clean and write them.
    """
    history = spark.read.schema(HISTORY_SCHEMA).parquet(raw_dir)
    return history.where(F.col(MONTH_COLUMN).isin(months)).hint("rebalance", MONTH_COLUMN).select(*CLAIM_COLUMNS)


def rewrite_touched_months(
    spark: SparkSession, batch: DataFrame, batch_id: int, raw_dir: str, clean_dir: str,
    rules: DataFrame, aliases: DataFrame,
) -> None:
    """Store one raw batch, then rebuild the clean months it touches."""
    (
        batch.select(*CLAIM_COLUMNS)
        .withColumn(MONTH_COLUMN, parse_month(null_tokens_to_null(F.col("month_raw"))))
        .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .hint("rebalance", MONTH_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH_COLUMN, BATCH_COLUMN)
        .parquet(raw_dir)
    )
    # Months only, which the calendar bounds.
    touched = [row.month for row in clean_claims(batch, rules, aliases).select("month").distinct().collect()]
    if not touched:
        return
    rebuilt = clean_claims(history_of_months(spark, raw_dir, touched), rules, aliases)
    (
        rebuilt.select(*CLEAN_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(clean_dir)
    )


def clean_claims_month_rewrite(
    spark: SparkSession,
    landing_dir: str,
    rules: DataFrame,
    aliases: DataFrame,
    out_dir: str,
    stop_after_batches: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply what has landed to the month-partitioned table; return it."""
    work_dir(spark)
    raw_dir = os.path.join(out_dir, "raw_history")
    clean_dir = os.path.join(out_dir, "clean_claims")
    checkpoint = os.path.join(out_dir, "_checkpoints", "month_rewrite")
    raw = read_claim_stream(spark, landing_dir, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rewrite_touched_months(spark, batch, batch_id, raw_dir, clean_dir, rules, aliases)

    def starter(trigger):
        return (
            raw.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(apply)
            .trigger(**trigger)
            .start()
        )

    run_until_drained(starter, stop_after_batches)
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean_dir).select(*CLEAN_COLUMNS)
