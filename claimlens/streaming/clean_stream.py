"""Continuous cleaning: raw claim lines in, clean and quarantined lines out.

Two streaming queries share the raw stream: one appends kept rows to the clean
table (partitioned by month), one appends rejected rows with their reason to
the quarantine table. Both use Spark's file sink, whose commit log makes each
micro-batch visible exactly once, and each has its own checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators.cleaning import (
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    clean_claims,
    rejected_claims,
)
from claimlens.sources.tables import CLAIM_COLUMNS
from claimlens.streaming.feed import read_claim_stream, run_until_drained


def start_clean_stream(
    spark: SparkSession,
    landing_dir: str,
    rules: DataFrame,
    aliases: DataFrame,
    clean_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    trigger: dict,
    max_files_per_trigger: int | None = None,
):
    """Start the clean and quarantine queries; returns both handles."""
    raw = read_claim_stream(spark, landing_dir, max_files_per_trigger)
    clean = clean_claims(raw, rules, aliases).select(*CLEAN_COLUMNS)
    rejected = rejected_claims(raw, rules).select(*CLAIM_COLUMNS, "reason")
    q_clean = (
        clean.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(checkpoint_dir, "clean"))
        .partitionBy("month")
        .outputMode("append")
        .trigger(**trigger)
        .start(clean_dir)
    )
    q_reject = (
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine"))
        .outputMode("append")
        .trigger(**trigger)
        .start(quarantine_dir)
    )
    return q_clean, q_reject


def clean_claims_stream(
    spark: SparkSession,
    landing_dir: str,
    rules: DataFrame,
    aliases: DataFrame,
    out_dir: str,
    stop_after_batches: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process what has landed (or stop after some batches); return the clean table.

    ``out_dir`` holds ``clean``, ``quarantine`` and ``_checkpoints``; rerunning
    with the same ``out_dir`` resumes from the checkpoints.
    """
    clean_dir = os.path.join(out_dir, "clean")
    quarantine_dir = os.path.join(out_dir, "quarantine")
    checkpoints = os.path.join(out_dir, "_checkpoints")
    handles: list = []

    def starter(trigger):
        q_clean, q_reject = start_clean_stream(
            spark, landing_dir, rules, aliases, clean_dir, quarantine_dir, checkpoints,
            trigger, max_files_per_trigger,
        )
        handles.append(q_reject)
        return q_clean

    run_until_drained(starter, stop_after_batches)
    for q in handles:
        if stop_after_batches is None:
            q.awaitTermination()
        else:
            q.stop()
    return read_clean_table(spark, clean_dir)


def read_clean_table(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The committed rows of a stream-written clean table, in clean column order."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean_dir).select(*CLEAN_COLUMNS)
