"""The arriving raw claim feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.sources.tables import RAW_CLAIM_SCHEMA


def read_claim_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw claim rows from Parquet files arriving in ``landing_dir``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds the size of
    a micro-batch.
    """
    reader = spark.readStream.schema(RAW_CLAIM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def run_until_drained(query_starter, stop_after_batches: int | None = None) -> None:
    """Run a streaming query started by ``query_starter(trigger_kwargs)``.

    With ``stop_after_batches`` the query is stopped after that many
    micro-batches (as an operator would stop it); otherwise it processes all
    available input and ends.
    """
    if stop_after_batches is None:
        query = query_starter({"availableNow": True})
        query.awaitTermination()
        _raise_if_failed(query)
        return
    # A short interval leaves an idle gap after each micro-batch; stopping in
    # that gap, never inside a batch, avoids interrupting running tasks.
    query = query_starter({"processingTime": "1 second"})
    while True:
        progress = query.recentProgress
        done = [p for p in progress if p.get("numInputRows", 0) > 0]
        if len(done) >= stop_after_batches and not query.status["isTriggerActive"]:
            break
        if not query.isActive:
            break
        query.awaitTermination(0.05)
    query.stop()
    _raise_if_failed(query)


def _raise_if_failed(query) -> None:
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
