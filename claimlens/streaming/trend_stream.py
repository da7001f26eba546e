"""Monthly totals maintained from the arriving feed.

A stateful streaming aggregation keeps pos, neg and net per service month in
the checkpointed state store. No watermark is set: a line may arrive years
after its month and must still count, and the state is bounded by the number
of months, not by the number of lines. Each micro-batch rewrites the small
month-totals table from the complete state, so replaying a batch after a
failure writes the same table again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators.cleaning import clean_claims
from claimlens.operators.panel import drop_latest_month, monthly_totals
from claimlens.operators.series import with_series
from claimlens.streaming.feed import read_claim_stream, run_until_drained


def trend_from_totals(totals: DataFrame, skip_last: bool = True) -> DataFrame:
    """The monthly net trend (with net_ma3) from month totals."""
    trend = with_series(
        totals.select("month", "pos", "neg", "net"), "net", (), ma_col="net_ma3", mom_col=None
    )
    if skip_last:
        trend = drop_latest_month(trend)
    return trend.select("month", "pos", "neg", "net", "net_ma3")


def monthly_net_trend_stream(
    spark: SparkSession,
    landing_dir: str,
    rules: DataFrame,
    aliases: DataFrame,
    out_dir: str,
    stop_after_batches: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold what has landed into the month totals; return the current trend."""
    totals_dir = os.path.join(out_dir, "month_totals")
    checkpoint = os.path.join(out_dir, "_checkpoints", "month_totals")
    raw = read_claim_stream(spark, landing_dir, max_files_per_trigger)
    totals = monthly_totals(clean_claims(raw, rules, aliases)).select(
        "month", "pos", "neg", "net", "rows"
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals_dir)

    def starter(trigger):
        return (
            totals.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(publish)
            .trigger(**trigger)
            .start()
        )

    run_until_drained(starter, stop_after_batches)
    return trend_from_totals(spark.read.parquet(totals_dir))
