"""Jobs that settle late lines and complete recent months."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import settling
from claimlens.plans.common import load_clean, output_dir, write_table


def settled_claims(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean claims without repeated deliveries, reversals in the month they reverse.

    Late reversals then don't look like falls. Writes the table by month, and
    beside it the net per month and payer before and after.
    """
    base = output_dir(spark, "settled_claims", data_dir, out_dir)
    settled = write_table(settling.settle_claims(load_clean(spark, data_dir)), os.path.join(base, "claims"), ("month",))
    write_table(settling.settling_effect(settled), os.path.join(base, "payer_months"), read_back=False)
    return settled


def reversal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reversal with the payment it takes back, and how many days later it came."""
    return settling.match_reversals(settling.settle_claims(load_clean(spark, data_dir)))


def claims_completion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each month will come to once its late lines have arrived.

    Writes what had been received of each month at each age.
    """
    base = output_dir(spark, "claims_completion", data_dir, out_dir)
    received = settling.received_by_age(load_clean(spark, data_dir))
    return settling.complete_months(write_table(received, os.path.join(base, "received_by_age")))
