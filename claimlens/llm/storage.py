"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlens.operators.common import work_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the folder that the session shares for checkpoints."""
    work_dir(df.sparkSession)
    return df.checkpoint()
