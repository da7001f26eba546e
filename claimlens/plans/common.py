"""Shared job plumbing: loading the inputs, cleaning once, writing outputs."""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators.cleaning import clean_claims
from claimlens.operators.common import work_dir
from claimlens.sources.tables import (
    read_category_rules,
    read_claims,
    read_specialty_aliases,
)

log = logging.getLogger("claimlens")


def load_clean(spark: SparkSession, data_dir: str, fill_unknown: bool = True) -> DataFrame:
    """Clean claims of ``data_dir`` (lazy; one narrow pass over the feed)."""
    return clean_claims(
        read_claims(spark, data_dir),
        read_category_rules(spark, data_dir),
        read_specialty_aliases(spark, data_dir),
        fill_unknown,
    )


def output_dir(spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None) -> str:
    """Folder for a job's written tables: ``out_dir`` or one under the work dir.

    Each data folder has its own there, so a run on other data leaves the
    results of earlier ones alone.
    """
    source = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    return out_dir or os.path.join(work_dir(spark), "claimlens", job, source)


def write_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = (), read_back: bool = True
) -> DataFrame | None:
    """Write ``df`` as Parquet at ``path``, replacing an earlier run's output.

    With ``partition_by`` the table has one folder per value; Spark escapes
    characters that are unsafe in folder names and restores them on read. Rows
    of a value are brought together first, in parts of a useful file size, so
    the number of files doesn't grow with the number of tasks.
    Returns the table read back with the original schema and column order.
    """
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(path)
    log.info("wrote %s", path)
    if not read_back:
        return None
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
