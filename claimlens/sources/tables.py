"""Parquet tables of a claims data folder.

A data folder holds one Parquet table per name: ``claim_payments`` (the raw
feed, every business field as text), ``category_rules``, ``specialty_aliases``,
``payer_watch``, ``claim_members`` and ``member_coverage``. Readers select columns by name so extra columns in the
files never shift the binding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of the raw claim feed, in table order.
CLAIM_COLUMNS = (
    "claim_id",
    "line_no",
    "month_raw",
    "service_category",
    "claim_specialty",
    "payer",
    "paid_raw",
    "received_at",
    "source_file",
)

RAW_CLAIM_SCHEMA = StructType(
    [
        StructField("claim_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("month_raw", StringType()),
        StructField("service_category", StringType()),
        StructField("claim_specialty", StringType()),
        StructField("payer", StringType()),
        StructField("paid_raw", StringType()),
        StructField("received_at", TimestampType()),
        StructField("source_file", StringType()),
    ]
)

CATEGORY_RULES_SCHEMA = StructType(
    [
        StructField("raw_category", StringType()),
        StructField("recode_to", StringType()),
        StructField("excluded", BooleanType()),
    ]
)

SPECIALTY_ALIASES_SCHEMA = StructType(
    [StructField("alias", StringType()), StructField("specialty", StringType())]
)

PAYER_WATCH_SCHEMA = StructType(
    [StructField("payer", StringType()), StructField("added_on", DateType())]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw claim feed; columns bound by name, extra columns kept last."""
    df = read_table(spark, data_dir, "claim_payments")
    extra = [c for c in df.columns if c not in CLAIM_COLUMNS]
    return df.select(*CLAIM_COLUMNS, *extra)


def read_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category recode and exclusion rules."""
    return read_table(spark, data_dir, "category_rules").select(
        "raw_category", "recode_to", "excluded"
    )


def read_specialty_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased specialty aliases and the canonical specialty of each."""
    return read_table(spark, data_dir, "specialty_aliases").select("alias", "specialty")


def read_payer_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payers to score for drop risk."""
    return read_table(spark, data_dir, "payer_watch").select("payer", "added_on")


def read_claim_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insured member and the day of service of each claim."""
    return read_table(spark, data_dir, "claim_members").select("claim_id", "member_id", "service_date")


def read_member_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans in which a payer covered a member."""
    return read_table(spark, data_dir, "member_coverage").select("member_id", "payer", "covered_from", "covered_to")
