"""Cleaning and data-quality jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimlens.functions import null_tokens_to_null, parse_month
from claimlens.operators import cleaning, quality
from claimlens.operators.aliases import alias_candidates
from claimlens.operators.common import materialize
from claimlens.operators.panel import dense_panel
from claimlens.plans.common import load_clean, log, output_dir, write_table
from claimlens.sources.tables import read_category_rules, read_claims, read_specialty_aliases


def clean_claims(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the feed, write it partitioned by month, and report invalid months.

    The invalid-month count is observed during the same pass that writes the
    table. Returns the written table.
    """
    obs = Observation("claim_cleaning")
    raw = read_claims(spark, data_dir).observe(
        obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(parse_month(null_tokens_to_null(F.col("month_raw"))).isNull()).alias(
            "invalid_months"
        ),
    )
    clean = cleaning.clean_claims(
        raw, read_category_rules(spark, data_dir), read_specialty_aliases(spark, data_dir)
    )
    table = write_table(clean, output_dir(spark, "clean_claims", data_dir, out_dir), ("month",))
    metrics = obs.get
    log.warning(
        "clean_claims: %s rows read, %s with an invalid month",
        metrics.get("rows_read"),
        metrics.get("invalid_months"),
    )
    return table


def clean_claims_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claims with missing names kept visible (no ``Unknown`` fill)."""
    return load_clean(spark, data_dir, fill_unknown=False)


def rejected_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that cleaning leaves out, with the reason."""
    return cleaning.rejected_claims(read_claims(spark, data_dir), read_category_rules(spark, data_dir))


def invalid_month_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and rows whose month does not parse."""
    return cleaning.invalid_month_count(read_claims(spark, data_dir))


def month_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw month text parses, with its row count."""
    return cleaning.month_mapping(read_claims(spark, data_dir))


def specialty_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw specialty text is normalised, with its row count."""
    return cleaning.specialty_mapping(
        read_claims(spark, data_dir),
        read_category_rules(spark, data_dir),
        read_specialty_aliases(spark, data_dir),
    )


def amount_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid-amount texts of kept lines that are not numbers."""
    return cleaning.amount_parse_failures(
        read_claims(spark, data_dir), read_category_rules(spark, data_dir)
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of clean claims with position, type and the row count."""
    return quality.table_profile(load_clean(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows that repeat an earlier row in every column."""
    return quality.duplicate_count(load_clean(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows that occur more than once, with their copy counts."""
    return quality.duplicate_groups(load_clean(spark, data_dir))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service categories of clean claims with row counts."""
    return quality.member_counts(load_clean(spark, data_dir), "service_category")


def distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed months with row counts, latest ranked 1."""
    return quality.distinct_months(load_clean(spark, data_dir))


def amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross, reversed and net totals and the reversed share."""
    return quality.amount_totals(load_clean(spark, data_dir))


def sign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows by the sign of their amount."""
    return quality.sign_counts(load_clean(spark, data_dir))


def category_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality profile per service category, ranked by reversed share."""
    return quality.member_quality(load_clean(spark, data_dir), "service_category")


def payer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality profile per payer, ranked by reversed share."""
    return quality.member_quality(load_clean(spark, data_dir), "payer")


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net per service category, largest first."""
    measures = quality.claim_measures(load_clean(spark, data_dir), ("service_category",))
    return quality.member_totals(measures, "service_category")


def claims_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The whole quality run: one summary row plus per-category tables.

    The feed is read twice: once for sums per month and category, from which
    every table rolls up, and once for the duplicates. Side outputs:
    ``category_quality``, ``category_totals`` and ``monthly_by_category``.
    """
    base = output_dir(spark, "claims_quality_report", data_dir, out_dir)
    dim = "service_category"
    claims = cleaning.claims_by_month_and_category(read_claims(spark, data_dir), read_category_rules(spark, data_dir))
    measures = materialize(quality.claim_measures(claims, ("month", dim)))
    kept = measures.where("month IS NOT NULL")
    by_category = quality.roll_up(kept, (dim,))
    tables = {
        "category_quality": quality.rank_quality(by_category, dim),
        "category_totals": quality.member_totals(by_category, dim),
        "monthly_by_category": dense_panel(None, dim, sums=kept.select("month", dim, "net")),
    }
    for name, table in tables.items():
        write_table(table, os.path.join(base, name), read_back=False)
    clean = load_clean(spark, data_dir)
    return quality.quality_summary(measures, quality.duplicate_count(clean), len(clean.columns))


def name_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and specialty names spelled almost alike, to extend the alias lists."""
    return alias_candidates(load_clean(spark, data_dir), ("service_category", "claim_specialty"))
