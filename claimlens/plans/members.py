"""Jobs that relate claims to the insured members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import members
from claimlens.plans.common import load_clean
from claimlens.sources.tables import read_claim_members, read_member_coverage


def coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims paid by a payer that didn't cover the member that day, and the payers that did."""
    return members.audit_coverage(load_clean(spark, data_dir), read_claim_members(spark, data_dir), read_member_coverage(spark, data_dir))


def member_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, visits and net per member for every payer and month.

    Tells lost members from lower use and from lower prices.
    """
    return members.utilisation(load_clean(spark, data_dir), read_claim_members(spark, data_dir), read_member_coverage(spark, data_dir))


def member_cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All members of each payer by a year's net, to show how few members its money depends on."""
    return members.rank_member_costs(load_clean(spark, data_dir), read_claim_members(spark, data_dir))
