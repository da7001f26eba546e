"""Reading the claim feed and its lookup tables, and writing report tables."""

from claimlens.sources.tables import (
    CLAIM_COLUMNS,
    RAW_CLAIM_SCHEMA,
    read_category_rules,
    read_claims,
    read_payer_watch,
    read_specialty_aliases,
    read_table,
)

__all__ = [
    "CLAIM_COLUMNS",
    "RAW_CLAIM_SCHEMA",
    "read_category_rules",
    "read_claims",
    "read_payer_watch",
    "read_specialty_aliases",
    "read_table",
]
