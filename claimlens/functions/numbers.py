"""Amount parsing, sign splits and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.functions.text import strip_ws

AMOUNT_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(28,2)"


def coerce_amount(raw: Column, amount_type: str = AMOUNT_TYPE) -> Column:
    """Stripped text read as a number (exponents allowed) rounded to cents.

    Text that is not a number (``pending``, ``$12.00``, ``1,204.50``) gives
    null; the row itself is kept. Decimals keep sums exact and independent of
    partitioning.
    """
    return strip_ws(raw).try_cast(amount_type)


def pos_part(amount: Column) -> Column:
    """The amount when positive, else null (so sums skip it)."""
    return F.when(amount > 0, amount)


def neg_part(amount: Column) -> Column:
    """The magnitude of a negative amount, else null."""
    return F.when(amount < 0, -amount)


def sum0(c: Column, sum_type: str = SUM_TYPE) -> Column:
    """Sum that is 0, not null, for an empty or all-null group."""
    return F.coalesce(F.sum(c), F.lit(0).cast(sum_type))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den in doubles; null when den is 0 or either side is null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Round halves to the even neighbour (2.5 -> 2, 3.5 -> 4), for display."""
    return F.bround(c, digits)
