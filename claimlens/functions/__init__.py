"""Column expressions shared by the operators. All run inside the JVM."""

from claimlens.functions.text import (
    NULL_TOKENS,
    WHITESPACE,
    blank_to_unknown,
    null_tokens_to_null,
    strip_ws,
    title_case,
)
from claimlens.functions.dates import month_cycle, next_month, parse_month, month_text
from claimlens.functions.numbers import (
    coerce_amount,
    neg_part,
    pos_part,
    round_half_even,
    safe_ratio,
    sum0,
)

__all__ = [
    "NULL_TOKENS",
    "WHITESPACE",
    "blank_to_unknown",
    "null_tokens_to_null",
    "strip_ws",
    "title_case",
    "month_cycle",
    "next_month",
    "parse_month",
    "month_text",
    "coerce_amount",
    "neg_part",
    "pos_part",
    "round_half_even",
    "safe_ratio",
    "sum0",
]
