"""Month handling: positional month parsing and calendar helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.functions.text import strip_ws


def parse_month(raw: Column) -> Column:
    """First day of the month encoded in ``raw``, or null.

    After stripping white space, characters 1-4 are the year and 5-6 the month,
    each read as an integer. ``202103``, ``20213``, ``20210315`` and
    ``202103.0`` are March 2021; ``2021-03`` (month ``-0``) and ``202100`` are
    rejected. The result is a DATE on day 1.
    """
    text = strip_ws(raw)
    year = F.substring(text, 1, 4).try_cast("int")
    month = F.substring(text, 5, 2).try_cast("int")
    # Four characters hold no year after 9999.
    valid = (year >= 1) & month.isin(*range(1, 13))
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def next_month(month: Column) -> Column:
    """First day of the month after ``month``."""
    return F.add_months(F.trunc(month, "month"), 1)


def month_cycle(month: Column) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*m/12 for the calendar month m of ``month``."""
    angle = F.lit(2.0 * math.pi) * F.month(month).cast("double") / F.lit(12.0)
    return F.sin(angle), F.cos(angle)


def month_text(month: Column) -> Column:
    """``YYYY-MM`` text of a month, for display."""
    return F.date_format(month, "yyyy-MM")
