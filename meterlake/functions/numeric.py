"""Numeric helpers: rounding, safe ratios and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain finite decimal number: optional sign, digits with an optional fraction
# (or a leading-dot fraction), optional exponent. Rejects NaN, Infinity, '72bpm', '1d'.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# Nudge applied before rounding so that a mean whose exact value ends in 5 but
# whose floating-point sum lands a hair below still rounds away from zero,
# whatever order the partial sums were combined in.
ROUND_NUDGE = 1e-9


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero, robust to summation-order noise."""
    return F.round(c + F.signum(c) * F.lit(ROUND_NUDGE), digits)


def safe_ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """num / den, or ``zero`` when den is 0 or null."""
    r = F.try_divide(num, den)
    return r if zero is None else F.coalesce(r, F.lit(zero))


def parse_plain_number(text: Column) -> Column:
    """Text holding a plain finite decimal number (spaces around allowed) -> double, else null."""
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def derived_count(c: Column, ratio: float = 0.7) -> Column:
    """A count derived from another by a ratio, truncated toward zero (e.g. dryers from washers)."""
    return (c * F.lit(ratio)).cast("int")
