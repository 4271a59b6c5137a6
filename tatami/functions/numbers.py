"""Exact numbers: two-decimal percentages and integer parsing of printed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * n / d`` rounded to two decimals, halves away from zero, as a double.

    The division is done in decimal with 18 fractional digits, which is exact enough to
    round correctly for any count below 10**15, then rounded half-up and cast to double
    (23 of 160 gives 14.38, where double arithmetic would give 14.37). Null when ``d`` is 0.
    """
    n = (_col(numerator).cast("long") * F.lit(100)).cast("decimal(20,0)")
    d = _col(denominator).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), 2).cast("double")


def zero_filled(value: Column | str) -> Column:
    """A percentage as a plain double with a missing value shown as 0.0."""
    return F.coalesce(_col(value).cast("double"), F.lit(0.0))


# Whitespace as Python's str.strip() sees it (Unicode White_Space).
_PADDED_DIGITS = r"(?U)^\s*([0-9]+)\s*$"


def is_padded_digits(text: Column | str) -> Column:
    """True when ``text`` is ASCII digits with optional surrounding whitespace. Never null."""
    return F.coalesce(_col(text).rlike(_PADDED_DIGITS), F.lit(False))


def padded_digits_to(text: Column | str, type_name: str = "long") -> Column:
    """The integer printed in ``text`` after trimming whitespace; null if not all digits."""
    digits = F.regexp_extract(_col(text), _PADDED_DIGITS, 1)
    return F.when(is_padded_digits(text), digits.try_cast(type_name))


def trimmed_text(text: Column | str) -> Column:
    """``text`` with leading and trailing Unicode whitespace removed."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")
