"""Rate arithmetic.

Ratios use ``try_divide`` so an empty denominator gives null under ANSI mode.
Rounded percentages scale the binary double and round half to even, in the
order ``rint(a / b * 100 * 10) / 10``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """Unrounded percentage."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def rounded_pct(num: Column, den: Column) -> Column:
    """Percentage with one decimal, half to even."""
    return F.rint(ratio(num, den) * F.lit(100.0) * F.lit(10.0)) / F.lit(10.0)


def round3(x: Column) -> Column:
    """Fraction rounded half to even to 3 decimals."""
    return F.rint(x * F.lit(1000.0)) / F.lit(1000.0)


def money_sum(c: Column) -> Column:
    """Sum of decimal money; an empty sum is 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")
