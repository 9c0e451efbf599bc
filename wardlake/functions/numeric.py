"""Exact decimal rounding of means and ratios.

Means are rounded half away from zero from the exact fraction in whole-decimal
arithmetic (38 digits, so sums of microseconds over billions of rows fit), so no
intermediate rounding of a double or of a decimal division's fixed scale can move
a value across a rounding boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for whole decimals a >= 0 and b > 0; the division is exact."""
    multiple = a - F.pmod(a, b)
    return (multiple / b).cast("decimal(38,0)")


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator rounded half away from zero to `scale` decimals.

    Returns decimal(38, scale); NULL when the denominator is 0 or NULL or the
    numerator is NULL.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    factor = 10 ** scale
    twice_den = den * F.lit(2)
    magnitude = _floor_div(F.abs(num) * F.lit(2 * factor) + den, twice_den)
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    value = (signed.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal(38,{scale})")
    empty = den.isNull() | (den == 0) | num.isNull()
    return F.when(empty, F.lit(None).cast(f"decimal(38,{scale})")).otherwise(value)


def exact_mean(total: Column, count: Column, scale: int) -> Column:
    """Mean from a sum and a count, rounded half away from zero (decimal(38, scale))."""
    return rounded_ratio(total, count, scale)
