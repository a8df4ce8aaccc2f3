"""Half-up rounding that agrees across engines and partitionings.

Ratios of integers (rates, means of whole seconds, means of already rounded rates) are
rounded exactly with integer arithmetic, so the result does not depend on floating-point
summation order. Doubles of arbitrary precision go through ``round_to``, which first fixes
six decimals so that last-bit noise from distributed summation cannot move the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to(x: Column, digits: int) -> Column:
    """Round a double half up to ``digits`` decimals via DECIMAL(18,6); NaN or overflow -> NULL."""
    return F.round(x.try_cast("decimal(18,6)"), digits).cast("double")


def ratio_half_up(num: Column, den: Column, digits: int, scale: int = 1, wide: bool = True) -> Column:
    """``scale * num / den`` rounded half up (away from zero) to ``digits`` decimals, exactly.

    ``num`` and ``den`` must hold whole numbers. With ``wide=False`` both are 32-bit ints and
    the arithmetic stays in 64-bit longs (per-row rates: small, fast generated code); the
    default works in DECIMAL(38,0) and takes sums of any size. NULL when ``den`` is 0 or
    either side is NULL.
    """
    kind = "decimal(38,0)" if wide else "long"
    n = num.cast(kind)
    d = den.cast(kind)
    unit = 10**digits
    twice = F.lit(2 * scale * unit).cast(kind)
    # round(|n| * scale * unit / |d|) half up == floor((2 * |n| * scale * unit + |d|) / (2 * |d|))
    q = F.call_function("div", F.abs(n) * twice + F.abs(d), F.abs(d) * F.lit(2).cast(kind))
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, sign * q.cast("double") / F.lit(float(unit)))


def mean_half_up(total: Column, count: Column, digits: int, cents: bool = False) -> Column:
    """Mean ``total / count`` rounded half up to ``digits`` decimals, exactly.

    ``total`` is a sum of whole numbers, or with ``cents=True`` a sum of values with two
    decimals (such as already rounded percentages). NULL when ``count`` is 0.
    """
    if cents:
        return ratio_half_up((total * 100).cast("decimal(38,0)"), count * 100, digits)
    return ratio_half_up(total, count, digits)
