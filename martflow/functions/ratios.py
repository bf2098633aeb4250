"""Exact decimal ratios with half-up rounding, done in integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def floor_divide(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative integral decimals; null when b is 0.

    (a - a mod b) is a multiple of b, so the decimal division below is exact and cannot
    be pushed across an integer by the division's own rounding.
    """
    a, b = a.cast(WIDE), b.cast(WIDE)
    return F.when(b != 0, ((a - F.pmod(a, b)) / b).cast(WIDE))


def round_half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, for non-negative integers.

    floor((2 * num * 10^places + den) / (2 * den)) / 10^places; null when ``den`` is 0.
    """
    scale = 10**places
    n, d = num.cast(WIDE), den.cast(WIDE)
    units = floor_divide(n * F.lit(2 * scale).cast(WIDE) + d, d * F.lit(2).cast(WIDE))
    return (units / F.lit(scale).cast(WIDE)).cast(f"decimal(38,{places})")
