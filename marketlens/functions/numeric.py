"""Exact rounding of ratios.

Means, shares and indices in reports are rounded half away from zero on their exact value.
``F.round`` on a double rounds the double's shortest decimal text, and a double quotient is
already inexact, so ``201 / 200`` can land on either side of a tie. These helpers keep the
numerator and denominator exact (integers or decimals with at most four places) and round
with integer division, which is exact for any magnitude below about 1e33.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,4)"


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` places, as double.

    Rounding uses ``sign(n) * ((2 |n| 10^p + d) div 2d) / 10^p``. The denominator must be
    positive; zero or NULL gives NULL, and a NULL numerator gives NULL.
    """
    n = numerator.cast(_EXACT)
    d = denominator.cast(_EXACT)
    scale = 10 ** places
    twice_scaled = F.abs(n) * F.lit(2 * scale).cast(f"decimal({len(str(2 * scale))},0)") + d
    q = F.call_function("div", twice_scaled, d * F.lit(2).cast("decimal(1,0)"))
    return F.when(d > 0, F.signum(n) * q / F.lit(float(scale)))


def exact_mean(total: Column, count: Column) -> Column:
    """Unrounded mean as double: ``total / count``, NULL when ``count`` is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def round_double(value: Column, places: int) -> Column:
    """Round a double half away from zero (on its decimal text, as Spark's ``round`` does)."""
    return F.round(value, places)
