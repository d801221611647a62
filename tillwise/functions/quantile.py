"""Exact linear-interpolation quantiles in decimal arithmetic.

A group here is one weekday-slot or one ingredient: its values are one per
observed date or week, so the sorted array is bounded by the history length,
not by data volume. Interpolating in decimals keeps ``x.x5`` results exact before
rounding half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DEC = T.DecimalType(38, 10)


def sorted_values(col: Column | str) -> Column:
    """Aggregate: the group's non-NULL values as a sorted array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_sort(F.collect_list(c.cast(_DEC)))


def interpolated_quantile(values: Column, q: float) -> Column:
    """Quantile with linear interpolation (like ``percentile_cont``) of a sorted array."""
    n = F.size(values)
    pos = (n - 1).cast(_DEC) * F.lit(q).cast(_DEC)
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    frac = pos - lo.cast(_DEC)
    x_lo = F.element_at(values, lo + 1)
    x_hi = F.element_at(values, hi + 1)
    return F.when(n > 0, x_lo + (x_hi - x_lo) * frac)
