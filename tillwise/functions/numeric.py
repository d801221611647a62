"""Rounding and ratios that do not depend on binary floating point or partition order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_half_up(col: Column, scale: int) -> Column:
    """Round half up on the decimal value, returned as double.

    Doubles go through a wide decimal first, so 0.25 steps round exactly.
    """
    return F.round(col.cast(T.DecimalType(38, 10)), scale).cast("double")


def exact_mean(col: Column | str) -> Column:
    """Mean of an integer column as an exact decimal (sum / count), NULLs ignored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(T.DecimalType(38, 0)) / F.count(c).cast(T.DecimalType(38, 0))


def safe_ratio(num: Column, den: Column, default: Column | float | None = None) -> Column:
    """num / den, or ``default`` when den is 0 or NULL (ANSI-safe)."""
    r = F.try_divide(num, den)
    return r if default is None else F.coalesce(r, F.lit(default) if not isinstance(default, Column) else default)
