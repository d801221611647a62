"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(prefix: str, width: int, n: Column) -> Column:
    """``prefix`` plus n zero-padded to ``width`` digits, widening past it (ITM999, ITM1000)."""
    digits = n.cast("string")
    return F.concat(F.lit(prefix), F.when(n < 10**width, F.lpad(digits, width, "0")).otherwise(digits))
