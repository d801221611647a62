"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_BYTES = 64_000_000
COLUMN_BYTES = 16  # least room that a value takes in the broadcast table


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring the size of ``df``; otherwise leave the join to AQE.

    Meant for reference tables and materialised marts, which take a small job to measure.
    No more rows are measured than could fit.
    """
    row = COLUMN_BYTES * len(df.columns)
    rows = max_bytes // row
    text = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns), F.lit(row))
    found = df.limit(rows + 1).agg(F.coalesce(F.sum(text), F.lit(0)).alias("bytes")).first()["bytes"]
    return F.broadcast(df) if found <= max_bytes else df
