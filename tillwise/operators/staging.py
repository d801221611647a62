"""Raw sales lines to typed, cleaned staging rows, and the quarantine of unusable lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import clean_text
from tillwise.functions.timeofday import format_hms, parse_time, time_failed
from tillwise.sources.schemas import MONEY

MONEY_COLUMNS = ("rate", "tax", "discount", "total")
TEXT_COLUMNS = ("bill_number", "item_desc", "category")


def normalise_text(raw: DataFrame) -> DataFrame:
    """Clean bill number, item and category: trim Unicode white space, upper-case."""
    return raw.withColumns({c: clean_text(c) for c in TEXT_COLUMNS})


def money_to_decimal(df: DataFrame) -> DataFrame:
    """Money as DECIMAL(18,4), so sums are exact and independent of partition order."""
    return df.withColumns({c: F.col(c).cast(MONEY) for c in MONEY_COLUMNS})


def staged_lines(raw: DataFrame) -> DataFrame:
    """Cleaned lines with ``time_s`` (seconds since midnight) and ``time_parse_failed``.

    Keeps every input column, so reports can use whichever they need; Catalyst
    prunes the rest from the scan.
    """
    secs = parse_time("transaction_time")
    return (
        normalise_text(raw)
        .withColumn("time_s", secs)
        .withColumn("time_parse_failed", time_failed("transaction_time", F.col("time_s")))
    )


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Typed staging: cleaned text, parsed ``HH:MM:SS`` time, failure flag, decimal money."""
    s = money_to_decimal(staged_lines(raw).withColumn("date", F.col("date").cast("date")))
    return s.select(
        "site_id", "bill_number", "date",
        format_hms(F.col("time_s")).alias("transaction_time"),
        "time_parse_failed", "item_desc", "category", "quantity",
        *MONEY_COLUMNS,
    )


def quarantine_reason(raw: DataFrame) -> DataFrame:
    """Add ``reason``: 'failed time', else 'missing total', else 'blank item', else NULL."""
    secs = parse_time("transaction_time")
    item = F.coalesce(clean_text("item_desc"), F.lit(""))
    reason = (
        F.when(time_failed("transaction_time", secs), "failed time")
        .when(F.col("total").isNull(), "missing total")
        .when(item == "", "blank item")
    )
    return raw.withColumn("reason", reason)


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with their reason, clean rows unchanged); together they are the input."""
    flagged = quarantine_reason(raw)
    bad = flagged.where(F.col("reason").isNotNull())
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    return bad, good
