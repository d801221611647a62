"""Streaming ingest and live per-slot and per-day figures.

**Ingest** uses the file sink: with a checkpoint, every micro-batch is committed
exactly once, so stopping and restarting anywhere gives each input row once.

**Live figures** are computed again for whatever sites and dates a micro-batch
touches. Its rows are first added to a row store partitioned by date and batch; then
the figures of the touched sites and dates are taken from all their stored rows, so a
row counts however late it comes, and a mistyped future date disturbs no other. They go
to an upsert log partitioned by batch id. Replaying a batch after a restart overwrites its
own partitions in both, and readers take the newest row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.config import STAFFING
from tillwise.functions.text import clean_text
from tillwise.functions.timeofday import (
    format_hm, format_hms, in_operating_hours, parse_time, slot_end_hm, slot_floor, slot_pos, slot_start_seconds,
)
from tillwise.operators.staffing import bit
from tillwise.sources.schemas import MONEY

BATCH = "batch_id"
RAW_STREAM_COLUMNS = ("site_id", "date", "bill_number", "item_desc", "transaction_time", "quantity",
                      "rate", "tax", "discount", "total", "category", "exported_at")
LIVE_COLUMNS = ("site_id", "date", "bill_number", "transaction_time", "total")


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_raw_ingest(stream: DataFrame, table_path: str, checkpoint: str,
                     available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append cleaned export rows to the raw table (partitioned by date), exactly once."""
    cleaned = stream.withColumns({c: clean_text(c) for c in ("bill_number", "item_desc", "category")})
    # Rows are gathered by date first: otherwise every task would write a file for every date.
    writer = (cleaned.select(*RAW_STREAM_COLUMNS).hint("rebalance", "date").writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", table_path)
              .partitionBy("date").outputMode("append"))
    return _trigger(writer, available_now, interval).start()


def slot_bill_counts(lines: DataFrame) -> DataFrame:
    """Distinct bills per site, date and half-hour slot inside opening hours."""
    lines = (lines.withColumn("time_s", parse_time("transaction_time"))
             .where(F.col("time_s").isNotNull() & in_operating_hours(F.col("time_s")))
             .withColumn("slot_start", format_hms(slot_floor(F.col("time_s"))))
             .withColumn("bill", clean_text("bill_number")))
    return lines.groupBy("site_id", "date", "slot_start").agg(F.count_distinct("bill").alias("bills"))


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Revenue, distinct bills and lines per site and business date."""
    return (lines.withColumn("bill", clean_text("bill_number")).groupBy("site_id", "date")
            .agg(F.sum(F.col("total").cast(MONEY)).alias("revenue"),
                 F.count_distinct("bill").alias("bills"), F.count(F.lit(1)).alias("lines")))


def busy_slots(lines: DataFrame) -> DataFrame:
    """Per site and date, ``busy``: bit p is set when a line falls in opening slot p."""
    pos = slot_pos(parse_time("transaction_time"))
    slots = F.bit_or(F.when(pos < STAFFING.slots_per_day, bit(pos)))
    return lines.groupBy("site_id", "date").agg(F.coalesce(slots, F.lit(0)).cast("long").alias("busy"))


def silent_tills(busy: DataFrame, least: int = 2) -> DataFrame:
    """Runs of at least ``least`` opening slots without a line, from the result of :func:`busy_slots`.

    Every date from a site's first to its last counts; one without lines is silent all day.
    """
    dates = busy.groupBy("site_id").agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    days = dates.join(busy, ["site_id", "date"], "left").withColumn("busy", F.coalesce("busy", F.lit(0)).cast("long"))
    shift = lambda mask, by: F.call_function("shiftright", mask, by)
    slots = F.sequence(F.lit(0), F.lit(STAFFING.slots_per_day - 1))
    # A run starts at a free slot behind a busy one, or behind opening.
    starts = F.filter(slots, lambda p: shift(F.col("busy") * 2 + 1, p).bitwiseAND(3) == 1)
    runs = days.withColumn("first", F.explode(starts))
    rest = shift(F.col("busy").bitwiseOR(1 << STAFFING.slots_per_day), F.col("first"))
    return (runs.withColumn("silent_slots", F.bit_count(rest.bitwiseAND(-rest) - 1).cast("int"))
            .where(F.col("silent_slots") >= least)
            .select("site_id", "date", format_hm(slot_start_seconds(F.col("first"))).alias("silent_from"),
                    slot_end_hm(F.col("first") + F.col("silent_slots") - 1).alias("silent_to"), "silent_slots"))


def start_live_figures(stream: DataFrame, figures: Callable[[DataFrame], DataFrame], log_path: str, checkpoint: str,
                       available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep ``figures`` per site and date up to date in ``log_path/batch_id=<n>`` (replay-safe).

    The rows seen so far are kept in ``<log_path>_rows``.
    """
    rows_path = log_path.rstrip("/") + "_rows"

    def write(df: DataFrame, path: str, *partitions: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(path))

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*LIVE_COLUMNS).withColumn(BATCH, F.lit(batch_id))
        write(rows.hint("rebalance", "date"), rows_path, "date", BATCH)
        stored = batch.sparkSession.read.schema(rows.schema).parquet(rows_path)
        touched = stored.where(F.col(BATCH) == batch_id).select("site_id", "date").distinct()
        current = stored.where(F.col(BATCH) <= batch_id).drop(BATCH).join(touched, ["site_id", "date"], "left_semi")
        write(figures(current).withColumn(BATCH, F.lit(batch_id)), log_path, BATCH)

    return _trigger(stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint),
                    available_now, interval).start()


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Current value of every key: its row from the newest batch."""
    values = [c for c in log.columns if c not in keys and c != BATCH]
    newest = F.max_by(F.struct(*values), F.col(BATCH)).alias("__v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])
