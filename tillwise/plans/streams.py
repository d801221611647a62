"""Streaming jobs run to completion over the export files in a folder.

Each runs with ``availableNow``: it processes everything present and stops,
keeping its checkpoint, so the next run resumes after the last committed batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.storage import source_scoped_location
from tillwise.streaming import jobs
from tillwise.streaming.sources import pos_table_stream


def streaming_pos_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    root = source_scoped_location(spark, "stream_raw", base_dir)
    table, checkpoint = posixpath.join(root, "table"), posixpath.join(root, "_checkpoint")
    jobs.start_raw_ingest(pos_table_stream(spark, base_dir), table, checkpoint).awaitTermination()
    return spark.read.parquet(table).select(*jobs.RAW_STREAM_COLUMNS)


def streaming_slot_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    root = source_scoped_location(spark, "stream_slot_bills", base_dir)
    log, checkpoint = posixpath.join(root, "log"), posixpath.join(root, "_checkpoint")
    jobs.start_live_figures(pos_table_stream(spark, base_dir), jobs.slot_bill_counts, log, checkpoint).awaitTermination()
    return jobs.latest_per_key(spark.read.parquet(log), ["site_id", "date", "slot_start"])


def streaming_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    root = source_scoped_location(spark, "stream_daily_revenue", base_dir)
    log, checkpoint = posixpath.join(root, "log"), posixpath.join(root, "_checkpoint")
    jobs.start_live_figures(pos_table_stream(spark, base_dir), jobs.daily_revenue, log, checkpoint).awaitTermination()
    current = jobs.latest_per_key(spark.read.parquet(log), ["site_id", "date"])
    return current.select("site_id", "date", F.col("revenue").cast("double"), "bills", "lines")


def silent_till_alerts(spark: SparkSession, base_dir: str, least: int = 2) -> DataFrame:
    """Stretches of at least ``least`` opening slots in which a site's tills recorded nothing.

    The stream keeps which slots were busy, so an alert goes away or shrinks when late lines fill
    its slots, and a restart neither loses nor repeats one.
    """
    root = source_scoped_location(spark, "stream_busy_slots", base_dir)
    log, checkpoint = posixpath.join(root, "log"), posixpath.join(root, "_checkpoint")
    jobs.start_live_figures(pos_table_stream(spark, base_dir), jobs.busy_slots, log, checkpoint).awaitTermination()
    return jobs.silent_tills(jobs.latest_per_key(spark.read.parquet(log), ["site_id", "date"]), least)
