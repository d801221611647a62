"""Planning calendar: consecutive dates with their index and weekday, built by Spark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.timeofday import day_of_week


def horizon(spark: SparkSession, start: dt.date, days: int) -> DataFrame:
    """(date, day_index, day_of_week) for ``days`` consecutive dates from ``start``."""
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"),
        F.col("id").cast("int").alias("day_index"),
    ).withColumn("day_of_week", day_of_week("date"))


def explode_horizon(df: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Give every row of ``df`` one copy per horizon date (a bounded fan-out, not a join)."""
    return (
        df.withColumn("day_index", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("date", F.date_add(F.lit(start), F.col("day_index")))
        .withColumn("day_of_week", day_of_week("date"))
    )
