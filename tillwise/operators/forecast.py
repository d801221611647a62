"""Daily bills of the coming fortnights: weekday pattern and growth of recent weeks, carried forward."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import explode_horizon

HISTORY_WEEKS = 12


def daily_bills(staged: DataFrame) -> DataFrame:
    """(site_id, date, bills): distinct bills of every date with a line, whatever their time."""
    return staged.groupBy("site_id", "date").agg(F.count_distinct("bill_number").alias("bills"))


def forecast_daily_bills(daily: DataFrame, first: dt.date, fortnights: int = 1,
                         weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Forecast of every date in ``fortnights`` consecutive fortnights from ``first``, beside the bills it had.

    ``daily`` comes from :func:`daily_bills`; a date without a row had no bill. A fortnight is
    forecast from the ``weeks`` weeks before it and from nothing later: the site's mean for the
    weekday, raised or lowered along the straight line through its weeks. A site takes part
    once it has sold something before ``first``, its days before that do not count as history,
    and growth is left out until the site has the full history.
    """
    history = 7 * weeks
    opened = daily.where(F.col("date") < F.lit(first)).groupBy("site_id").agg(F.min("date").alias("opened"))
    days = explode_horizon(opened, first - dt.timedelta(days=history), history + 14 * fortnights)
    days = days.where(F.col("date") >= F.col("opened")).join(daily, ["site_id", "date"], "left").select(
        "site_id", "date", "day_of_week", F.coalesce("bills", F.lit(0)).cast("long").alias("bills"),
        (F.col("day_index") - history).alias("day"))

    # A day serves each fortnight that starts after it and within the length of the history.
    served = F.filter(F.sequence(F.lit(0), F.lit(fortnights - 1)),
                      lambda n: (14 * n > F.col("day")) & (14 * n - history <= F.col("day")))
    past = days.withColumn("fortnight", F.explode(served)).withColumn(
        "week", F.floor((F.col("day") - 14 * F.col("fortnight")) / 7))
    weekday = past.groupBy("site_id", "fortnight", "day_of_week").agg(F.avg("bills").alias("usual"))
    trend = past.groupBy("site_id", "fortnight").agg(
        F.avg("bills").alias("level"), F.avg("week").alias("middle"),
        F.when(F.count(F.lit(1)) == history, F.regr_slope("bills", "week")).alias("slope"))

    ahead = days.where("day >= 0").withColumn("fortnight", F.floor(F.col("day") / 14).cast("int"))
    week = F.floor((F.col("day") - 14 * F.col("fortnight")) / 7)
    growth = F.coalesce(F.try_divide(F.col("slope") * (week - F.col("middle")), F.col("level")), F.lit(0.0))
    return (
        ahead.join(trend, ["site_id", "fortnight"]).join(weekday, ["site_id", "fortnight", "day_of_week"], "left")
        .select("site_id", "date", "bills",
                (F.coalesce("usual", "level") * F.greatest(1 + growth, F.lit(0.0))).alias("forecast"))
    )
