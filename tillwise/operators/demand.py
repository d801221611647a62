"""Demand estimation: staff needed per weekday slot, ingredient use per week.

Means and quantiles cover only dated slots or weeks that had sales; no zeros are
filled in. Distinct-bill counts are taken per (site, date, slot) from a
(site, date, slot, bill) pre-aggregation, so a hot site spreads over many keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.config import DEMAND, DemandConfig
from tillwise.functions.numeric import exact_mean, round_half_up
from tillwise.functions.quantile import interpolated_quantile, sorted_values
from tillwise.functions.timeofday import (
    day_of_week, format_hms, in_operating_hours, operating_slot,
)


def lines_in_operating_hours(staged: DataFrame) -> DataFrame:
    """Lines with a parsed time inside the operating window (missing and failed times drop)."""
    return staged.where(F.col("time_s").isNotNull() & in_operating_hours(F.col("time_s")))


def bills_per_slot(staged: DataFrame) -> DataFrame:
    """(site_id, date, slot_s, bills): distinct bills per dated half-hour slot.

    Lines without a slot (missing, failed or out-of-hours times) fall into one
    NULL-slot group per site and date that counts no bills and is dropped after
    the aggregate. Filtering on the slot before it would be pushed below the
    projection and parse every clock time twice.
    """
    slotted = staged.select("site_id", "date", operating_slot(F.col("time_s")).alias("slot_s"),
                            "bill_number")
    return (
        slotted.groupBy("site_id", "date", "slot_s")
        .agg(F.count_distinct(F.when(F.col("slot_s").isNotNull(), F.col("bill_number"))).alias("bills"))
        .where(F.col("bills") > 0)
    )


def min_staff(p75: F.Column, service_rate: int | F.Column) -> F.Column:
    return F.greatest(F.lit(1), F.ceil(p75 / service_rate).cast("int"))


def demand_by_slot(staged: DataFrame, config: DemandConfig = DEMAND) -> DataFrame:
    """Per site, weekday and slot: mean and interpolated p75 of bills, and staff needed."""
    return demand_of_slots(bills_per_slot(staged), config)


def demand_of_slots(per_slot: DataFrame, config: DemandConfig = DEMAND) -> DataFrame:
    """As :func:`demand_by_slot`, from the result of :func:`bills_per_slot`."""
    agg = per_slot.withColumn("day_of_week", day_of_week("date")).groupBy("site_id", "day_of_week", "slot_s").agg(
        exact_mean("bills").alias("mean"), sorted_values("bills").alias("vals"),
    )
    p75 = round_half_up(interpolated_quantile(F.col("vals"), config.quantile), 1)
    return agg.select(
        "site_id", "day_of_week", format_hms(F.col("slot_s")).alias("slot_start"),
        round_half_up(F.col("mean"), 1).alias("avg_bills"),
        p75.alias("p75_bills"),
        min_staff(p75, config.service_rate).alias("min_staff"),
    )


def approx_demand_by_slot(staged: DataFrame, config: DemandConfig = DEMAND,
                          accuracy: int = 10000) -> DataFrame:
    """As :func:`demand_by_slot` but p75 from ``percentile_approx`` (bounded memory per group)."""
    per_slot = bills_per_slot(staged).withColumn("day_of_week", day_of_week("date"))
    agg = per_slot.groupBy("site_id", "day_of_week", "slot_s").agg(
        F.avg("bills").alias("avg_bills"),
        F.percentile_approx("bills", config.quantile, accuracy).cast("double").alias("p75_bills"),
    )
    return agg.select(
        "site_id", "day_of_week", format_hms(F.col("slot_s")).alias("slot_start"),
        "avg_bills", "p75_bills",
        min_staff(F.col("p75_bills"), config.service_rate).alias("min_staff"),
    )


def demand_backtest(planned: DataFrame, later: DataFrame, config: DemandConfig = DEMAND) -> DataFrame:
    """Per site: how often ``planned`` staffing misses what the ``later`` lines needed.

    ``planned`` comes from :func:`demand_by_slot` over earlier lines; a slot it does not
    know has nobody planned. Only dated slots with a bill are tested.
    """
    tested = bills_per_slot(later).select(
        "site_id", day_of_week("date").alias("day_of_week"), format_hms(F.col("slot_s")).alias("slot_start"),
        F.ceil(F.col("bills") / F.lit(config.service_rate)).alias("needed"))
    miss = F.col("needed") - F.coalesce("min_staff", F.lit(0))
    return (
        tested.join(planned.select("site_id", "day_of_week", "slot_start", "min_staff"),
                    ["site_id", "day_of_week", "slot_start"], "left")
        .select("site_id", miss.alias("miss"))
        .groupBy("site_id").agg(
            F.count(F.lit(1)).alias("tested_slots"), F.count_if(F.col("miss") > 0).alias("short_slots"),
            F.count_if(F.col("miss") < 0).alias("spare_slots"),
            F.sum(F.greatest("miss", F.lit(0))).cast("long").alias("people_short"))
        .withColumn("short_pct", F.col("short_slots") * 100 / F.col("tested_slots"))
    )


_USAGE = T.DecimalType(38, 6)


def weekly_item_sales(staged: DataFrame) -> DataFrame:
    """Units sold per site, item name, calendar year and ISO week; failed times dropped.

    Summing before the recipe fan-out keeps the join input at one row per item-week.
    """
    return (
        staged.where(~F.col("time_parse_failed"))
        .select("site_id", F.col("item_desc").alias("item_name"),
                F.year("date").alias("year"), F.weekofyear("date").alias("week"), "quantity")
        .groupBy("site_id", "item_name", "year", "week")
        .agg(F.sum("quantity").alias("units"))
    )


def daily_item_sales(staged: DataFrame) -> DataFrame:
    """Units sold per site, item and date, in columns that :func:`weekly_item_sales` takes in place of the lines."""
    return staged.groupBy("site_id", "item_desc", "date", "time_parse_failed").agg(F.sum("quantity").alias("quantity"))


def daily_counts(staged: DataFrame) -> DataFrame:
    """The rows of :func:`bills_per_slot` and of :func:`daily_item_sales` from one pass over the lines.

    ``bills`` is NULL in the rows of items and filled in those of slots.
    """
    slots, sales = ["site_id", "date", "slot_s", "bill_number"], ["site_id", "date", "item_desc", "time_parse_failed"]
    columns = [*slots, *sales[2:]]
    lines = staged.withColumn("slot_s", operating_slot(F.col("time_s"))).select(*columns, "quantity")
    grouped = lines.groupingSets([slots, sales], *columns).agg(F.grouping("item_desc").alias("of_slot"), F.sum("quantity").alias("quantity"))
    counted = grouped.groupBy("of_slot", "site_id", "date", "slot_s", "item_desc", "time_parse_failed").agg(
        F.count("bill_number").alias("bills"), F.sum("quantity").alias("quantity"))
    of_slot = F.col("of_slot") == 1
    return counted.where(~of_slot | F.col("slot_s").isNotNull() & (F.col("bills") > 0)).select(
        "site_id", "date", "slot_s", F.when(of_slot, F.col("bills")).alias("bills"),
        "item_desc", "time_parse_failed", F.when(~of_slot, F.col("quantity")).alias("quantity"))


def weekly_usage(weekly_items: DataFrame, items: DataFrame, recipes: DataFrame) -> DataFrame:
    """Ingredient units per site, ingredient and year-week through recipes.

    units x quantity_per_item x COALESCE(stock_multiplier, 1), summed exactly in decimals;
    a repeated recipe row counts twice and refunds subtract.
    """
    lookup = items.select("item_name", "item_id", "stock_multiplier")
    bom = recipes.select("item_id", "ingredient_id", "quantity_per_item")
    use = (
        F.col("units").cast(_USAGE) * F.col("quantity_per_item").cast(_USAGE)
        * F.coalesce(F.col("stock_multiplier"), F.lit(1.0)).cast(_USAGE)
    ).cast(_USAGE)
    return (
        weekly_items.join(lookup, "item_name")
        .join(bom, "item_id")
        .groupBy("site_id", "ingredient_id", "year", "week")
        .agg(F.sum(use).alias("weekly_units"))
    )


def ingredient_demand_weekly(usage: DataFrame, ingredients: DataFrame,
                             config: DemandConfig = DEMAND) -> DataFrame:
    """Per site and known ingredient: mean and interpolated p75 of weekly use, weeks observed."""
    stats = usage.groupBy("site_id", "ingredient_id").agg(
        (F.sum("weekly_units") / F.count("weekly_units")).alias("mean"),
        sorted_values("weekly_units").alias("vals"),
        F.count(F.lit(1)).alias("weeks_observed"),
    )
    return (
        stats.join(ingredients, "ingredient_id")
        .select(
            "site_id", "ingredient_id", "ingredient_name", "unit", "shelf_life_days",
            "purchase_unit_name", "purchase_unit_size", "purchase_unit_cost", "supplier_id",
            round_half_up(F.col("mean"), 1).alias("avg_weekly_units"),
            round_half_up(interpolated_quantile(F.col("vals"), config.quantile), 1)
            .alias("p75_weekly_units"),
            F.col("weeks_observed").cast("long"),
        )
    )
