"""Roster inputs: availability on the planning horizon, hour floors, dated demand, legal shifts.

A schedule is a long DataFrame ``(staff_id, date, slot_pos)``, one row per worked
half hour. Internally a person's day is a 30-bit mask, bit p set when slot
position p is worked or free, which turns the per-day labour rules into one join
with a fixed table of legal shift patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.config import STAFFING, StaffingConfig
from tillwise.functions.calendar import explode_horizon
from tillwise.functions.timeofday import (
    format_hms, on_grid, parse_time, slot_pos, slot_start_seconds,
)
from tillwise.operators.demand import min_staff
from tillwise.sources.schemas import MONEY


def horizon_dates(df: DataFrame, config: StaffingConfig = STAFFING) -> DataFrame:
    return explode_horizon(df, config.horizon_start, config.horizon_days)


def horizon_end(config: StaffingConfig = STAFFING) -> Column:
    return F.date_add(F.lit(config.horizon_start), config.horizon_days - 1)


def weekly_availability(availability: DataFrame, staff: DataFrame,
                        config: StaffingConfig = STAFFING) -> DataFrame:
    """(site_id, staff_id, day_of_week, slot_pos): on-grid available slots of known staff, once each."""
    secs = parse_time("slot_start")
    valid = (
        availability.where((F.col("available") == 1) & F.coalesce(on_grid(secs, config.slots_per_day), F.lit(False)))
        .select("staff_id", "day_of_week", slot_pos(secs).alias("slot_pos"))
        .distinct()
    )
    return valid.join(staff.select("staff_id", "site_id"), "staff_id")


def leave_days(leave: DataFrame, staff: DataFrame) -> DataFrame:
    """(site_id, staff_id, leave_date) of known staff, once each."""
    return (leave.select("staff_id", "leave_date").distinct()
            .join(staff.select("staff_id", "site_id"), "staff_id"))


def workable_slots(availability: DataFrame, staff: DataFrame, leave: DataFrame,
                   config: StaffingConfig = STAFFING) -> DataFrame:
    """Every horizon date and slot each person may work: weekly availability minus leave days."""
    weekly = weekly_availability(availability, staff, config)
    days = horizon_dates(staff.select("staff_id", "site_id"), config)
    off = leave.select("staff_id", F.col("leave_date").alias("date")).distinct()
    return (
        days.join(weekly, ["site_id", "staff_id", "day_of_week"])
        .join(off, ["staff_id", "date"], "left_anti")
        .select("site_id", "staff_id", "date", "day_of_week", "slot_pos",
                format_hms(slot_start_seconds(F.col("slot_pos"))).alias("slot_start"))
    )


def effective_guarantee(staff: DataFrame, availability: DataFrame, leave: DataFrame,
                        config: StaffingConfig = STAFFING) -> DataFrame:
    """Leave-adjusted hour floor and unadjusted cap per person over the horizon.

    normal days have some availability on their weekday; lost days are normal days
    on leave. floor = bround(guarantee * (normal - lost) / normal, 1), 0 without normal days.
    """
    weekdays = weekly_availability(availability, staff, config).select("staff_id", "day_of_week").distinct()
    days = horizon_dates(staff.select("staff_id"), config).join(weekdays, ["staff_id", "day_of_week"])
    off = leave.select("staff_id", F.col("leave_date").alias("date")).distinct().withColumn("on_leave", F.lit(True))
    counted = (
        days.join(off, ["staff_id", "date"], "left")
        .groupBy("staff_id")
        .agg(F.count(F.lit(1)).alias("normal_days"),
             F.count_if(F.col("on_leave").isNotNull()).alias("lost_days"))
    )
    g = F.col("guaranteed_hours_per_fortnight")
    normal, lost = F.coalesce("normal_days", F.lit(0)), F.coalesce("lost_days", F.lit(0))
    return staff.join(counted, "staff_id", "left").select(
        "site_id", "staff_id", g.alias("guaranteed_hours"),
        normal.cast("int").alias("normal_days"), lost.cast("int").alias("lost_days"),
        F.when(normal > 0, F.bround(g * (normal - lost) / normal, 1)).otherwise(F.lit(0.0)).alias("floor_hours"),
        (g + F.lit(config.overtime_margin)).alias("cap_hours"),
    )


def dated_demand(slot_demand: DataFrame, staff: DataFrame,
                 config: StaffingConfig = STAFFING) -> DataFrame:
    """Required people for every site with staff, horizon date and slot position (0 if unobserved)."""
    sites = staff.select("site_id").distinct()
    spine = horizon_dates(sites, config).withColumn(
        "slot_pos", F.explode(F.sequence(F.lit(0), F.lit(config.slots_per_day - 1))))
    spine = spine.withColumn("slot_start", format_hms(slot_start_seconds(F.col("slot_pos"))))
    need = slot_demand.select("site_id", "day_of_week", "slot_start", "min_staff")
    return spine.join(need, ["site_id", "day_of_week", "slot_start"], "left").select(
        "site_id", "date", "day_of_week", "slot_pos", "slot_start",
        F.coalesce("min_staff", F.lit(0)).cast("int").alias("required"))


def availability_gaps(workable: DataFrame, demand: DataFrame) -> DataFrame:
    """Slots where fewer people are free than required, with the gap."""
    free = workable.groupBy("site_id", "date", "slot_pos").agg(
        F.count_distinct("staff_id").alias("available"))
    return (
        demand.join(free, ["site_id", "date", "slot_pos"], "left")
        .withColumn("available", F.coalesce("available", F.lit(0)).cast("int"))
        .where(F.col("available") < F.col("required"))
        .select("site_id", "date", "slot_pos", "slot_start", "required", "available",
                (F.col("required") - F.col("available")).alias("gap"))
    )


# ------------------------------------------------------------------ shift patterns

def bit(pos: Column) -> Column:
    """A long with only bit ``pos`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), pos)


def shift_patterns(spark, config: StaffingConfig = STAFFING) -> DataFrame:
    """Every legal one-day shift shape as (first_slot, last_slot, break_slot, worked_slots, mask).

    One shift a day from first to last worked slot, at most one unworked slot
    strictly inside, a span of at most ``max_span``, at least ``min_worked`` worked
    slots and no run longer than ``max_run``. Built from these rules with Spark;
    1,832 shapes for the default grid.
    """
    last_pos = config.slots_per_day - 1
    firsts = spark.range(config.slots_per_day).select(F.col("id").cast("int").alias("first_slot"))
    spans = firsts.withColumn("last_slot", F.explode(F.sequence(
        F.col("first_slot"), F.least(F.lit(last_pos), F.col("first_slot") + config.max_span - 1))))
    inner = F.when(F.col("last_slot") - F.col("first_slot") >= 2,
                   F.sequence(F.col("first_slot") + 1, F.col("last_slot") - 1)).otherwise(F.array())
    shapes = spans.withColumn(
        "break_slot", F.explode(F.concat(F.array(F.lit(None).cast("int")), inner.cast("array<int>"))))
    span = F.col("last_slot") - F.col("first_slot") + 1
    worked = (span - F.when(F.col("break_slot").isNotNull(), 1).otherwise(0)).cast("int")
    longest = F.when(F.col("break_slot").isNull(), span).otherwise(
        F.greatest(F.col("break_slot") - F.col("first_slot"), F.col("last_slot") - F.col("break_slot")))
    full = bit(F.col("last_slot") + 1) - bit(F.col("first_slot"))
    mask = full - F.when(F.col("break_slot").isNotNull(), bit(F.col("break_slot"))).otherwise(0)
    return (
        shapes.withColumn("worked_slots", worked)
        .where((F.col("worked_slots") >= config.min_worked) & (longest <= config.max_run))
        .withColumn("mask", mask)
    )


def free_masks(workable: DataFrame) -> DataFrame:
    """(site_id, staff_id, date, free): bit p set when the person may work position p."""
    return workable.groupBy("site_id", "staff_id", "date").agg(
        F.bit_or(bit(F.col("slot_pos"))).alias("free"))


def shift_candidates(workable: DataFrame, staff: DataFrame, patterns: DataFrame,
                     config: StaffingConfig = STAFFING) -> DataFrame:
    """Every legal shift per person and horizon date using only free slots, with its wage cost.

    Shapes are matched against the distinct free masks only (availability repeats
    week to week and across people), then joined back on the mask by equality, so
    the containment test runs once per distinct mask, not once per person-day.
    """
    masks = free_masks(workable)
    distinct = masks.select("free").distinct()
    fits = distinct.join(F.broadcast(patterns), (F.col("mask").bitwiseAND(F.col("free")) == F.col("mask")))
    rate = staff.select("staff_id", "hourly_rate")
    return (
        masks.join(fits, "free").join(rate, "staff_id", "left")
        .select("site_id", "staff_id", "date", "first_slot", "last_slot", "break_slot",
                "worked_slots",
                (F.lit(config.slot_hours) * F.col("hourly_rate") * F.col("worked_slots")).alias("cost"),
                "mask")
    )


def staffing_sensitivity(slot_demand: DataFrame, staff: DataFrame, rates: tuple[int, ...],
                         config: StaffingConfig = STAFFING) -> DataFrame:
    """Staff hours per week, and the share of staff capacity they take, for each assumed service rate.

    A rate is the number of bills one person serves in a slot. Slots that rosters don't staff are
    left out. Above 100 percent no roster can cover the demand; the share is NULL without capacity.
    """
    people = min_staff(F.col("p75_bills"), F.col("service_rate"))
    hours = staff.groupBy("site_id").agg(F.sum(
        (F.col("guaranteed_hours_per_fortnight") + config.overtime_margin).cast(MONEY)).cast("double").alias("capacity"))
    return (
        slot_demand.where(on_grid(parse_time("slot_start"), config.slots_per_day))
        .withColumn("service_rate", F.explode(F.array(*[F.lit(r) for r in rates])))
        .groupBy("site_id", "service_rate")
        .agg((F.sum(people) * config.slot_hours).alias("weekly_hours"), F.max(people).alias("peak_people"))
        .join(hours, "site_id", "left")
        .select("site_id", "service_rate", "weekly_hours", "peak_people",
                F.try_divide(200 * F.col("weekly_hours"), F.col("capacity")).alias("capacity_pct"))
    )
