"""Reports and audits over any schedule ``(staff_id, date, slot_pos)``.

They work the same on a schedule chosen by :mod:`tillwise.operators.roster`, one
read back from a plan file, or one typed in by a manager.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.config import STAFFING, StaffingConfig
from tillwise.functions.calendar import explode_horizon
from tillwise.functions.timeofday import (
    format_hm, slot_end_hm, slot_start_seconds, slot_timestamp,
)
from tillwise.operators.staffing import bit


def with_site(schedule: DataFrame, staff: DataFrame) -> DataFrame:
    """Schedule rows of known staff, with their site."""
    return schedule.join(staff.select("staff_id", "site_id"), "staff_id")


def coverage_violations(schedule: DataFrame, demand: DataFrame, staff: DataFrame) -> DataFrame:
    """Slots where schedule rows are fewer than required people."""
    rows = with_site(schedule, staff).groupBy("site_id", "date", "slot_pos").agg(
        F.count(F.lit(1)).alias("scheduled"))
    return (
        demand.join(rows, ["site_id", "date", "slot_pos"], "left")
        .withColumn("scheduled", F.coalesce("scheduled", F.lit(0)).cast("int"))
        .where(F.col("scheduled") < F.col("required"))
        .select("site_id", "date", "slot_pos", "required", "scheduled",
                (F.col("required") - F.col("scheduled")).alias("shortfall"))
    )


def coverage_vs_demand(schedule: DataFrame, demand: DataFrame, staff: DataFrame,
                       day: dt.date) -> DataFrame:
    """Distinct people scheduled against people required for every slot of one date."""
    on_day = F.col("date") == F.lit(day)
    people = (with_site(schedule.where(on_day), staff)
              .groupBy("site_id", "slot_pos").agg(F.count_distinct("staff_id").alias("scheduled")))
    need = demand.where(on_day).select("site_id", "slot_pos", "required")
    return need.join(people, ["site_id", "slot_pos"], "left").select(
        "site_id", "slot_pos", format_hm(slot_start_seconds(F.col("slot_pos"))).alias("slot_start"),
        F.coalesce("scheduled", F.lit(0)).cast("int").alias("scheduled"),
        F.col("required").cast("int"),
    )


def leave_in_period(staff: DataFrame, leave: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct leave dates and lower-cased leave types per person within [first, last]."""
    inside = leave.where(F.col("leave_date").between(F.lit(first), F.lit(last)))
    per = inside.groupBy("staff_id").agg(
        F.count_distinct("leave_date").alias("leave_days"),
        F.array_join(F.array_sort(F.collect_set(F.lower("leave_type"))), ", ").alias("types"))
    return staff.select("site_id", "staff_id").join(per, "staff_id", "left").select(
        "site_id", "staff_id", F.coalesce("leave_days", F.lit(0)).cast("long").alias("leave_days"),
        F.coalesce("types", F.lit("")).alias("types"))


def staff_hours(schedule: DataFrame, staff: DataFrame, guarantees: DataFrame, leave: DataFrame,
                config: StaffingConfig = STAFFING) -> DataFrame:
    """Hours and cost against the floor and cap per person, flagged below floor or above cap."""
    worked = schedule.groupBy("staff_id").agg(F.count(F.lit(1)).alias("slots"))
    end = F.date_add(F.lit(config.horizon_start), config.horizon_days - 1)
    on_leave = (leave.where(F.col("leave_date").between(F.lit(config.horizon_start), end))
                .groupBy("staff_id").agg(F.count_distinct("leave_date").alias("leave_days")))
    hours = F.coalesce(F.col("slots"), F.lit(0)) * F.lit(config.slot_hours)
    out = (
        staff.select("site_id", "staff_id", "hourly_rate")
        .join(worked, "staff_id", "left")
        .join(guarantees.select("staff_id", "floor_hours", "cap_hours"), "staff_id", "left")
        .join(on_leave, "staff_id", "left")
        .withColumn("hours", hours.cast("double"))
    )
    status = (F.when(F.col("hours") < F.col("floor_hours") - config.tolerance, "below floor")
              .when(F.col("hours") > F.col("cap_hours") + config.tolerance, "above cap")
              .otherwise("ok"))
    return out.select(
        "site_id", "staff_id", "hours",
        F.coalesce(F.col("hours") * F.col("hourly_rate"), F.lit(0.0)).alias("cost"),
        "floor_hours", "cap_hours",
        F.coalesce("leave_days", F.lit(0)).cast("long").alias("leave_days"),
        status.alias("status"),
    )


def shift_blocks(schedule: DataFrame, staff: DataFrame) -> DataFrame:
    """Maximal runs of consecutive worked positions per person and date (gaps and islands).

    ``slot_pos - row_number()`` is constant along a run. The window holds one
    person's day (at most 30 rows), so it never concentrates data.
    """
    day = Window.partitionBy("staff_id", "date").orderBy("slot_pos")
    runs = (with_site(schedule.select("staff_id", "date", "slot_pos").distinct(), staff)
            .withColumn("run", F.col("slot_pos") - F.row_number().over(day)))
    return (
        runs.groupBy("site_id", "staff_id", "date", "run")
        .agg(F.min("slot_pos").alias("start_slot"), F.max("slot_pos").alias("end_slot"))
        .select("site_id", "staff_id", "date", "start_slot", "end_slot",
                format_hm(slot_start_seconds(F.col("start_slot"))).alias("block_start"),
                slot_end_hm(F.col("end_slot")).alias("block_end"))
    )


def shift_timeline(schedule: DataFrame, staff: DataFrame, leave: DataFrame) -> DataFrame:
    """Blocks and leave days as timestamp intervals with name and role, for a timeline view."""
    people = staff.select("staff_id", F.coalesce("staff_name", "staff_id").alias("staff_name"),
                          F.coalesce("role", F.lit("?")).alias("role"))
    blocks = shift_blocks(schedule, staff)
    start_s = slot_start_seconds(F.col("start_slot"))
    end_s = slot_start_seconds(F.col("end_slot") + 1)
    shifts = blocks.select(
        "site_id", "staff_id", F.lit("SHIFT").alias("kind"),
        slot_timestamp("date", start_s).alias("start"),
        # position 29 ends at 01:00, which slot_timestamp already places on the next day
        slot_timestamp("date", end_s).alias("finish"))
    dates = schedule.select("date").distinct()
    off = (leave.select("staff_id", F.col("leave_date").alias("date")).distinct()
           .join(dates, "date", "left_semi").join(staff.select("staff_id", "site_id"), "staff_id"))
    leaves = off.select(
        "site_id", "staff_id", F.lit("LEAVE").alias("kind"),
        slot_timestamp("date", F.lit(36000)).alias("start"),
        slot_timestamp("date", F.lit(3600)).alias("finish"))
    return shifts.unionByName(leaves).join(people, "staff_id").select(
        "site_id", "staff_id", "staff_name", "role", "kind", "start", "finish")


def roster_kpis(schedule: DataFrame, staff: DataFrame, leave: DataFrame,
                config: StaffingConfig = STAFFING) -> DataFrame:
    """Hours, wage cost, people, period bounds and leave days on schedule dates, per site."""
    rows = schedule.join(staff.select("staff_id", "site_id", "hourly_rate"), "staff_id")
    head = rows.groupBy("site_id").agg(
        (F.count(F.lit(1)) * F.lit(config.slot_hours)).cast("double").alias("hours"),
        F.sum(F.coalesce(F.lit(config.slot_hours) * F.col("hourly_rate"), F.lit(0.0))).alias("wage_cost"),
        F.count_distinct("staff_id").alias("people"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    site_dates = rows.select("site_id", "date").distinct()
    leave_pairs = (leave.select("staff_id", F.col("leave_date").alias("date")).distinct()
                   .join(staff.select("staff_id", "site_id"), "staff_id")
                   .join(site_dates, ["site_id", "date"], "left_semi")
                   .groupBy("site_id").agg(F.count(F.lit(1)).alias("leave_days")))
    return head.join(leave_pairs, "site_id", "left").select(
        "site_id", "hours", "wage_cost", "people", "first_date", "last_date",
        F.coalesce("leave_days", F.lit(0)).cast("long").alias("leave_days"))


def capacity_utilisation(schedule: DataFrame, staff: DataFrame,
                         config: StaffingConfig = STAFFING) -> DataFrame:
    """Scheduled hours as a percent of the site's capped capacity (sum of guarantee + margin)."""
    hours = with_site(schedule, staff).groupBy("site_id").agg(
        (F.count(F.lit(1)) * F.lit(config.slot_hours)).alias("hours"))
    cap = staff.groupBy("site_id").agg(
        F.sum(F.col("guaranteed_hours_per_fortnight") + F.lit(config.overtime_margin)).alias("capacity"))
    return cap.join(hours, "site_id", "left").select(
        "site_id", F.coalesce("hours", F.lit(0.0)).cast("double").alias("hours"), "capacity",
        F.coalesce(F.try_divide(F.coalesce("hours", F.lit(0.0)) * 100, F.col("capacity")),
                   F.lit(0.0)).alias("utilisation_pct"))


def labour_rule_violations(schedule: DataFrame, workable: DataFrame, staff: DataFrame,
                           config: StaffingConfig = STAFFING) -> DataFrame:
    """Per person, date and broken rule: C2 unavailable slot, C3 long run, C4 long span,
    C7 more than one single-slot break, C8 too few slots."""
    worked = with_site(schedule.select("staff_id", "date", "slot_pos").distinct(), staff)
    free = workable.select("staff_id", "date", "slot_pos")
    c2 = (worked.join(free, ["staff_id", "date", "slot_pos"], "left_anti")
          .select("site_id", "staff_id", "date").distinct().withColumn("rule", F.lit("C2")))
    run_window = Window.partitionBy("staff_id", "date").orderBy("slot_pos").rangeBetween(-config.max_run, 0)
    c3 = (worked.withColumn("in_window", F.count(F.lit(1)).over(run_window))
          .where(F.col("in_window") > config.max_run)
          .select("site_id", "staff_id", "date").distinct().withColumn("rule", F.lit("C3")))
    day = worked.groupBy("site_id", "staff_id", "date").agg(
        F.min("slot_pos").alias("lo"), F.max("slot_pos").alias("hi"), F.count(F.lit(1)).alias("n"))
    span = F.col("hi") - F.col("lo") + 1
    gaps = span - F.col("n")
    c4 = day.where(span > config.max_span).select("site_id", "staff_id", "date").withColumn("rule", F.lit("C4"))
    c7 = day.where(gaps > 1).select("site_id", "staff_id", "date").withColumn("rule", F.lit("C7"))
    c8 = day.where(F.col("n") < config.min_worked).select("site_id", "staff_id", "date").withColumn("rule", F.lit("C8"))
    return reduce(DataFrame.unionByName, [c2, c3, c4, c7, c8])



def roster_grid(schedule: DataFrame, staff: DataFrame, leave: DataFrame,
                config: StaffingConfig = STAFFING) -> DataFrame:
    """Person x horizon date grid: LEAVE, else the day's blocks ('17:00-20:00, 20:30-00:30'), else OFF.

    One column per ISO date, then total_hours (leave days hide their worked
    hours) and leave_days within the horizon. The date list is fixed by the
    horizon, so the pivot needs no extra pass to find its values.
    """
    dates = [config.horizon_start + dt.timedelta(days=d) for d in range(config.horizon_days)]
    blocks = shift_blocks(schedule, staff)
    text = (blocks.withColumn("txt", F.concat_ws("-", "block_start", "block_end"))
            .groupBy("staff_id", "date")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start_slot", "txt"))),
                                          lambda s: s["txt"]), ", ").alias("blocks")))
    worked = schedule.groupBy("staff_id", "date").agg(F.count(F.lit(1)).alias("slots"))
    off = leave.select("staff_id", F.col("leave_date").alias("date")).distinct().withColumn("on_leave", F.lit(True))
    cells = (
        staff.select("site_id", "staff_id", "staff_name", "role")
        .withColumn("date", F.explode(F.array(*[F.lit(d) for d in dates])))
        .join(text, ["staff_id", "date"], "left").join(worked, ["staff_id", "date"], "left")
        .join(off, ["staff_id", "date"], "left")
        .withColumn("cell", F.when(F.col("on_leave"), "LEAVE").when(F.col("blocks").isNotNull(), F.col("blocks"))
                    .otherwise("OFF"))
        .withColumn("day", F.date_format("date", "yyyy-MM-dd"))
    )
    grid = cells.groupBy("site_id", "staff_id", "staff_name", "role").pivot(
        "day", [d.isoformat() for d in dates]).agg(F.first("cell"))
    totals = cells.groupBy("staff_id").agg(
        (F.sum(F.when(F.col("on_leave").isNull(), F.coalesce("slots", F.lit(0))).otherwise(0))
         * F.lit(config.slot_hours)).cast("double").alias("total_hours"),
        F.count_if(F.col("on_leave").isNotNull()).cast("long").alias("leave_days"))
    return grid.join(totals, "staff_id")


def _usable(config: StaffingConfig) -> Column:
    """True for a date inside the horizon and a slot position on the grid."""
    last_day = config.horizon_start + dt.timedelta(days=config.horizon_days - 1)
    return (F.col("date").between(F.lit(config.horizon_start), F.lit(last_day))
            & F.col("slot_pos").between(0, config.slots_per_day - 1))


def usable_rows(schedule: DataFrame, staff: DataFrame, config: StaffingConfig = STAFFING) -> DataFrame:
    """Schedule rows of known people within the horizon and the slot grid, each once."""
    return (schedule.where(_usable(config)).select("staff_id", "date", "slot_pos").distinct()
            .join(staff.select("staff_id"), "staff_id", "left_semi"))


def audit_plan(schedule: DataFrame, demand: DataFrame, workable: DataFrame, staff: DataFrame,
               guarantees: DataFrame, config: StaffingConfig = STAFFING) -> DataFrame:
    """All findings on an edited plan, one row each.

    'bad row' (unknown person, date or slot; ignored by the other checks), the broken labour
    rules of :func:`labour_rule_violations`, 'short' slots with the number of people missing,
    and people 'below floor' or 'above cap' with their hours.
    """
    good = usable_rows(schedule, staff, config)
    people = staff.select("staff_id", "site_id", F.lit(True).alias("known"))
    bad = (schedule.distinct().join(people, "staff_id", "left")
           .where(F.col("known").isNull() | ~_usable(config)).withColumn("finding", F.lit("bad row")))
    rules = labour_rule_violations(good, workable, staff, config).withColumnRenamed("rule", "finding")
    short = (coverage_violations(good, demand, staff)
             .withColumns({"finding": F.lit("short"), "amount": F.col("shortfall").cast("double")}))
    no_leave = good.select("staff_id", F.col("date").alias("leave_date")).where(F.lit(False))
    hours = (staff_hours(good, staff, guarantees, no_leave, config).where(F.col("status") != "ok")
             .withColumns({"finding": F.col("status"), "amount": F.col("hours")}))
    kinds = {"finding": "string", "site_id": "long", "staff_id": "string", "date": "date",
             "slot_pos": "int", "amount": "double"}
    parts = [part.select(*[(F.col(c) if c in part.columns else F.lit(None)).cast(k).alias(c) for c, k in kinds.items()])
             for part in (bad, rules, short, hours)]
    return reduce(DataFrame.unionByName, parts)


def labour_cost_share(schedule: DataFrame, staff: DataFrame, revenue: DataFrame,
                      config: StaffingConfig = STAFFING) -> DataFrame:
    """Hours, wages and revenue per site and horizon date, also for days without any.

    ``revenue`` is (site_id, date, revenue).
    """
    wages = (usable_rows(schedule, staff, config).join(staff.select("staff_id", "site_id", "hourly_rate"), "staff_id")
             .groupBy("site_id", "date").agg(
                 (F.count(F.lit(1)) * F.lit(config.slot_hours)).alias("hours"),
                 F.sum(F.coalesce("hourly_rate", F.lit(0.0)) * F.lit(config.slot_hours)).alias("wage_cost")))
    days = explode_horizon(staff.select("site_id").distinct(), config.horizon_start, config.horizon_days)
    return (
        days.select("site_id", "date").join(wages, ["site_id", "date"], "left").join(revenue, ["site_id", "date"], "left")
        .fillna(0.0, ["hours", "wage_cost", "revenue"])
        .select("site_id", "date", "hours", "wage_cost", "revenue",
                F.try_divide(F.col("wage_cost") * 100, F.col("revenue")).alias("labour_pct"),
                F.try_divide(F.col("revenue"), F.col("hours")).alias("revenue_per_hour"))
    )


def shift_cover_options(schedule: DataFrame, workable: DataFrame, staff: DataFrame, guarantees: DataFrame,
                        config: StaffingConfig = STAFFING) -> DataFrame:
    """Who could take over each shift; a shift nobody can cover has one row without a colleague.

    A colleague of the same site can when they have no shift that day, are free in all its
    slots and stay within their hour cap. Shifts and free time are compared as slot bit masks.
    """
    slots = usable_rows(schedule, staff, config)
    shifts = slots.groupBy("staff_id", "date").agg(
        F.bit_or(bit(F.col("slot_pos"))).alias("mask"),
        (F.count(F.lit(1)) * F.lit(config.slot_hours)).alias("shift_hours"))
    hours = slots.groupBy("staff_id").agg((F.count(F.lit(1)) * F.lit(config.slot_hours)).alias("own_hours"))
    free = (
        workable.groupBy("site_id", "staff_id", "date").agg(F.bit_or(bit(F.col("slot_pos"))).alias("free"))
        .join(shifts, ["staff_id", "date"], "left_anti")
        .join(hours, "staff_id", "left")
        .join(guarantees.select("staff_id", "cap_hours"), "staff_id")
        .join(staff.select("staff_id", F.coalesce("hourly_rate", F.lit(0.0)).alias("rate")), "staff_id")
        .select("site_id", "date", F.col("staff_id").alias("cover_id"), "free", "cap_hours", "rate",
                F.coalesce("own_hours", F.lit(0.0)).alias("own_hours"))
    )
    fits = ((F.col("free").bitwiseAND(F.col("mask")) == F.col("mask"))
            & (F.col("own_hours") + F.col("shift_hours") <= F.col("cap_hours")))
    covers = (with_site(shifts, staff).join(free, ["site_id", "date"]).where(fits)
              .select("staff_id", "date", "cover_id", (F.col("own_hours") + F.col("shift_hours")).alias("cover_hours"),
                      (F.col("shift_hours") * F.col("rate")).alias("cover_cost")))
    return with_site(shifts, staff).join(covers, ["staff_id", "date"], "left").select(
        "site_id", "staff_id", "date", "shift_hours", "cover_id", "cover_hours", "cover_cost")
