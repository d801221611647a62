"""Staffing inputs on the planning horizon, per site."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import STAFFING, StaffingConfig
from tillwise.operators import roster_reports, staffing
from tillwise.plans.marts import slot_demand
from tillwise.sources.plan_files import read_plan, write_plan
from tillwise.sources.schemas import MONEY
from tillwise.sources.storage import table_location
from tillwise.sources.tables import read_table


def staff(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staff_members")


def availability(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staff_availability")


def leave(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staff_leave")


def workable_slots(spark: SparkSession, base_dir: str, config: StaffingConfig = STAFFING) -> DataFrame:
    return staffing.workable_slots(availability(spark, base_dir), staff(spark, base_dir),
                                   leave(spark, base_dir), config)


def effective_guarantee(spark: SparkSession, base_dir: str, config: StaffingConfig = STAFFING) -> DataFrame:
    return staffing.effective_guarantee(staff(spark, base_dir), availability(spark, base_dir),
                                        leave(spark, base_dir), config)


def dated_demand(spark: SparkSession, base_dir: str, config: StaffingConfig = STAFFING) -> DataFrame:
    return staffing.dated_demand(slot_demand(spark, base_dir), staff(spark, base_dir), config)


def shift_candidates(spark: SparkSession, base_dir: str, config: StaffingConfig = STAFFING) -> DataFrame:
    patterns = staffing.shift_patterns(spark, config)
    out = staffing.shift_candidates(workable_slots(spark, base_dir, config), staff(spark, base_dir),
                                    patterns, config)
    return out.drop("mask")


def availability_gaps(spark: SparkSession, base_dir: str, config: StaffingConfig = STAFFING) -> DataFrame:
    return staffing.availability_gaps(workable_slots(spark, base_dir, config),
                                      dated_demand(spark, base_dir, config))


def leave_in_period(spark: SparkSession, base_dir: str, first=None, last=None,
                    config: StaffingConfig = STAFFING) -> DataFrame:
    first = first or config.horizon_start
    last = last or config.horizon_start + dt.timedelta(days=config.horizon_days - 1)
    return roster_reports.leave_in_period(staff(spark, base_dir), leave(spark, base_dir), first, last)


def filter_schedule(spark: SparkSession, base_dir: str, staff_ids: tuple[str, ...] = (),
                    day: dt.date | None = dt.date(2024, 1, 3)) -> DataFrame:
    """Roster rows of the given people (none given: everyone) on ``day`` (None: every date), unchanged."""
    rows = read_table(spark, base_dir, "schedule")
    if staff_ids:
        rows = rows.where(F.col("staff_id").isin(*staff_ids))
    return rows if day is None else rows.where(F.col("date") == F.lit(day))


def labour_cost_share(spark: SparkSession, base_dir: str, config: StaffingConfig = STAFFING) -> DataFrame:
    """Wages of the stored schedule against sales, per site and horizon date."""
    last = config.horizon_start + dt.timedelta(days=config.horizon_days - 1)
    lines = read_table(spark, base_dir, "pos_lines", ("site_id", "date", "total"))
    revenue = (lines.where(F.col("date").between(F.lit(config.horizon_start), F.lit(last)))
               .groupBy("site_id", "date").agg(F.sum(F.col("total").cast(MONEY)).cast("double").alias("revenue")))
    return roster_reports.labour_cost_share(read_table(spark, base_dir, "schedule"), staff(spark, base_dir),
                                            revenue, config)


def shift_cover_options(spark: SparkSession, base_dir: str, config: StaffingConfig = STAFFING) -> DataFrame:
    """Colleagues who could take over each shift of the stored schedule."""
    return roster_reports.shift_cover_options(
        read_table(spark, base_dir, "schedule"), workable_slots(spark, base_dir, config), staff(spark, base_dir),
        effective_guarantee(spark, base_dir, config), config)


def plan_audit(spark: SparkSession, base_dir: str, config: StaffingConfig = STAFFING) -> DataFrame:
    """Write the edited schedule as a plan file, read it back and list everything wrong with it."""
    path = table_location(spark, "edited_schedule")
    write_plan(read_table(spark, base_dir, "schedule"), "edited_schedule", path, by=())
    return roster_reports.audit_plan(
        read_plan(spark, "edited_schedule", path), dated_demand(spark, base_dir, config),
        workable_slots(spark, base_dir, config), staff(spark, base_dir),
        effective_guarantee(spark, base_dir, config), config)


def staffing_sensitivity(spark: SparkSession, base_dir: str, rates: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8),
                         config: StaffingConfig = STAFFING) -> DataFrame:
    """Required staff hours and use of capacity for each assumed number of bills one person serves in a slot."""
    return staffing.staffing_sensitivity(slot_demand(spark, base_dir), staff(spark, base_dir), rates, config)
