"""Roster assignment: low-cost legal shifts that cover demand at every site of the chain.

Coverage links people within a day, hour limits link the days of a person, and nothing links
sites. So each site is one group of a Spark job, and its shifts are chosen by prices
(:mod:`tillwise.operators.shift_prices`). Least possible shortfalls ignore hour limits, so
there every site and date is a group of its own. A group's size is that of a site's staff.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.config import STAFFING, StaffingConfig
from tillwise.functions.timeofday import format_hms, slot_start_seconds
from tillwise.operators.shift_prices import Site, choose_shifts, least_shortfall, slot_matrix
from tillwise.operators.staffing import bit
from tillwise.sources.storage import materialize

_SHIFT_COLS = ["site_id", "staff_id", "date", "first_slot", "last_slot", "break_slot",
               "worked_slots", "mask"]


def expand_schedule(shifts: DataFrame, config: StaffingConfig = STAFFING) -> DataFrame:
    """One row per person, date and worked slot of each chosen shift."""
    pos = F.explode(F.sequence(F.lit(0), F.lit(config.slots_per_day - 1))).alias("slot_pos")
    return (shifts.select("site_id", "staff_id", "date", "mask", pos)
            .where(F.col("mask").bitwiseAND(bit(F.col("slot_pos"))) != 0)
            .select("site_id", "staff_id", "date", "slot_pos",
                    format_hms(slot_start_seconds(F.col("slot_pos"))).alias("slot_start")))


def _grouped(df: DataFrame, *keys: str):
    """Groups dealt to a fixed number of tasks: they are small in bytes but take seconds each."""
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, *keys).groupBy(*keys)


def _site_arrays(options: pd.DataFrame, demand: pd.DataFrame, config: StaffingConfig) -> tuple[Site, np.ndarray]:
    """The shift options and demand of a site as arrays, and the row of each option (person, day, shape)."""
    people, person = np.unique(options["staff_id"], return_inverse=True)
    day, days = pd.factorize(pd.concat([demand["date"], options["date"]]), sort=True)
    shapes, shape = np.unique(options["mask"], return_inverse=True)
    rows = np.full((len(people), len(days), len(shapes)), -1)
    rows[person, day[len(demand):], shape] = np.arange(len(options))
    required = np.zeros((len(days), config.slots_per_day))
    required[day[:len(demand)], demand["slot_pos"]] = demand["required"]
    limits = options.iloc[np.unique(person, return_index=True)[1]]
    barred = np.where(rows < 0, np.inf, 0).astype(np.float32)
    return Site(slot_matrix(shapes, config.slots_per_day), barred, required, *(limits[c].to_numpy(float) for c in (
        "hourly_rate", "floor_hours", "cap_hours")), config.slot_hours, config.tolerance), rows


def assign_roster(candidates: DataFrame, demand: DataFrame, limits: DataFrame,
                  config: StaffingConfig = STAFFING) -> DataFrame:
    """Chosen shifts, one row per person-day: (site_id, staff_id, date, first_slot, last_slot,
    break_slot, worked_slots, mask).

    ``candidates`` comes from :func:`tillwise.operators.staffing.shift_candidates`;
    ``demand`` is dated demand; ``limits`` has staff_id, hourly_rate, floor_hours, cap_hours.
    Caps always hold. Where not everything can be had, demand is covered before floors are
    filled. People without a wage rate count as the dearest of their site. The same input
    gives the same roster, which is computed once.
    """
    options = candidates.select(*_SHIFT_COLS).join(
        limits.select("staff_id", "hourly_rate", "floor_hours", "cap_hours"), "staff_id")

    def choose(options: pd.DataFrame, demand: pd.DataFrame) -> pd.DataFrame:
        if options.empty:
            return options[_SHIFT_COLS]
        options["hourly_rate"] = options["hourly_rate"].fillna(options["hourly_rate"].max()).fillna(1.0)
        site, rows = _site_arrays(options, demand, config)
        chosen = choose_shifts(site).chosen
        person, day = np.nonzero(chosen >= 0)
        return options.iloc[rows[person, day, chosen[person, day]]][_SHIFT_COLS]

    needs = demand.select("site_id", "date", "slot_pos", "required")
    return materialize(_grouped(options, "site_id").cogroup(_grouped(needs, "site_id")).applyInPandas(
        choose, candidates.select(*_SHIFT_COLS).schema))


def coverage_shortfall(candidates: DataFrame, demand: DataFrame, config: StaffingConfig = STAFFING) -> DataFrame:
    """Slots left short by the legal shifts that leave the fewest people missing, floors and caps lifted.

    ``proven`` says that no choice of shifts could leave fewer missing on that site and date.
    """
    def cover(options: pd.DataFrame, demand: pd.DataFrame) -> pd.DataFrame:
        required = np.zeros(config.slots_per_day)
        required[demand["slot_pos"]] = demand["required"]
        missing, proven = least_shortfall(
            required, [slot_matrix(masks.to_numpy(), config.slots_per_day) for _, masks in options.groupby("staff_id")["mask"]])
        return demand.assign(shortfall=missing[demand["slot_pos"]].astype("int32"), proven=proven)

    keys = ["site_id", "date"]
    needs = demand.select(*keys, "slot_pos", "slot_start", "required")
    covered = _grouped(candidates.select(*keys, "staff_id", "mask"), *keys).cogroup(_grouped(needs, *keys)).applyInPandas(
        cover, "site_id long, date date, slot_pos int, slot_start string, required int, shortfall int, proven boolean")
    return covered.where(F.col("shortfall") > 0).select(
        *keys, "slot_pos", "slot_start", "required", (F.col("required") - F.col("shortfall")).alias("assigned"), "shortfall", "proven")


def cost_lower_bound(shifts: DataFrame, candidates: DataFrame, demand: DataFrame, limits: DataFrame,
                     config: StaffingConfig = STAFFING) -> DataFrame:
    """(site_id, lower_bound): no legal roster that does as much as ``shifts`` costs less.

    As much means to cover the demand that ``shifts`` cover, and to fill people's floors as far
    as they do. For a valid roster that is all demand and every floor. People without a rate
    cost nothing here, as in the cost of a roster.
    """
    slots = expand_schedule(shifts, config).groupBy("site_id", "date", "slot_pos").agg(F.count(F.lit(1)).alias("assigned"))
    done = demand.join(slots, ["site_id", "date", "slot_pos"]).select(
        "site_id", "date", "slot_pos", F.least("required", "assigned").alias("required"))
    hours = shifts.groupBy("staff_id").agg((F.sum("worked_slots") * F.lit(config.slot_hours)).alias("worked"))
    reached = limits.join(hours, "staff_id", "left").select(
        "staff_id", F.coalesce("hourly_rate", F.lit(0.0)).alias("hourly_rate"),
        F.least("floor_hours", F.coalesce("worked", F.lit(0.0))).alias("floor_hours"), "cap_hours")
    options = candidates.select("site_id", "staff_id", "date", "mask").join(reached, "staff_id")

    def bound(key: tuple, options: pd.DataFrame, demand: pd.DataFrame) -> pd.DataFrame:
        lowest = 0.0 if options.empty else max(0.0, _site_arrays(options, demand, config)[0].prices()[0])
        return pd.DataFrame({"site_id": [key[0]], "lower_bound": [lowest]})

    return _grouped(options, "site_id").cogroup(_grouped(done, "site_id")).applyInPandas(bound, "site_id long, lower_bound double")
