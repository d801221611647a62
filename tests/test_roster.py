"""Chosen rosters: clean audits on a feasible fixture, and cost against exhaustive search."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from tillwise.config import StaffingConfig
from tillwise.operators import roster, roster_reports, staffing

DAY = dt.date(2024, 1, 1)


def _setup(spark, people, need, days=1):
    config = StaffingConfig(horizon_start=DAY, horizon_days=days)
    staff = spark.createDataFrame([(s, 1, s, "cook", g, r) for s, g, r in people],
                                  "staff_id string, site_id long, staff_name string, role string, "
                                  "guaranteed_hours_per_fortnight double, hourly_rate double")
    workable = spark.createDataFrame(
        [(1, s, DAY + dt.timedelta(days=d), p) for s, _, _ in people for d in range(days) for p in range(30)],
        "site_id long, staff_id string, date date, slot_pos int")
    demand = spark.createDataFrame(
        [(1, DAY + dt.timedelta(days=d), p, need.get(p, 0)) for d in range(days) for p in range(30)],
        "site_id long, date date, slot_pos int, required int").withColumn("slot_start", F.lit(""))
    limits = staff.select("staff_id", "site_id", "hourly_rate").withColumns(
        {"floor_hours": F.lit(0.0), "cap_hours": F.col("hourly_rate") * 0 + 100.0})
    candidates = staffing.shift_candidates(workable, staff, staffing.shift_patterns(spark, config), config)
    return config, staff, workable, demand, limits, candidates


def test_feasible_fixture_has_clean_audits(spark):
    need = {p: 1 for p in range(0, 24)}
    need.update({p: 2 for p in range(4, 10)})
    config, staff, workable, demand, limits, candidates = _setup(
        spark, [("A", 10.0, 15.0), ("B", 10.0, 18.0), ("C", 10.0, 22.0)], need)
    shifts = roster.assign_roster(candidates, demand, limits, config)
    schedule = roster.expand_schedule(shifts, config).select("staff_id", "date", "slot_pos")
    assert roster_reports.coverage_violations(schedule, demand, staff).count() == 0
    assert roster_reports.labour_rule_violations(schedule, workable, staff, config).count() == 0


def test_cost_close_to_exhaustive_optimum(spark):
    # two people, one day: try every pair of legal shapes (or none) and keep the cheapest full cover
    need = {p: 1 for p in range(2, 20)}
    need.update({p: 2 for p in range(8, 12)})
    people = [("A", 0.0, 10.0), ("B", 0.0, 30.0)]
    config, staff, workable, demand, limits, candidates = _setup(spark, people, need)
    shapes = [(r.mask, r.worked_slots) for r in staffing.shift_patterns(spark, config).collect()]
    options = [(0, 0)] + shapes
    best = None
    for (ma, wa), (mb, wb) in itertools.product(options, options):
        covered = all(((ma >> p) & 1) + ((mb >> p) & 1) >= n for p, n in need.items())
        if covered:
            cost = 0.5 * (10.0 * wa + 30.0 * wb)
            best = cost if best is None else min(best, cost)
    shifts = roster.assign_roster(candidates, demand, limits, config)
    got = shifts.join(staff, "staff_id").agg(F.sum(F.col("worked_slots") * 0.5 * F.col("hourly_rate"))).first()[0]
    schedule = roster.expand_schedule(shifts, config).select("staff_id", "date", "slot_pos")
    assert roster_reports.coverage_violations(schedule, demand, staff).count() == 0
    assert best is not None and got <= best * 1.05
