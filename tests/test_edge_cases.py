"""Small hand-built inputs for the semantics that are easy to get wrong."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tillwise.config import STAFFING
from tillwise.operators import demand, items, purchasing, roster_reports, sales, staffing
from tillwise.operators.numbering import number_by_group, number_rows
from tillwise.operators.staging import staged_lines

POS_COLS = ("site_id long, date date, bill_number string, item_desc string, transaction_time string, "
            "quantity int, rate double, tax double, discount double, total double, category string")


def lines(spark, rows):
    return staged_lines(spark.createDataFrame(rows, POS_COLS))


def test_slot_demand_mean_p75_and_staff(spark):
    mondays = [dt.date(2024, 1, 1) + dt.timedelta(weeks=w) for w in range(4)]
    rows = []
    for day, bills in zip(mondays, (1, 2, 3, 10)):
        for b in range(bills):
            rows.append((1, day, f"B{b}", "TEA", "10:05:00", 1, 1.0, 0.0, 0.0, 1.0, "DRINKS"))
    out = demand.demand_by_slot(lines(spark, rows)).collect()
    assert [(r.day_of_week, r.slot_start, r.avg_bills, r.p75_bills, r.min_staff) for r in out] == \
        [(1, "10:00:00", 4.0, 4.8, 2)]


def test_operating_window_edges(spark):
    times = ["09:59:59", "10:00:00", "00:59:59", "01:00:00", "01:00:01"]
    rows = [(1, dt.date(2024, 1, 1), f"B{i}", "TEA", t, 1, 1.0, 0.0, 0.0, 1.0, "X") for i, t in enumerate(times)]
    got = sorted(r.slot_start for r in demand.demand_by_slot(lines(spark, rows)).collect())
    assert got == ["00:30:00", "01:00:00", "10:00:00"]


def test_iso_week_pairs_with_calendar_year(spark):
    rows = [(1, d, "B1", "TEA", None, 1, 1.0, 0.0, 0.0, 1.0, "X")
            for d in (dt.date(2024, 1, 2), dt.date(2024, 12, 30), dt.date(2025, 1, 1))]
    got = sorted((r.year, r.week, r.units) for r in demand.weekly_item_sales(lines(spark, rows)).collect())
    assert got == [(2024, 1, 2), (2025, 1, 1)]


def test_canonical_category_ties_and_null(spark):
    rows = [("A", "X"), ("A", "Y"), ("A", "Y"), ("B", "Y"), ("B", "X"), ("C", None), ("C", None), ("C", "Z")]
    df = spark.createDataFrame(rows, "item_desc string, category string")
    got = {r.item_name: r.category for r in items.canonical_category(df).collect()}
    assert got == {"A": "Y", "B": "X", "C": None}


def test_numbering_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    numbered = number_rows(df, [F.col("k")], "n", partitions=7).collect()
    assert sorted((r.k, r.n) for r in numbered) == [(k, k + 1) for k in range(5000)]


def test_ids_of_a_large_menu_are_dense_and_in_name_order(spark):
    names = spark.range(50_000).select(F.concat(F.lit("ITEM "), F.lpad(F.col("id").cast("string"), 6, "0")).alias("item_name"),
                                       (F.col("id") % 7).cast("string").alias("category")).orderBy(F.rand(1))
    rows = number_rows(names, [F.col("item_name")], "n", partitions=8)
    assert rows.where(F.col("n") != F.substring("item_name", 6, 6).cast("long") + 1).count() == 0
    assert rows.select("n").distinct().count() == 50_000


def test_purchase_outcomes(spark):
    # p75, shelf life, capacity, stock on hand -> packs or exclusion, with pack size 50
    cases = [(100.0, 180, 500.0, 0.0, 3, None), (100.0, 7, 500.0, 0.0, None, "Shelf life"),
             (100.0, 180, 110.0, 0.0, None, "Capacity"), (100.0, 180, 130.0, 0.0, None, "No feasible pack count"),
             (100.0, 180, 110.0, 30.0, None, "No feasible pack count"), (100.0, 180, 500.0, 130.0, 0, None),
             (0.0, 3, 500.0, 0.0, 0, None)]
    rows = [(1, f"I{i}", "n", "u", c[1], "p", 50.0, 2.0, "S", c[0], c[2], c[3]) for i, c in enumerate(cases)]
    df = spark.createDataFrame(rows, "site_id long, ingredient_id string, ingredient_name string, unit string, "
                               "shelf_life_days int, purchase_unit_name string, purchase_unit_size double, "
                               "purchase_unit_cost double, supplier_id string, p75_weekly_units double, "
                               "capacity double, current_stock double")
    checked = {r.ingredient_id: r for r in purchasing.order_quantities(df).collect()}
    for i, (_, _, _, _, packs, reason) in enumerate(cases):
        r = checked[f"I{i}"]
        assert r.reason == reason, i
        if reason is None:
            assert r.packs == packs, i


def test_pack_count_is_the_fewest_feasible(spark):
    # brute force: the smallest pack count covering need within limits, for a grid of inputs
    rows, expect = [], {}
    for i, (d, s, cap, k, u) in enumerate([(d, s, cap, k, u) for d in (0.0, 0.7, 12.5, 99.9)
                                           for s in (3, 7, 30, 365) for cap in (10.0, 200.0, 1e9)
                                           for k in (0.0, 5.0) for u in (1.0, 24.0)]):
        rows.append((1, f"I{i}", "n", "u", s, "p", u, 1.0, "S", d, cap, k))
        need = math.ceil(1.2 * d) - k
        shelf_max = math.floor(s / 7 * d)
        best = next((p for p in range(0, 10000) if k + p * u >= k + need and k + p * u <= min(cap, shelf_max)), None)
        if shelf_max < need or cap < need:
            best = None
        expect[f"I{i}"] = best
    df = spark.createDataFrame(rows, "site_id long, ingredient_id string, ingredient_name string, unit string, "
                               "shelf_life_days int, purchase_unit_name string, purchase_unit_size double, "
                               "purchase_unit_cost double, supplier_id string, p75_weekly_units double, "
                               "capacity double, current_stock double")
    got = {r.ingredient_id: (r.packs if r.reason is None else None)
           for r in purchasing.order_quantities(df).collect()}
    assert got == expect


def test_storage_bands(spark):
    order = spark.createDataFrame([(1, f"I{i}", v) for i, v in enumerate((84.9, 85.0, 100.0, 100.1))],
                                  "site_id long, ingredient_id string, stock_after_delivery double")
    cap = spark.createDataFrame([(1, f"I{i}", "shelf", 100.0) for i in range(4)],
                                "site_id long, ingredient_id string, location string, max_quantity double")
    got = [r.band for r in purchasing.storage_utilisation(order, cap).orderBy("ingredient_id").collect()]
    assert got == ["ok", "warning", "warning", "overflow"]


def test_shift_blocks_and_grid_text(spark):
    staff = spark.createDataFrame([("S-1", 1, "Ann", "cook", 35.0, 20.0)],
                                  "staff_id string, site_id long, staff_name string, role string, "
                                  "guaranteed_hours_per_fortnight double, hourly_rate double")
    day = dt.date(2024, 1, 1)
    schedule = spark.createDataFrame([("S-1", day, p) for p in list(range(14, 20)) + list(range(21, 29))],
                                     "staff_id string, date date, slot_pos int")
    blocks = sorted((r.block_start, r.block_end) for r in roster_reports.shift_blocks(schedule, staff).collect())
    assert blocks == [("17:00", "20:00"), ("20:30", "00:30")]
    leave = spark.createDataFrame([("S-1", dt.date(2024, 1, 2), "annual")], "staff_id string, leave_date date, leave_type string")
    grid = roster_reports.roster_grid(schedule, staff, leave).first()
    assert grid["2024-01-01"] == "17:00-20:00, 20:30-00:30"
    assert grid["2024-01-02"] == "LEAVE" and grid["2024-01-03"] == "OFF"
    assert grid["total_hours"] == 7.0 and grid["leave_days"] == 1


def test_labour_rules_flag_each_broken_rule(spark):
    staff = spark.createDataFrame([(f"S-{i}", 1) for i in range(4)], "staff_id string, site_id long")
    day = dt.date(2024, 1, 1)
    shapes = {"S-0": range(0, 13), "S-1": list(range(0, 8)) + list(range(9, 17)),
              "S-2": list(range(0, 4)) + list(range(6, 10)), "S-3": range(0, 5)}
    schedule = spark.createDataFrame([(s, day, p) for s, ps in shapes.items() for p in ps],
                                     "staff_id string, date date, slot_pos int")
    workable = schedule.select("staff_id", "date", "slot_pos")
    got = {(r.staff_id, r.rule) for r in roster_reports.labour_rule_violations(schedule, workable, staff).collect()}
    assert got == {("S-0", "C3"), ("S-1", "C4"), ("S-2", "C7"), ("S-3", "C8")}


def test_effective_guarantee_rounds_half_even(spark):
    staff = spark.createDataFrame([("S-1", 1, 35.0, 20.0)],
                                  "staff_id string, site_id long, guaranteed_hours_per_fortnight double, hourly_rate double")
    # available Monday to Saturday: 12 normal days in the fortnight, 3 of them on leave
    avail = spark.createDataFrame([("S-1", d, "10:00:00", 1) for d in range(1, 7)],
                                  "staff_id string, day_of_week int, slot_start string, available int")
    leave = spark.createDataFrame([("S-1", dt.date(2024, 1, d), "annual") for d in (1, 2, 3, 7)],
                                  "staff_id string, leave_date date, leave_type string")
    r = staffing.effective_guarantee(staff, avail, leave).first()
    assert (r.normal_days, r.lost_days, r.floor_hours, r.cap_hours) == (12, 3, 26.2, 51.0)


def test_one_free_person_has_1832_shifts(spark):
    staff = spark.createDataFrame([("S-1", 1, 20.0)], "staff_id string, site_id long, hourly_rate double")
    workable = spark.createDataFrame([(1, "S-1", dt.date(2024, 1, 1), p) for p in range(30)],
                                     "site_id long, staff_id string, date date, slot_pos int")
    patterns = staffing.shift_patterns(spark, STAFFING)
    assert staffing.shift_candidates(workable, staff, patterns).count() == 1832


def test_heatmap_keeps_all_weekdays(spark):
    rows = [(1, dt.date(2024, 1, 1), "B1", "TEA", "10:30:00", 1, 1.0, 0.0, 0.0, 1.0, "X")]
    out = sales.weekday_hour_heatmap(lines(spark, rows)).orderBy("day_of_week").collect()
    assert [r.day_of_week for r in out] == list(range(7))
    assert out[1].h10 == 1 and out[0].h10 is None


def test_numbers_by_group_read_the_rows_once(spark):
    rows = [(None, 1), (3, 2), (1, 5), (3, 1), (1, None), (3, 2)]
    numbered = number_by_group(spark.createDataFrame(rows, "g int, k int"), "g", [F.col("k").asc_nulls_last()], "n")
    assert [tuple(r) for r in numbered.orderBy("n").collect()] == [(1, 5, 1), (1, None, 2), (3, 1, 3), (3, 2, 4), (3, 2, 5), (None, 1, 6)]
    assert "rangepartitioning" not in numbered._jdf.queryExecution().executedPlan().toString()
