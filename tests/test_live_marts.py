"""Demand marts refreshed date by date against a full rebuild."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import as_bag
from tillwise.operators import demand, items, staging
from tillwise.plans import ingest, live_marts, marts
from tillwise.sources.storage import table_location
from tillwise.sources.tables import read_table


def part_files(spark):
    found = {}
    for name in live_marts.COUNTS:
        for folder, _, names in os.walk(table_location(spark, name)):
            found |= {os.path.join(folder, n): os.path.basename(folder) for n in names if n.endswith(".parquet")}
    return found


@pytest.mark.parametrize("batches", [1, 2])
def test_refresh_equals_a_rebuild_and_counts_only_new_dates(spark, data_dir, batches):
    base = os.path.join(data_dir, "odd")
    lines = marts.staged(spark, base).where("date < '2024-02-20'").cache()
    menu = live_marts.Menu(marts.item_dimension(spark, base), read_table(spark, base, "recipe_lines"), read_table(spark, base, "ingredients"))
    late = "date IN ('2024-01-09', '2024-02-15') AND quantity <> 1 OR date = '2024-02-19'"
    live_marts.start_demand_marts(lines.where(f"NOT ({late})"), menu)
    before, files = live_marts._in_one({m: spark.read.parquet(table_location(spark, f"live_{m}")) for m in (
        live_marts.SLOT_MART, live_marts.INGREDIENT_MART)}).collect(), part_files(spark)
    if batches == 2:
        live_marts.refresh_demand_marts(lines.where(f"NOT ({late}) OR date = '2024-02-19'"), lines.where("date = '2024-02-19'"), menu)
    got = live_marts.refresh_demand_marts(lines, lines.where(late), menu).collect()
    usage = demand.weekly_usage(demand.weekly_item_sales(lines), menu.items, menu.recipes)
    rebuilt = live_marts._in_one({live_marts.SLOT_MART: demand.demand_by_slot(lines),
                                  live_marts.INGREDIENT_MART: demand.ingredient_demand_weekly(usage, menu.ingredients)}).collect()
    assert as_bag(r[:7] for r in got) == as_bag(rebuilt)
    if batches == 1:
        assert as_bag((*r[:5], *r[7:]) for r in got if r["old_avg"] is not None) == as_bag(before)
    changed = {date for file, date in files.items() if file not in part_files(spark)}
    assert changed <= {"date=2024-01-09", "date=2024-02-15", "date=2024-02-19"} and len(changed) >= 2
    again = live_marts.refresh_demand_marts(lines, lines.limit(0), menu).collect()
    assert all(r["old_avg"] == r["avg_demand"] for r in again) and len(again) == len(got)


def test_lines_are_read_once_for_all_counts(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    staged = marts.staged(spark, base).where("date < '2024-01-20'").cache()
    menu = live_marts.Menu(marts.item_dimension(spark, base), read_table(spark, base, "recipe_lines"), read_table(spark, base, "ingredients"))
    seen = spark.sparkContext.accumulator(0)
    noted = F.udf(lambda site: seen.add(1) or site, "long")
    live_marts.start_demand_marts(staged.withColumn("site_id", noted("site_id")), menu)
    assert seen.value == staged.count() > 0


def test_rebuilt_demand_equals_demand_from_the_lines(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    ingest.rebuild_marts(spark, base).collect()
    for name, expected in (("ref_demand_by_slot", marts.slot_demand(spark, base)),
                           ("ref_ingredient_demand_weekly", marts.ingredient_demand(spark, base))):
        rebuilt = spark.read.parquet(os.path.join(ingest.current_marts(spark), name)).select(*expected.columns)
        assert expected.count() and Counter(rebuilt.collect()) == Counter(expected.collect())


def test_fact_holds_what_demand_needs(spark):
    made_up = [(1, dt.date(2025, 1, 6), " b1", "tea", "10:05", 2), (1, dt.date(2025, 1, 6), "B1 ", "TEA", "2025-01-06 10:20:00.5", 1),
               (1, dt.date(2025, 1, 6), "B2", "CAKE", "0:59:59", 1), (1, dt.date(2025, 1, 6), "B3", "TEA", "late", 1), (1, dt.date(2025, 1, 6), "B4", "?", None, 1)]
    raw = spark.createDataFrame(made_up, "site_id long, date date, bill_number string, item_desc string, transaction_time string, quantity int")
    staged = staging.staged_lines(raw.withColumns({c: F.lit(None).cast("string") for c in ("category", *staging.MONEY_COLUMNS)}))
    dim = spark.createDataFrame([("ITM001", "TEA"), ("ITM002", "CAKE")], "item_id string, item_name string")
    sold = items.lines_of_fact(items.build_transaction_fact(staged, dim, unique_names=True))
    assert Counter(demand.bills_per_slot(sold).collect()) == Counter(demand.bills_per_slot(staged).collect())
    assert {r["item_name"]: r["units"] for r in demand.weekly_item_sales(sold).collect()} == {"ITM001": 3, "ITM002": 1, None: 1}
