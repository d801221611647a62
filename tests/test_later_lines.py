"""Lines that come later: backfilled raw tables and ids that keep the sales order."""

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwise.operators import fact_ids, staging
from tillwise.sources import raw_store
from tillwise.sources.schemas import RAW_SALES
from tillwise.sources.tables import read_table

SCHEMA = ("site_id long, bill_number string, date date, transaction_time string, time_parse_failed boolean, item_desc string, "
          "category string, quantity int, rate decimal(18,4), tax decimal(18,4), discount decimal(18,4), total decimal(18,4)")


def some_lines(rng, n, days):
    """Made up: few bills, times and items, so that many lines stand between or beside others."""
    return [(rng.randint(1, 3), f"B{rng.randint(1, 3)}", dt.date(2025, 1, rng.choice(days)), rng.choice([None, "10:00:00", "11:30:00"]),
             False, rng.choice(["CAFÉ", "TEA"]), None, i, None, None, None, None) for i in range(n)]


def test_ids_keep_the_order_through_many_batches(spark):
    rng = random.Random(5)
    stored = fact_ids.first_ids(spark.createDataFrame(some_lines(rng, 30, [5, 6, 9]), SCHEMA)).cache()
    known = {r["quantity"]: r["transaction_id"] for r in stored.collect()}
    # before, between and after what is stored, several times in the same places
    for batch, days in enumerate([[1, 5, 7], [5, 6, 7], [1, 2, 5], [9, 12]], 1):
        lines = spark.createDataFrame([(*r[:7], 1000 * batch + r[7], *r[8:]) for r in some_lines(rng, 40, days)], SCHEMA)
        stored = stored.unionByName(fact_ids.later_ids(stored, lines, batch)).cache()
        rows = sorted(stored.collect(), key=lambda r: r["transaction_id"].encode())
        keys = [(r["date"], r["site_id"], r["bill_number"], r["transaction_time"] or "~", r["item_desc"]) for r in rows]
        assert keys == sorted(keys)
        ids = {r["quantity"]: r["transaction_id"] for r in rows}
        assert len(set(ids.values())) == len(rows) == 30 + 40 * batch
        assert known.items() <= ids.items()
        known = ids


def test_batches_are_numbered_from_one(spark):
    lines = spark.createDataFrame([], SCHEMA)
    with pytest.raises(ValueError, match="batch 0"):
        fact_ids.later_ids(lines, lines, 0)


def test_backfill_restores_a_full_load_and_touches_no_other_file(spark, data_dir, tmp_path):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "pos_lines").where("date < '2024-01-13'")
    lines = raw_store.clean_exports(lines.unionByName(lines.where("date = '2024-01-05'")))
    path = str(tmp_path / "raw")
    raw_store.replace_raw(lines.where("date <> '2024-01-05' AND (date <> '2024-01-07' OR quantity > 1)")
                          .unionByName(lines.where("date = '2024-01-05'").distinct()), path)
    files = {f: os.path.getmtime(f) for folder, _, names in os.walk(path) for f in (os.path.join(folder, n) for n in names if n.endswith(".parquet"))}
    added = raw_store.backfill(lines, path)
    assert {r["date"].day for r in added.select("date").distinct().collect()} == {5, 7}
    assert Counter(raw_store.read_raw(spark, path).collect()) == Counter(lines.collect())
    assert {f: os.path.getmtime(f) for f in files} == files
    assert raw_store.backfill(lines, path).count() == 0


def test_backfill_tells_apart_in_which_column_a_value_is_missing(spark, tmp_path):
    made_up = [(1, dt.date(2025, 1, 6), "B1", "TEA", None, 1, Decimal(2), None, Decimal(1), None, None),
               (1, dt.date(2025, 1, 6), "B1", "TEA", None, 1, Decimal(2), Decimal(1), None, None, None)]
    stored, export = (spark.createDataFrame([row], RAW_SALES) for row in made_up)
    path = str(tmp_path / "raw")
    raw_store.replace_raw(stored, path)
    assert [tuple(r) for r in raw_store.backfill(export, path).collect()] == made_up[1:]


def test_staged_lines_fit_the_fact(spark, data_dir):
    lines = staging.stage_transactions(read_table(spark, os.path.join(data_dir, "odd"), "pos_lines").limit(50))
    ids = fact_ids.first_ids(lines)
    assert ids.select(F.count_distinct("transaction_id")).first()[0] == 50
