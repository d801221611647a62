"""Misspelt item names against comparing all pairs, and bills found in few files."""

import os
import random

from tillwise.operators.misspelt import misspelt_items, similar_names
from tillwise.sources.bill_archive import find_bills, store_bills


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(9)
    names = {"", "A", "ÉÉ", "LATTE", "LATE", "L" * 250, "L" * 249 + "É"} | {"".join(rng.choice("ABÉ") for _ in range(rng.randint(1, 9))) for _ in range(90)}
    table = spark.createDataFrame([(n,) for n in names], "item_name string")
    for distance in (1, 2):
        got = {(r[0], r[1]): r[2] for r in similar_names(table, distance).collect()}
        assert got == {(a, b): d for a in names for b in names if a != b and (d := edits(a, b)) <= distance}


def test_the_nearest_and_then_most_sold_name_is_likely(spark):
    sold = {"LATTE": 9, "LATE": 3, "LATTES": 9, "LATTEX": 1, "TEA": 2, "MOCHA": 5}
    lines = spark.createDataFrame([(name,) for name, n in sold.items() for _ in range(n)], "item_desc string")
    got = {tuple(r) for r in misspelt_items(lines).collect()}
    assert got == {("LATE", 3, "LATTE", 9, 1), ("LATTEX", 1, "LATTE", 9, 1)}


def test_bills_are_found_in_few_files(spark, tmp_path):
    rows = [(site, f"B{n:04d}", line) for site in (1, 2) for n in range(400) for line in range(3)]
    path = str(tmp_path / "bills")
    store_bills(spark.createDataFrame(rows, "site_id long, bill_number string, line int"), path, files=16)
    found = find_bills(spark, path, [(1, " b0007\t"), (1, "B0007"), (2, "B0399"), (3, "B0001"), (1, "NONE")])
    assert sorted(map(tuple, found.collect())) == [(1, "B0007", i) for i in range(3)] + [(2, "B0399", i) for i in range(3)]
    holding = {f for f in os.listdir(path) if f.endswith(".parquet") and spark.read.parquet(os.path.join(path, f)).where(
        "site_id = 1 AND bill_number = 'B0007' OR site_id = 2 AND bill_number = 'B0399'").count()}
    assert len(holding) == 2 and len([f for f in os.listdir(path) if f.endswith(".parquet")]) > 10
    plan = found._jdf.queryExecution().toString()
    assert "PushedFilters: [Or(" in plan
    assert find_bills(spark, path, []).count() == 0
