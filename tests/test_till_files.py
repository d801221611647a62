"""Till files, item ids over time, and plans: small cases made up for the tests."""

import datetime as dt

import pytest

from tillwise.operators import items, menu
from tillwise.sources.till_files import read_till_files

ROW = '1,2024-01-02,B1,"Tea, ""iced""\nlarge",09:30:00,2,3.5,0.1,,6.9,""\n'
HEADER = "site_id,Date,Bill Number ,Item Desc,Time,Quantity,Rate,Tax,Discount,Total,Category\n"


def write(folder, **files):
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def test_files_may_order_columns_differently(spark, tmp_path):
    other = "Category, Total ,Discount,Tax,Rate,Quantity,Time,Item Desc,Bill Number,Date,site_id\nHOT,4,0,0,4,1,,Soup,B2,2024-01-03,1\n"
    rows = read_till_files(spark, write(tmp_path, a=HEADER + ROW, b=other)).orderBy("bill_number").collect()
    assert rows[0]["item_desc"] == 'Tea, "iced"\nlarge'
    assert rows[0]["category"] == "" and rows[0]["discount"] is None
    assert rows[1].asDict() == {"site_id": 1, "date": dt.date(2024, 1, 3), "bill_number": "B2", "item_desc": "Soup",
                                "transaction_time": None, "quantity": 1, "rate": 4.0, "tax": 0.0, "discount": 0.0,
                                "total": 4.0, "category": "HOT"}


def test_missing_header_is_named(spark, tmp_path):
    with pytest.raises(ValueError, match="'Tax'"):
        read_till_files(spark, write(tmp_path, a=HEADER.replace("Tax,", "") + "1,2024-01-02,B1,Tea,,1,1,0,1,\n"))


def test_known_items_keep_their_id(spark):
    promos = spark.createDataFrame([("TEA", "1+1", 2.0)], "item_name string, promotion_type string, stock_multiplier double")
    schema = "item_desc string, category string"
    first = spark.createDataFrame([("TEA", "HOT"), ("SOUP", "FOOD")], schema)
    empty = spark.createDataFrame([], "item_id string, item_name string")
    stored = items.refresh_item_dimension(empty, first, promos)
    later = first.union(spark.createDataFrame([("APPLE PIE", None), ("BUN", "FOOD")], schema))
    again = items.refresh_item_dimension(stored, later, promos)
    ids = {r["item_name"]: (r["item_id"], r["is_new"]) for r in again.collect()}
    assert ids == {"SOUP": ("ITM001", False), "TEA": ("ITM002", False), "APPLE PIE": ("ITM003", True), "BUN": ("ITM004", True)}


def test_pairs_count_bills_not_lines(spark):
    lines = spark.createDataFrame(
        [(1, "B1", "TEA", 1), (1, "B1", "TEA", 1), (1, "B1", "BUN", 1), (2, "B1", "TEA", 1), (2, "B1", "BUN", -1), (1, "B2", "PIE", 0)],
        "site_id long, bill_number string, item_desc string, quantity int")
    pairs = menu.items_bought_together(menu.baskets(lines)).collect()
    assert [tuple(r) for r in pairs] == [("BUN", "TEA", 1, 1, 2, 1.0)]
