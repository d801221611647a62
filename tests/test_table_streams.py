"""Streams over a stored table, which may be one file or a folder of part files."""

import datetime as dt

import pytest

from tests.helpers import as_bag
from tillwise.plans import streams
from tillwise.sources.schemas import POS_LINES


@pytest.fixture(params=["file", "folder"])
def base(request, spark, tmp_path):
    """Made up for the test: three lines of one bill day, with two hours between them."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POS_LINES.fields)
    rows = [(1, dt.date(2024, 1, 5), bill, " tea", time, 1, 2.5, 0.0, 0.0, 2.5, "hot", None)
            for bill, time in (("b1", "10:05:00"), ("B1 ", "10:10:00"), ("b2", "12:40:00"))]
    lines = spark.createDataFrame(rows, columns).repartition(3 if request.param == "folder" else 1)
    folder = tmp_path / ("pos_lines.parquet" if request.param == "folder" else "written")
    lines.write.parquet(str(folder))
    if request.param == "file":
        (tmp_path / "pos_lines.parquet").write_bytes(next(folder.glob("part-*")).read_bytes())
    return str(tmp_path)


def test_silent_tills_of_a_stored_table(spark, base):
    found = streams.silent_till_alerts(spark, base).drop("site_id", "date").collect()
    assert as_bag(found) == as_bag([("10:30", "12:30", 4), ("13:00", "01:00", 24)])


def test_daily_revenue_of_a_stored_table(spark, base):
    assert as_bag(streams.streaming_daily_revenue(spark, base).collect()) == [(1, dt.date(2024, 1, 5), 7.5, 2, 3)]


def test_raw_ingest_of_a_stored_table(spark, base):
    found = streams.streaming_pos_ingest(spark, base).select("bill_number", "item_desc", "date").collect()
    assert as_bag(found) == as_bag([(b, "TEA", dt.date(2024, 1, 5)) for b in ("B1", "B1", "B2")])


def test_slot_bills_of_a_stored_table(spark, base):
    found = streams.streaming_slot_bills(spark, base).select("slot_start", "bills").collect()
    assert as_bag(found) == [("10:00:00", 1), ("12:30:00", 1)]
