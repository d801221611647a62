import pytest
from pyspark.sql import functions as F

from tillwise.functions.keys import surrogate_key
from tillwise.functions.text import clean_text, like_any
from tillwise.functions.timeofday import (
    format_hm, parse_time, slot_end_hm, slot_pos, slot_start_seconds, slot_timestamp, time_failed,
)

TIME_CASES = [
    ("9:05", "09:05:00", False),
    (" 10:00:00 ", "10:00:00", False),
    ("1900-01-01 10:11:12", "10:11:12", False),
    ("09:05:07.25", "09:05:07", False),
    ("25:00:00", None, True),
    ("7:30 PM", None, True),
    ("07:30:00 PM", None, True),
    ("24:00:00", None, True),
    ("10", None, True),
    ("abc", None, True),
    ("", None, True),
    ("--:--", None, True),
    (None, None, False),
]


def test_parse_time_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TIME_CASES], "t string")
    secs = parse_time("t")
    out = df.select("t", F.date_format(F.timestamp_seconds(secs), "HH:mm:ss").alias("hms"),
                    time_failed("t", secs).alias("failed")).collect()
    got = {r["t"]: (r["hms"], r["failed"]) for r in out}
    for text, hms, failed in TIME_CASES:
        assert got[text] == (hms, failed), text


def test_clean_text_trims_unicode_space_only_at_edges(spark):
    # made-up item names with tabs, newlines and no-break spaces around them
    rows = [(" \tflat white\n",), (" crème brûlée ",), ("2+1  croissant deal",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(clean_text("s")).collect()]
    assert got == ["FLAT WHITE", "CRÈME BRÛLÉE", "2+1  CROISSANT DEAL", None]


def test_like_any_treats_plus_literally(spark):
    df = spark.createDataFrame([("2+1 CROISSANT DEAL",), ("21 CROISSANT",), ("3+2 BOX",)], "s string")
    got = [r[0] for r in df.where(like_any("s", ["%2+1%"])).collect()]
    assert got == ["2+1 CROISSANT DEAL"]


def test_like_any_treats_backslashes_literally(spark):
    df = spark.createDataFrame([("A\\B",), ("AB",), ("A%B",)], "s string")
    assert [r[0] for r in df.where(like_any("s", ["%A\\B%"])).collect()] == ["A\\B"]


def test_surrogate_key_widens(spark):
    df = spark.createDataFrame([(7,), (999,), (1000,)], "n int")
    assert [r[0] for r in df.select(surrogate_key("ITM", 3, F.col("n"))).collect()] == ["ITM007", "ITM999", "ITM1000"]


@pytest.mark.parametrize("pos,start,end", [(0, "10:00", "10:30"), (27, "23:30", "00:00"), (29, "00:30", "01:00")])
def test_slot_grid(spark, pos, start, end):
    row = spark.range(1).select(format_hm(slot_start_seconds(F.lit(pos))).alias("s"),
                                slot_end_hm(F.lit(pos)).alias("e"),
                                slot_pos(slot_start_seconds(F.lit(pos))).alias("p")).first()
    assert (row["s"], row["e"], row["p"]) == (start, end, pos)


def test_one_am_is_off_grid(spark):
    assert spark.range(1).select(slot_pos(F.lit(3600))).first()[0] == 30


def test_times_before_opening_fall_on_next_day(spark):
    row = spark.range(1).select(
        slot_timestamp(F.lit("2024-01-01").cast("date"), F.lit(22 * 3600)).alias("a"),
        slot_timestamp(F.lit("2024-01-01").cast("date"), F.lit(3600)).alias("b")).first()
    assert str(row["a"]) == "2024-01-01 22:00:00" and str(row["b"]) == "2024-01-02 01:00:00"
