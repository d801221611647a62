"""The daily bill forecast: right counts, no look into the future, and better than last week's figures."""

import datetime as dt
import os

import pytest

from tests.helpers import duckdb_over
from tillwise.operators.forecast import forecast_daily_bills
from tillwise.plans import reports
from tillwise.plans.sql import shared_ctes

FIRST = dt.date(2025, 1, 6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_are_exact_and_the_forecast_beats_last_week(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    bills = {(s, d): n for s, d, n in duckdb_over(base).sql(
        f"WITH {shared_ctes().strip()}\nSELECT site_id, date, COUNT(DISTINCT bill_number) FROM staged GROUP BY ALL").fetchall()}
    rows = reports.forecast_daily_bills(spark, base).collect()
    sites = {s for s, d in bills if d < FIRST}
    assert {(r.site_id, r.date) for r in rows} == {(s, FIRST + dt.timedelta(i)) for s in sites for i in range(168)}
    assert len(rows) == 168 * len(sites)
    assert all(r.bills == bills.get((r.site_id, r.date), 0) and r.forecast >= 0 for r in rows)
    last_week = lambda r: r.date - dt.timedelta(7 * ((r.date - FIRST).days % 14 // 7 + 1))
    missed = sum(abs(r.forecast - r.bills) for r in rows)
    plain = sum(abs(bills.get((r.site_id, last_week(r)), 0) - r.bills) for r in rows)
    assert missed <= 0.9 * plain


def forecast(spark, counts, **options):
    daily = spark.createDataFrame([(1, d, n) for d, n in counts.items()], "site_id long, date date, bills long")
    return {r.date: r.forecast for r in forecast_daily_bills(daily, FIRST, **options).collect()}


def test_steady_growth_and_weekdays_are_continued_exactly(spark):
    day = lambda i: FIRST + dt.timedelta(i)
    usual = lambda i: 20 + 2 * (i // 7)
    got = forecast(spark, {day(i): usual(i) for i in range(-56, 0)}, weeks=8)
    assert got == pytest.approx({day(i): usual(i) for i in range(14)})
    weekend = forecast(spark, {day(i): 30 if i % 7 >= 5 else 10 for i in range(-56, 0)}, weeks=8)
    assert weekend == pytest.approx({day(i): 30 if i % 7 >= 5 else 10 for i in range(14)})


def test_later_sales_change_no_earlier_forecast(spark):
    day = lambda i: FIRST + dt.timedelta(i)
    counts = {day(i): 10 + i % 5 for i in range(-90, 28)}
    before = forecast(spark, counts, fortnights=2)
    after = forecast(spark, counts | {day(i): 500 for i in range(14, 28)}, fortnights=2)
    assert after == before
    assert forecast(spark, counts | {day(3): 500}, fortnights=2)[day(14)] > before[day(14)]


def test_new_silent_and_unknown_sites(spark):
    day = lambda i: FIRST + dt.timedelta(i)
    opened = forecast(spark, {day(-2): 8, day(-1): 12})
    assert opened[day(5)] == 8 and opened[day(6)] == 12 and opened[day(0)] == 10  # no such weekday yet: the mean
    assert set(forecast(spark, {day(-300): 9}).values()) == {0.0}
    assert forecast(spark, {day(1): 9}) == {}
