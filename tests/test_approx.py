"""The approximate queries against exact counts, at the error bounds they promise."""

import math
import os
from collections import defaultdict

import pytest

from tests.helpers import duckdb_over
from tillwise.plans import marts, reports
from tillwise.plans.sql import shared_ctes

FOLDERS = ["sf0.01", "odd"]


def exact(base: str, select: str) -> list[tuple]:
    return duckdb_over(base).sql(f"WITH {shared_ctes().strip()}\n{select}").fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_bills_within_five_percent(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    truth = {(s, d): n for s, d, n in exact(
        base, "SELECT site_id, date, COUNT(DISTINCT bill_number) FROM staged GROUP BY ALL")}
    got = {(r.site_id, r.date): r.est_bills for r in reports.approx_daily_bills(spark, base).collect()}
    assert set(got) == set(truth)
    assert all(v >= 1 for v in got.values())
    close = sum(abs(got[k] - truth[k]) <= 0.05 * truth[k] for k in truth)
    assert close >= 0.95 * len(truth)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_items_support(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    counts = exact(base, "SELECT site_id, item_desc, COUNT(*) FROM staged GROUP BY ALL")
    totals = defaultdict(int)
    for site, _, n in counts:
        totals[site] += n
    share = {(s, i): n / totals[s] for s, i, n in counts}
    lines = {(s, i): n for s, i, n in counts}
    got = {(r.site_id, r.item_name): r.est_lines for r in reports.approx_top_items(spark, base).collect()}
    assert {k for k, v in share.items() if v >= 0.01} <= set(got)
    assert all(share.get(k, 0) >= 0.005 for k in got)
    assert all(abs(v - lines[k]) <= 0.005 * totals[k[0]] for k, v in got.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_slot_demand_rank_error(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    rows = exact(base, """
        SELECT site_id, CAST(dayofweek(date) AS INTEGER),
               printf('%02d:%02d:%02d', slot_s // 3600, (slot_s % 3600) // 60, slot_s % 60),
               list(bills ORDER BY bills)
        FROM slot_counts GROUP BY ALL""")
    truth = {(s, w, t): v for s, w, t, v in rows}
    got = {(r.site_id, r.day_of_week, r.slot_start): r for r in marts.approx_slot_demand(spark, base).collect()}
    assert set(got) == set(truth)
    for key, values in truth.items():
        r, n = got[key], len(values)
        assert math.isclose(r.avg_bills, sum(values) / n, rel_tol=1e-9)
        lo = sum(v < r.p75_bills for v in values) + 1
        hi = sum(v <= r.p75_bills for v in values)
        target = 0.75 * n
        assert hi >= lo and (lo - 1 - 0.01 * n <= target <= hi + 0.01 * n), (key, values, r.p75_bills)
        assert r.min_staff == max(1, math.ceil(r.p75_bills / 4))


def test_bill_value_quantiles_within_one_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    values = defaultdict(list)
    for site, date, value in exact(base, "SELECT site_id, date, COALESCE(SUM(total), 0) FROM staged GROUP BY site_id, date, bill_number"):
        values[site].append((date, value))
    rows = reports.bill_value_quantiles(spark, base).collect()
    assert len(rows) == 7 * 4 * len(values)
    for r in rows:
        period = [v for d, v in values[r["site_id"]] if r["first_date"] <= d <= r["last_date"]]
        below = sum(v < r["bill_value"] - 1e-6 for v in period)
        reached = sum(v <= r["bill_value"] + 1e-6 for v in period)
        assert r["bills"] == len(period)
        assert 100 * below <= (r["percent"] + 1) * len(period) and 100 * reached >= (r["percent"] - 1) * len(period)
