"""Sales reports narrowed to a period and to menu categories, against the same report of only those lines."""

import datetime as dt
import os

import pytest

from tests.helpers import as_bag
from tillwise.operators import sales
from tillwise.plans import marts, reports

REPORTS = ["sales_kpis", "monthly_sales", "hourly_profile", "category_share", "top_items", "bill_summary"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_of_a_selection(spark, data_dir, name):
    base = os.path.join(data_dir, "odd")
    choice = dict(first_date=dt.date(2024, 3, 1), last_date=dt.date(2024, 8, 31), categories=("coffee ", "MISC"))
    lines = marts.staged(spark, base).where(
        "date BETWEEN '2024-03-01' AND '2024-08-31' AND (category IN ('COFFEE', 'MISC') OR category IS NULL)")
    got = getattr(reports, name)(spark, base, **choice).collect()
    assert got and as_bag(got) == as_bag(getattr(sales, name)(lines).collect())
    assert as_bag(got) != as_bag(getattr(reports, name)(spark, base).collect())
