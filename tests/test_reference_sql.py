"""Each job against its DuckDB reference SQL, on the smallest sample and on the odd tables."""

import os

import pytest

from tests.helpers import as_bag, duckdb_over
from tillwise.plans import ingest, marts, purchasing, reports, staffing, streams
from tillwise.plans.sql import available, reference_sql

MODULES = (marts, reports, purchasing, staffing, ingest, streams)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


NAMES = [n for n in available() if job(n) is not None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"{folder} not present")
    expected = duckdb_over(base).sql(reference_sql(name)).fetchall()
    got = job(name)(spark, base).collect()
    assert as_bag(got) == as_bag(expected)


def test_every_reference_sql_has_a_job():
    orphans = [n for n in available() if job(n) is None and n != "excluded_reasons"]
    assert orphans == []


def test_excluded_reasons_match(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    expected = duckdb_over(base).sql(reference_sql("excluded_reasons")).fetchall()
    got = purchasing.excluded_ingredients(spark, base).drop("detail").collect()
    assert as_bag(got) == as_bag(expected) and len(got) > 0
