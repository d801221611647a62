"""Plan files written as CSV read back exactly, and a missing plan is reported."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tests.helpers import as_bag
from tillwise.operators.roster import expand_schedule
from tillwise.plans import purchasing
from tillwise.sources.plan_files import read_plan, write_plan


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_purchase_order_round_trip(spark, data_dir):
    order = purchasing.purchase_order(spark, os.path.join(data_dir, "sf0.001"))
    path = os.path.join(_scratch(), "order")
    write_plan(order, "order", path)
    back = read_plan(spark, "order", path)
    assert back.count() > 0
    assert as_bag(back.select(*order.columns).collect()) == as_bag(order.collect())


def test_missing_plan(spark):
    path = os.path.join(_scratch(), "never_written")
    assert read_plan(spark, "schedule", path, missing_ok=True) is None
    with pytest.raises(AnalysisException):
        read_plan(spark, "schedule", path)


def test_any_text_survives_the_file(spark):
    """Made up for the test: what a spreadsheet may leave in a staff id."""
    texts = ["", " ", "a,b", 'say "hi"', "two\nlines", "back\\slash", "\ttab ", None, "null"]
    path = os.path.join(_scratch(), "odd")
    plan = spark.createDataFrame([(t, None, i) for i, t in enumerate(texts)], "staff_id string, date date, slot_pos int")
    write_plan(plan.withColumn("site_id", F.lit(1).cast("long")), "schedule", path)
    back = {r["slot_pos"]: r["staff_id"] for r in read_plan(spark, "schedule", path).collect()}
    assert back == dict(enumerate(texts))
