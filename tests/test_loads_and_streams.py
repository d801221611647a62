"""Raw loads rerun safely; streaming jobs survive a restart and equal the batch result."""

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import as_bag
from tillwise.operators.staging import staged_lines
from tillwise.plans import ingest, marts
from tillwise.sources import raw_store
from tillwise.sources.schemas import POS_LINES
from tillwise.sources.storage import table_location
from tillwise.streaming import jobs
from tillwise.streaming.sources import pos_export_stream
from tillwise.operators import demand


def _export_batches(data_dir: str, parts: int = 4) -> str:
    """Split the smallest sample into export files by exported_at, oldest first."""
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "pos_lines.parquet"))
    stamps = table.column("exported_at")
    lo, hi = pc.min(stamps).as_py(), pc.max(stamps).as_py()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = (hi - lo) / parts
    for i in range(parts):
        start, end = lo + step * i, (lo + step * (i + 1) if i < parts - 1 else None)
        mask = pc.greater_equal(stamps, start)
        if end is not None:
            mask = pc.and_(mask, pc.less(stamps, end))
        pq.write_table(table.filter(mask), os.path.join(folder, f"export-{i:03d}.parquet"))
    return folder


def test_incremental_append_is_idempotent(spark, data_dir):
    exports = raw_store.read_exports(spark, os.path.join(data_dir, "sf0.001", "pos_lines.parquet"))
    cutoff = exports.agg(F.percentile_approx("exported_at", 0.6)).first()[0]
    raw = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "raw")
    raw_store.replace_raw(raw_store.clean_exports(exports.where(F.col("exported_at") <= cutoff)), raw)
    batch = raw_store.clean_exports(exports.where(F.col("exported_at") > cutoff))
    first = raw_store.append_incremental(batch, raw, "b1").count()
    total = raw_store.read_raw(spark, raw).count()
    assert raw_store.append_incremental(batch, raw, "b1").count() == first
    assert raw_store.read_raw(spark, raw).count() == total
    marks = exports.where(F.col("exported_at") <= cutoff).groupBy("site_id").agg(F.max("date").alias("m"))
    expected = (exports.where(F.col("exported_at") > cutoff).join(marks, "site_id", "left")
                .where(F.col("m").isNull() | (F.col("date") > F.col("m"))).count())
    assert first == expected


def test_streams_survive_restart_and_match_batch(spark, data_dir):
    folder = _export_batches(data_dir)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = sorted(os.listdir(folder))
    stage = os.path.join(out, "landing")
    os.makedirs(stage)

    def run_until(n):
        for name in files[:n]:
            target = os.path.join(stage, name)
            if not os.path.exists(target):
                os.link(os.path.join(folder, name), target)
        stream = pos_export_stream(spark, stage, max_files_per_trigger=1)
        jobs.start_raw_ingest(stream, os.path.join(out, "raw"), os.path.join(out, "ck_raw")).awaitTermination()
        stream = pos_export_stream(spark, stage, max_files_per_trigger=1)
        jobs.start_live_figures(stream, jobs.slot_bill_counts, os.path.join(out, "slots"),
                                os.path.join(out, "ck_slots")).awaitTermination()

    run_until(2)
    run_until(2)          # a restart with nothing new changes nothing
    run_until(len(files))
    source = spark.read.parquet(os.path.join(data_dir, "sf0.001", "pos_lines.parquet"))
    raw = spark.read.parquet(os.path.join(out, "raw"))
    assert raw.count() == source.count()
    batch = (demand.bills_per_slot(staged_lines(source))
             .select("site_id", "date", F.format_string("%02d:%02d:00", (F.col("slot_s") / 3600).cast("int"),
                                                         (F.col("slot_s") % 3600 / 60).cast("int")).alias("slot_start"),
                     "bills"))
    live = jobs.latest_per_key(spark.read.parquet(os.path.join(out, "slots")), ["site_id", "date", "slot_start"])
    assert as_bag(live.collect()) == as_bag(batch.collect())


def test_late_and_future_dated_rows_count(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(out, "landing")
    # Made up for the test: a mistyped date far ahead, then ordinary rows, then one months late.
    days = ["2024-06-01", "2031-01-01", "2024-06-03", "2024-02-01", "2024-06-01"]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POS_LINES.fields)
    for i, day in enumerate(days):
        row = {"site_id": 1, "date": dt.date.fromisoformat(day), "bill_number": f"B{i}", "total": 10.0 + i}
        spark.createDataFrame([tuple(row.get(f.name) for f in POS_LINES.fields)], columns).coalesce(1).write.mode("append").parquet(landing)
        stream = pos_export_stream(spark, landing, max_files_per_trigger=1)
        jobs.start_live_figures(stream, jobs.daily_revenue, os.path.join(out, "log"), os.path.join(out, "ck")).awaitTermination()
    live = jobs.latest_per_key(spark.read.parquet(os.path.join(out, "log")), ["site_id", "date"])
    found = {str(r["date"]): (float(r["revenue"]), r["bills"], r["lines"]) for r in live.collect()}
    assert found == {"2024-06-01": (24.0, 2, 2), "2031-01-01": (11.0, 1, 1), "2024-06-03": (12.0, 1, 1), "2024-02-01": (13.0, 1, 1)}


def test_load_reports_are_stored(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    stored = ingest.ingest_pos_exports(spark, source)
    report = spark.read.parquet(table_location(spark, "raw_load_report"))
    assert report.agg(F.sum("rows")).first()[0] == stored.count()
    appended = ingest.incremental_pos_load(spark, source)
    per_site = spark.read.parquet(table_location(spark, "rows_appended"))
    assert per_site.agg(F.sum("rows_appended")).first()[0] == appended.count()
    bad = marts.quarantine_bad_lines(spark, source)
    clean = spark.read.parquet(table_location(spark, "accepted_lines"))
    assert bad.count() + clean.count() == spark.read.parquet(os.path.join(source, "pos_lines.parquet")).count()
