"""Raw-table loads and the nightly mart rebuild."""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import demand, items, sales
from tillwise.operators.joins import broadcast_if_small
from tillwise.plans import marts
from tillwise.sources.storage import table_location, write_table
from tillwise.sources import raw_store
from tillwise.sources.till_files import read_till_files
from tillwise.sources.tables import read_table, table_path

DEFAULT_CUTOFF = dt.datetime(2025, 1, 1)


def ingest_pos_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full load: replace the raw table from the export files; returns the stored rows.

    The row count, date range and NULLs per column of each site go to table ``raw_load_report``.
    """
    exports = raw_store.read_exports(spark, table_path(base_dir, "pos_lines"))
    stored = raw_store.replace_raw(raw_store.clean_exports(exports), table_location(spark, "raw_transactions"))
    write_table(ingest_report(stored), "raw_load_report")
    return stored


def import_till_files(spark: SparkSession, path: str) -> DataFrame:
    """Replace table ``raw_till_files`` by the till files in folder ``path``; returns the stored rows."""
    cleaned = raw_store.clean_exports(read_till_files(spark, path))
    return raw_store.replace_raw(cleaned, table_location(spark, "raw_till_files"))


def ingest_report(stored: DataFrame) -> DataFrame:
    """Row count, date range and NULLs per column of what was loaded, per site."""
    return sales.load_profile(stored)


def incremental_pos_load(spark: SparkSession, base_dir: str,
                         cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Load exports up to ``cutoff`` in full, then append the later exports incrementally.

    Returns the rows the incremental run appended; only lines dated after their
    site's newest stored date qualify, so late lines are not stored. The number of
    rows appended per site goes to table ``rows_appended``.
    """
    exports = raw_store.read_exports(spark, table_path(base_dir, "pos_lines"))
    raw_path = table_location(spark, "raw_transactions_incremental")
    before = exports.where(F.col("exported_at") <= F.lit(cutoff))
    after = exports.where(F.col("exported_at") > F.lit(cutoff))
    raw_store.replace_raw(raw_store.clean_exports(before), raw_path)
    load_id = "after-" + cutoff.strftime("%Y%m%dT%H%M%S")
    appended = raw_store.append_incremental(raw_store.clean_exports(after), raw_path, load_id)
    write_table(raw_store.appended_per_site(appended), "rows_appended")
    return appended


def backfill_late_lines(spark: SparkSession, base_dir: str, raw_path: str) -> DataFrame:
    """Add the lines that date-based loads of the table at ``raw_path`` skipped because they came late.

    Afterwards the table equals a full load of the export. Returns the added rows; their number
    per site and date goes to table ``rows_backfilled``.
    """
    exports = raw_store.read_exports(spark, table_path(base_dir, "pos_lines"))
    added = raw_store.backfill(raw_store.clean_exports(exports), raw_path)
    write_table(added.groupBy("site_id", "date").agg(F.count(F.lit(1)).alias("rows_added")), "rows_backfilled")
    return added


MARTS = ("dim_items", "fact_transactions", "ref_demand_by_slot", "ref_ingredient_demand_weekly")


def rebuild_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the four marts from scratch into a new generation, then switch to it.

    Readers follow the ``_current`` pointer, so they see either the old four marts
    or the new four, never a mix. Staging stays a lazy plan that runs once, for the
    fact; both demand marts are counted from the new fact, whose texts are clean and whose
    times are parsed. The item dimension is checkpointed, since the fact joins it.
    """
    root = table_location(spark, "marts")
    generation = posixpath.join(root, f"gen-{uuid.uuid4().hex}")
    dim = marts.item_dimension(spark, base_dir)
    dim.write.mode("overwrite").parquet(posixpath.join(generation, "dim_items"))
    dim = broadcast_if_small(spark.read.parquet(posixpath.join(generation, "dim_items")))
    fact = items.build_transaction_fact(marts.staged(spark, base_dir), dim, unique_names=True)
    fact_path = posixpath.join(generation, "fact_transactions")
    fact.write.mode("overwrite").partitionBy("date").parquet(fact_path)
    lines = items.lines_of_fact(spark.read.schema(fact.schema).parquet(fact_path))
    demand.demand_by_slot(lines).write.mode("overwrite").parquet(
        posixpath.join(generation, "ref_demand_by_slot"))
    recipes = broadcast_if_small(read_table(spark, base_dir, "recipe_lines"))
    ingredients = broadcast_if_small(read_table(spark, base_dir, "ingredients"))
    by_id = dim.withColumn("item_name", F.col("item_id"))
    usage = demand.weekly_usage(demand.weekly_item_sales(lines), by_id, recipes)
    demand.ingredient_demand_weekly(usage, ingredients).write.mode("overwrite").parquet(
        posixpath.join(generation, "ref_ingredient_demand_weekly"))
    spark.createDataFrame([(generation,)], "generation string").write.mode("overwrite").json(
        posixpath.join(root, "_current"))
    counts = [spark.read.parquet(posixpath.join(generation, m)).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(m).alias("mart"), "row_count") for m in MARTS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def current_marts(spark: SparkSession) -> str:
    """Folder of the mart generation readers should use."""
    root = table_location(spark, "marts")
    return spark.read.json(posixpath.join(root, "_current")).first()["generation"]
