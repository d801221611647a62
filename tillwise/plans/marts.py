"""Star-schema and demand marts built from the source folder.

Each function takes ``(spark, base_dir)``: the folder holding the source tables
as ``<name>.parquet``. Jobs that own a mart write it to the warehouse and return
a scan of the written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.text import clean_text
from tillwise.operators import demand, fact_ids, items, staging
from tillwise.operators.joins import broadcast_if_small
from tillwise.sources.storage import materialize, table_location, write_table
from tillwise.sources.tables import read_table, spread

_SALES_COLUMNS = ("site_id", "date", "bill_number", "item_desc", "transaction_time",
                  "quantity", "rate", "tax", "discount", "total", "category")


def staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned sales lines with parsed times, straight from the source table."""
    return staging.staged_lines(spread(read_table(spark, base_dir, "pos_lines", _SALES_COLUMNS)))


def item_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chain's item dimension, checkpointed so later joins can broadcast it after a size check."""
    # Few texts occur on many lines, so they are counted before they are cleaned.
    texts = read_table(spark, base_dir, "pos_lines", ("item_desc", "category")).groupBy("item_desc", "category").agg(F.count(F.lit(1)).alias("times"))
    lines = texts.withColumns({c: clean_text(c) for c in ("item_desc", "category")})
    promos = read_table(spark, base_dir, "menu_promotions")
    return materialize(items.build_item_dimension(lines, broadcast_if_small(promos)))


def stage_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_transactions(read_table(spark, base_dir, "pos_lines", _SALES_COLUMNS))


def quarantine_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write unusable lines with their reason to ``quarantine`` and return them.

    The remaining lines go on unchanged, in table ``accepted_lines``.
    """
    bad, clean = staging.split_quarantine(read_table(spark, base_dir, "pos_lines"))
    write_table(clean, "accepted_lines")
    return write_table(bad, "quarantine")


def build_item_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_table(item_dimension(spark, base_dir), "dim_items")


def flagged_promo_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of the dimension that a promotion flags, to check that the flags landed."""
    return item_dimension(spark, base_dir).where(F.col("promotion_type").isNotNull())


def build_transaction_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    dim = broadcast_if_small(item_dimension(spark, base_dir))
    fact = items.build_transaction_fact(staged(spark, base_dir), dim, unique_names=True)
    return write_table(fact, "fact_transactions", partition_by=("date",))


def start_transaction_fact(lines: DataFrame) -> DataFrame:
    """Number staged ``lines`` as table ``fact_by_order``, which later batches can extend."""
    spark = lines.sparkSession
    fact_ids.first_ids(lines).write.mode("overwrite").partitionBy("date", "batch").parquet(table_location(spark, "fact_by_order"))
    return spark.read.parquet(table_location(spark, "fact_by_order"))


def extend_transaction_fact(lines: DataFrame, batch: int = 1) -> DataFrame:
    """Add staged ``lines`` to table ``fact_by_order``; stored lines keep their ids, and ids keep the sales order.

    Returns the whole table. Running a batch again replaces what it added before.
    """
    path = table_location(lines.sparkSession, "fact_by_order")
    stored = lines.sparkSession.read.parquet(path)
    added = fact_ids.later_ids(stored.where(F.col("batch") < batch), lines, batch)
    (_by_date(added).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch").parquet(path))
    return lines.sparkSession.read.schema(stored.schema).parquet(path)


def _by_date(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", "date")


def slot_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff demand per site, weekday and slot, checkpointed (not written as a table).

    It is small (sites x 7 x 31 rows) and read by several staffing jobs. Cutting
    its lineage also keeps predicates that joins infer on its keys from being
    pushed down to every sales line, where they would parse each clock time again.
    """
    return materialize(demand.demand_by_slot(staged(spark, base_dir)))


def slot_demand_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_table(slot_demand(spark, base_dir), "ref_demand_by_slot")


def demand_backtest(spark: SparkSession, base_dir: str, split: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Staff demand estimated from the sales before ``split``, tested on the sales since."""
    lines = staged(spark, base_dir)
    planned = materialize(demand.demand_by_slot(lines.where(F.col("date") < F.lit(split))))
    return demand.demand_backtest(planned, lines.where(F.col("date") >= F.lit(split)))


def refresh_item_dimension(spark: SparkSession, base_dir: str, stored: DataFrame) -> DataFrame:
    """Add newly sold items to a ``stored`` dimension and write the result as ``item_dimension_refreshed``.

    That table can be the next run's ``stored``: the result is complete before it is written.
    """
    lines = staged(spark, base_dir).select("item_desc", "category")
    fresh = items.refresh_item_dimension(stored, lines, read_table(spark, base_dir, "menu_promotions"))
    return write_table(materialize(fresh), "item_dimension_refreshed")


def approx_slot_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.approx_demand_by_slot(staged(spark, base_dir))


def ingredient_demand(spark: SparkSession, base_dir: str, dim: DataFrame | None = None) -> DataFrame:
    """Weekly ingredient demand per site and ingredient (not written); ``dim`` saves building the item dimension."""
    dim = broadcast_if_small(dim or item_dimension(spark, base_dir))
    recipes = broadcast_if_small(read_table(spark, base_dir, "recipe_lines"))
    ingredients = broadcast_if_small(read_table(spark, base_dir, "ingredients"))
    usage = demand.weekly_usage(demand.weekly_item_sales(staged(spark, base_dir)), dim, recipes)
    return demand.ingredient_demand_weekly(usage, ingredients)


def weekly_ingredient_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_table(ingredient_demand(spark, base_dir), "ref_ingredient_demand_weekly")
