"""Staffing and ingredient demand that is kept up to date as sales lines arrive.

Both marts summarise counts per date: distinct bills per slot, and units sold per item. These
counts are taken in one pass over the lines and stored in one table, partitioned by date. When lines arrive, only their dates are counted again,
from all lines of those dates, so late and repeated lines count right and a run that was
stopped can simply run again. The marts follow from the counts, without reading other lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators import demand
from tillwise.sources.storage import materialize, table_location, write_table

COUNTS = ("live_daily_counts",)
SLOT_MART, INGREDIENT_MART = "ref_demand_by_slot", "ref_ingredient_demand_weekly"
KEYS = ("mart", "site_id", "day_of_week", "slot_start", "ingredient_id")


@dataclass
class Menu:
    """What turns items sold into ingredients used."""

    items: DataFrame
    recipes: DataFrame
    ingredients: DataFrame


def _write_counts(lines: DataFrame, mode: str) -> None:
    (demand.daily_counts(lines).hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy("date").parquet(table_location(lines.sparkSession, *COUNTS)))


def _marts(lines: DataFrame, menu: Menu) -> dict[str, DataFrame]:
    """Both marts from the stored counts; ``lines`` only lends its session."""
    counts = lines.sparkSession.read.parquet(table_location(lines.sparkSession, *COUNTS))
    bills, units = counts.where("bills IS NOT NULL"), counts.where("bills IS NULL")
    usage = demand.weekly_usage(demand.weekly_item_sales(units), menu.items, menu.recipes)
    return {SLOT_MART: demand.demand_of_slots(bills), INGREDIENT_MART: demand.ingredient_demand_weekly(usage, menu.ingredients)}


def _in_one(marts: dict[str, DataFrame]) -> DataFrame:
    slots = marts[SLOT_MART].select(
        F.lit(SLOT_MART).alias("mart"), "site_id", "day_of_week", "slot_start", F.lit(None).cast("string").alias("ingredient_id"),
        F.col("avg_bills").alias("avg_demand"), F.col("p75_bills").alias("p75_demand"))
    return slots.union(marts[INGREDIENT_MART].select(
        F.lit(INGREDIENT_MART), "site_id", F.lit(None), F.lit(None), "ingredient_id", "avg_weekly_units", "p75_weekly_units"))


def start_demand_marts(lines: DataFrame, menu: Menu) -> None:
    """Count all staged ``lines`` and write both marts, as ``live_<mart>``."""
    _write_counts(lines, "static")
    for name, mart in _marts(lines, menu).items():
        write_table(mart, f"live_{name}")


def refresh_demand_marts(lines: DataFrame, arrived: DataFrame, menu: Menu) -> DataFrame:
    """Bring both marts up to date after the staged lines ``arrived``, which ``lines`` hold as well.

    Returns every row of the refreshed marts with its values before. If nothing arrived, nothing
    is counted or written.
    """
    spark = lines.sparkSession
    stored = {name: spark.read.parquet(table_location(spark, f"live_{name}")) for name in (SLOT_MART, INGREDIENT_MART)}
    before = materialize(_in_one(stored))
    if not arrived.isEmpty():
        dates = arrived.select("date").distinct()
        _write_counts(lines.join(F.broadcast(dates), "date", "left_semi"), "dynamic")  # at most the dates of the history
        stored = {name: write_table(mart, f"live_{name}") for name, mart in _marts(lines, menu).items()}
    same = [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in KEYS]
    return _in_one(stored).alias("new").join(before.alias("old"), same, "left").select(
        "new.*", F.col("old.avg_demand").alias("old_avg"), F.col("old.p75_demand").alias("old_p75"))
