"""Weekly purchasing job and its reports, per site."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import purchasing
from tillwise.operators.joins import broadcast_if_small
from tillwise.plans.marts import ingredient_demand, item_dimension, staged
from tillwise.sources.plan_files import write_plan
from tillwise.sources.storage import materialize, table_location
from tillwise.sources.tables import read_table


def checked_order(spark: SparkSession, base_dir: str, dim: DataFrame | None = None) -> DataFrame:
    """Weekly demand with stock inputs, pre-check and pack counts (one row per site-ingredient)."""
    inputs = purchasing.stock_inputs(
        ingredient_demand(spark, base_dir, dim),
        read_table(spark, base_dir, "stock_capacity"),
        read_table(spark, base_dir, "stock_counts"),
    )
    return purchasing.order_quantities(inputs)


def order_lines(spark: SparkSession, base_dir: str, dim: DataFrame | None = None) -> DataFrame:
    return purchasing.purchase_order(checked_order(spark, base_dir, dim))


def purchase_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each site's order as CSV with a header (one folder per site) and return it."""
    order = materialize(order_lines(spark, base_dir))
    path = table_location(spark, "purchase_order")
    write_plan(order, "order", path)
    return order


def excluded_ingredients(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchasing.excluded_ingredients(checked_order(spark, base_dir))


def capacity_by_ingredient(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchasing.capacity_by_ingredient(read_table(spark, base_dir, "stock_capacity"))


def storage_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchasing.storage_utilisation(order_lines(spark, base_dir),
                                          read_table(spark, base_dir, "stock_capacity"))


def order_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    checked = materialize(checked_order(spark, base_dir))
    return purchasing.order_kpis(purchasing.purchase_order(checked),
                                 purchasing.excluded_ingredients(checked))


def named_order(spark: SparkSession, base_dir: str) -> DataFrame:
    suppliers = broadcast_if_small(read_table(spark, base_dir, "stock_suppliers"))
    return purchasing.with_supplier_names(order_lines(spark, base_dir), suppliers)


def spend_by_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchasing.spend_by_supplier(named_order(spark, base_dir))


def supplier_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchasing.supplier_concentration(named_order(spark, base_dir))


def ingredient_category(spark: SparkSession, base_dir: str, dim: DataFrame | None = None) -> DataFrame:
    items = (dim or item_dimension(spark, base_dir)).select("item_id", "category")
    return purchasing.ingredient_category(read_table(spark, base_dir, "recipe_lines"),
                                          broadcast_if_small(items))


def spend_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    dim = item_dimension(spark, base_dir)
    return purchasing.spend_by_category(order_lines(spark, base_dir, dim),
                                        ingredient_category(spark, base_dir, dim))


def order_with_lead_times(spark: SparkSession, base_dir: str,
                          delivery: dt.date = dt.date(2025, 7, 7)) -> DataFrame:
    """The weekly order with the latest date to place each line for a delivery on ``delivery``."""
    return purchasing.with_latest_order_date(order_lines(spark, base_dir),
                                             read_table(spark, base_dir, "stock_suppliers"), delivery)


def stockout_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchasing.stockout_alerts(ingredient_demand(spark, base_dir), read_table(spark, base_dir, "stock_counts"),
                                      read_table(spark, base_dir, "stock_suppliers"))


def order_within_budget(spark: SparkSession, base_dir: str, budgets: DataFrame | None = None) -> DataFrame:
    """Write the part of each site's order that its budget pays for as CSV with a header, and return it.

    ``budgets`` has ``site_id, budget``; by default a site may spend half the cost of its full order.
    """
    dim = item_dimension(spark, base_dir)
    revenue = purchasing.ingredient_revenue(staged(spark, base_dir), broadcast_if_small(dim),
                                            read_table(spark, base_dir, "recipe_lines"))
    funded = materialize(purchasing.order_within_budget(checked_order(spark, base_dir, dim), revenue, budgets))
    write_plan(funded, "funded_order", table_location(spark, "funded_order"))
    return funded
