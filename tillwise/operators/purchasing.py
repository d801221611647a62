"""Weekly purchase order: fewest whole packs covering demand within storage and shelf life.

The order has no constraint linking two ingredients, so for positive pack costs
the optimal integer order is a closed form per (site, ingredient) row and the
whole model is a handful of column expressions. With p75 weekly demand d, stock
on hand k, pack size u, shelf life s and capacity c (all in double arithmetic):

    required  = ceil((1 + sigma) * d)
    shelf_max = floor(s / 7 * d)
    need      = required - k
    packs     = max(0, ceil(need / u))
    feasible  = k + packs * u <= min(c, shelf_max)

An infeasible row is excluded with its reason; the rest of the order stands.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.config import PURCHASING, PurchasingConfig
from tillwise.sources.schemas import MONEY

SHELF_LIFE, CAPACITY, NO_PACK = "Shelf life", "Capacity", "No feasible pack count"


def _cost_sum(col: str) -> F.Column:
    """Exact (decimal) sum of a money column, as double."""
    return F.sum(F.col(col).cast(T.DecimalType(20, 4))).cast("double")


def current_stock(counts: DataFrame) -> DataFrame:
    """Latest stock count per site and ingredient (ties to the larger value; NULL as 0)."""
    latest = F.max_by("current_stock", F.struct("counted_at", "current_stock"))
    return counts.groupBy("site_id", "ingredient_id").agg(
        F.coalesce(latest, F.lit(0.0)).alias("current_stock"))


def capacity_by_ingredient(capacity: DataFrame) -> DataFrame:
    """Total capacity and the distinct storage locations (code point order, ', ')."""
    return capacity.groupBy("site_id", "ingredient_id").agg(
        F.sum("max_quantity").alias("max_quantity"),
        F.array_join(F.array_sort(F.collect_set("location")), ", ").alias("locations"),
    )


def stock_inputs(demand: DataFrame, capacity: DataFrame, counts: DataFrame,
                 config: PurchasingConfig = PURCHASING) -> DataFrame:
    """Weekly demand with summed capacity (default 1e9) and stock on hand (default 0)."""
    cap = capacity.groupBy("site_id", "ingredient_id").agg(F.sum("max_quantity").alias("capacity"))
    keys = ["site_id", "ingredient_id"]
    return (
        demand.join(cap, keys, "left").join(current_stock(counts), keys, "left")
        .withColumns({
            "capacity": F.coalesce(F.col("capacity"), F.lit(config.default_capacity)),
            "current_stock": F.coalesce(F.col("current_stock"), F.lit(0.0)),
        })
    )


def order_quantities(inputs: DataFrame, config: PurchasingConfig = PURCHASING) -> DataFrame:
    """Pre-check and closed-form pack count; adds required, shelf_max, packs and ``reason``."""
    d, k = F.col("p75_weekly_units"), F.col("current_stock")
    u, c = F.col("purchase_unit_size"), F.col("capacity")
    required = F.ceil(F.lit(1.0 + config.safety_stock) * d).cast("double")
    shelf_max = F.floor(F.col("shelf_life_days") / F.lit(7) * d).cast("double")
    need = F.col("required") - k
    packs = F.greatest(F.lit(0), F.ceil(need / u)).cast("long")
    reason = (
        F.when(F.col("shelf_max") < need, F.lit(SHELF_LIFE))
        .when(c < need, F.lit(CAPACITY))
        .when(k + F.col("packs") * u > F.least(c, F.col("shelf_max")), F.lit(NO_PACK))
    )
    return (
        inputs.withColumns({"required": required, "shelf_max": shelf_max})
        .withColumn("packs", packs)
        .withColumn("reason", reason)
    )


def purchase_order(checked: DataFrame) -> DataFrame:
    """Order lines of the feasible rows; zero-pack lines are kept."""
    u = F.col("purchase_unit_size")
    return checked.where(F.col("reason").isNull()).select(
        "site_id", "ingredient_id", "ingredient_name", "supplier_id", "unit",
        F.col("p75_weekly_units").alias("p75_weekly_demand"), "current_stock",
        F.col("packs").alias("purchase_units"),
        (F.col("packs") * u).alias("total_qty_ordered"),
        (F.col("current_stock") + F.col("packs") * u).alias("stock_after_delivery"),
        (F.col("packs") * F.col("purchase_unit_cost")).alias("purchase_cost"),
    )


def excluded_ingredients(checked: DataFrame) -> DataFrame:
    """Rows left out of the order, with the reason and a readable detail."""
    detail = (
        F.when(F.col("reason") == SHELF_LIFE, F.format_string(
            "%s keeps %d days: at most %.0f %s may be held, but %.0f are needed",
            "ingredient_name", "shelf_life_days", "shelf_max", "unit", F.col("required") - F.col("current_stock")))
        .when(F.col("reason") == CAPACITY, F.format_string(
            "storage holds %.0f %s of %s, but %.0f are needed",
            "capacity", "unit", "ingredient_name", F.col("required") - F.col("current_stock")))
        .otherwise(F.format_string(
            "%d packs of %.0f %s would leave %.0f in stock, above the limit of %.0f",
            "packs", "purchase_unit_size", "unit",
            F.col("current_stock") + F.col("packs") * F.col("purchase_unit_size"),
            F.least("capacity", "shelf_max")))
    )
    return checked.where(F.col("reason").isNotNull()).select(
        "site_id", "ingredient_id", "ingredient_name", "reason", detail.alias("detail"))


def with_supplier_names(order: DataFrame, suppliers: DataFrame) -> DataFrame:
    """supplier_name from the suppliers table, else the id, else 'UNKNOWN'."""
    names = suppliers.select("supplier_id", F.col("supplier_name").alias("__name"))
    return order.join(names, "supplier_id", "left").withColumn(
        "supplier_name", F.coalesce("__name", "supplier_id", F.lit("UNKNOWN"))).drop("__name")


def storage_utilisation(order: DataFrame, capacity: DataFrame,
                        config: PurchasingConfig = PURCHASING) -> DataFrame:
    """Stock after delivery as a percent of listed capacity, banded ok, warning or overflow."""
    cap = capacity.groupBy("site_id", "ingredient_id").agg(F.sum("max_quantity").alias("capacity"))
    pct = F.col("stock_after_delivery") * 100 / F.col("capacity")
    return (
        order.join(cap, ["site_id", "ingredient_id"]).where(F.col("capacity") > 0)
        .select("site_id", "ingredient_id", "stock_after_delivery", "capacity",
                pct.alias("utilisation_pct"))
        .withColumn("band", F.when(F.col("utilisation_pct") > config.overflow_pct, "overflow")
                    .when(F.col("utilisation_pct") >= config.warning_pct, "warning").otherwise("ok"))
    )


def order_kpis(order: DataFrame, excluded: DataFrame) -> DataFrame:
    """Cost, ordered lines and suppliers, exclusions and ingredients tracked per site."""
    ordered = F.col("purchase_units") > 0
    lines = order.groupBy("site_id").agg(
        _cost_sum("purchase_cost").alias("total_cost"),
        F.count_if(ordered).cast("long").alias("order_lines"),
        F.count_distinct(F.when(ordered, F.col("supplier_id"))).alias("suppliers"),
        F.count(F.lit(1)).alias("kept"),
    )
    ex = excluded.groupBy("site_id").agg(F.count(F.lit(1)).alias("excluded"))
    return lines.join(ex, "site_id", "full").select(
        "site_id", F.coalesce("total_cost", F.lit(0.0)).alias("total_cost"),
        F.coalesce("order_lines", F.lit(0)).cast("long").alias("order_lines"),
        F.coalesce("suppliers", F.lit(0)).cast("long").alias("suppliers"),
        F.coalesce("excluded", F.lit(0)).cast("long").alias("excluded"),
        (F.coalesce("kept", F.lit(0)) + F.coalesce("excluded", F.lit(0))).cast("long").alias("tracked"),
    )


def spend_by_supplier(named_order: DataFrame) -> DataFrame:
    return named_order.groupBy("site_id", "supplier_name").agg(_cost_sum("purchase_cost").alias("cost"))


def supplier_concentration(named_order: DataFrame) -> DataFrame:
    """Largest supplier of each site's order (ties to the smallest name) and its cost share."""
    per = spend_by_supplier(named_order)
    best = per.groupBy("site_id").agg(
        F.min(F.struct((-F.col("cost")).alias("n"), F.col("supplier_name").alias("s"),
                       F.col("cost").alias("c"))).alias("b"),
        F.sum(F.col("cost").cast(T.DecimalType(30, 4))).cast("double").alias("total"))
    return best.select(
        "site_id", F.col("b.s").alias("supplier_name"), F.col("b.c").alias("cost"),
        F.coalesce(F.try_divide(F.col("b.c") * 100, F.col("total")), F.lit(0.0)).alias("share_pct"))


def ingredient_category(recipes: DataFrame, item_categories: DataFrame) -> DataFrame:
    """Menu category each ingredient mostly serves by count of recipe rows (NULL last, then MISC).

    ``item_categories`` is (item_id, category); recipe rows of unknown items count under NULL.
    """
    rows = recipes.join(item_categories, "item_id", "left")
    counts = rows.groupBy("ingredient_id", "category").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("ingredient_id").agg(
        F.min(F.struct((-F.col("n")).alias("k"), F.col("category").isNull().alias("z"),
                       F.col("category").alias("c"), F.col("n").alias("n"))).alias("b"))
    return best.select("ingredient_id", F.coalesce(F.col("b.c"), F.lit("MISC")).alias("category"),
                       F.col("b.n").alias("recipe_rows"))


def spend_by_category(order: DataFrame, categories: DataFrame) -> DataFrame:
    """Order cost per site and the category each ingredient mostly serves (MISC without recipes)."""
    cats = categories.select("ingredient_id", "category")
    return (order.join(cats, "ingredient_id", "left")
            .withColumn("category", F.coalesce("category", F.lit("MISC")))
            .groupBy("site_id", "category").agg(_cost_sum("purchase_cost").alias("cost")))


def with_latest_order_date(order: DataFrame, suppliers: DataFrame, delivery: dt.date) -> DataFrame:
    """Order lines with their supplier's lead time and the last day to order for ``delivery``.

    Lines without a known supplier stay, with NULL in the added columns.
    """
    known = suppliers.select("supplier_id", "supplier_name", "lead_time_days")
    return order.join(known, "supplier_id", "left").select(
        "site_id", "ingredient_id", "ingredient_name", "supplier_id", "supplier_name", "lead_time_days",
        F.date_sub(F.lit(delivery), F.col("lead_time_days")).alias("latest_order_date"),
        "unit", "p75_weekly_demand", "current_stock", "purchase_units", "total_qty_ordered",
        "stock_after_delivery", "purchase_cost")


def stockout_alerts(demand: DataFrame, counts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Ingredients whose stock, at average use, ends before a delivery ordered today arrives."""
    stock = F.coalesce("current_stock", F.lit(0.0))
    return (
        demand.where(F.col("avg_weekly_units") > 0)
        .join(suppliers.select("supplier_id", "supplier_name", "lead_time_days"), "supplier_id")
        .join(current_stock(counts), ["site_id", "ingredient_id"], "left")
        .withColumn("current_stock", stock)
        .withColumn("days_left", F.col("current_stock") * 7 / F.col("avg_weekly_units"))
        .where(F.col("days_left") < F.col("lead_time_days"))
        .select("site_id", "ingredient_id", "ingredient_name", "supplier_name", "current_stock",
                "avg_weekly_units", "days_left", "lead_time_days")
    )


def ingredient_revenue(staged: DataFrame, items: DataFrame, recipes: DataFrame) -> DataFrame:
    """Sales per site of all menu items that use an ingredient; repeated recipe rows count once."""
    sold = staged.groupBy("site_id", F.col("item_desc").alias("item_name")).agg(F.sum(F.col("total").cast(MONEY)).alias("total"))
    uses = recipes.select("item_id", "ingredient_id").distinct()
    return (sold.join(items.select("item_name", "item_id"), "item_name").join(uses, "item_id")
            .groupBy("site_id", "ingredient_id").agg(F.coalesce(F.sum("total"), F.lit(0)).alias("revenue")))


def order_within_budget(checked: DataFrame, revenue: DataFrame, budgets: DataFrame | None = None) -> DataFrame:
    """The packs of each site's order that its budget pays for, ingredients of most ``revenue`` first.

    An ingredient gets as many whole packs as the money left allows, and what remains goes to the
    next one. ``budgets`` has ``site_id, budget``; a site without one may spend half of what its
    full order costs. Money is counted in whole ten-thousandths, so that nothing is lost to rounding.
    One site's order is a list no longer than the catalogue of ingredients.
    """
    whole = lambda money: (F.col(money).cast(MONEY) * 10_000).cast("long")
    line = F.struct((-F.coalesce("revenue", F.lit(0))).alias("rank"), "ingredient_id", F.col("packs"),
                    whole("purchase_unit_cost").alias("cost"))
    sites = (checked.where(F.col("reason").isNull()).join(revenue, ["site_id", "ingredient_id"], "left")
             .groupBy("site_id").agg(F.array_sort(F.collect_list(line)).alias("lines"),
                                     F.sum(F.col("packs") * whole("purchase_unit_cost")).alias("full_cost")))
    half = F.call_function("div", F.col("full_cost"), F.lit(2))
    if budgets is None:
        sites = sites.withColumn("budget", half)
    else:
        sites = sites.join(budgets.select("site_id", whole("budget").alias("budget")), "site_id", "left").withColumn(
            "budget", F.coalesce("budget", half))

    def fund(state, x):
        payable = F.when(x["cost"] > 0, F.least(x["packs"], F.call_function("div", state["left"], x["cost"]))).otherwise(x["packs"])
        return F.struct((state["left"] - payable * x["cost"]).alias("left"), F.concat(state["funded"], F.array(payable)).alias("funded"))

    start = F.struct(F.col("budget").alias("left"), F.array().cast("array<bigint>").alias("funded"))
    funded = F.aggregate("lines", start, fund)["funded"]
    rows = sites.select("site_id", F.explode(F.arrays_zip("lines", funded.alias("funded"))).alias("row"))
    return rows.select(
        "site_id", "row.lines.ingredient_id", (-F.col("row.lines.rank")).cast("double").alias("revenue"),
        F.col("row.lines.packs").alias("purchase_units"), F.col("row.funded").alias("funded_units"),
        (F.col("row.funded") * F.col("row.lines.cost") / 10_000).alias("funded_cost"))
