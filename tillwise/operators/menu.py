"""Menu analysis: what each item earns after its ingredients, and which items sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators.staging import money_to_decimal

_EXACT = T.DecimalType(38, 6)


def item_sales(staged: DataFrame) -> DataFrame:
    """(item_name, units, net_sales) over all lines: refunds subtract, tax is left out."""
    net = F.col("quantity") * F.col("rate") - F.coalesce("discount", F.lit(0))
    return (money_to_decimal(staged).groupBy(F.col("item_desc").alias("item_name"))
            .agg(F.sum("quantity").alias("units"), F.sum(net.cast(_EXACT)).cast("double").alias("net_sales")))


def recipe_costs(recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """(item_id, recipe_cost): ingredient cost of one item; a repeated recipe row counts twice.

    Recipe rows of unknown ingredients, or of ones without a pack size, are ignored.
    """
    priced = ingredients.where(F.col("purchase_unit_size") > 0).select(
        "ingredient_id", "purchase_unit_cost", "purchase_unit_size")
    cost = F.col("quantity_per_item") * F.col("purchase_unit_cost") / F.col("purchase_unit_size")
    return recipes.join(priced, "ingredient_id").groupBy("item_id").agg(F.sum(cost).alias("recipe_cost"))


def item_margins(sold: DataFrame, items: DataFrame, costs: DataFrame) -> DataFrame:
    """Gross margin of every item with a recipe; promotions draw ``stock_multiplier`` times the recipe."""
    margin = F.col("net_sales") - F.col("units") * F.col("unit_cost")
    return (
        items.join(costs, "item_id").join(sold, "item_name")
        .withColumn("unit_cost", F.col("recipe_cost") * F.coalesce("stock_multiplier", F.lit(1.0)))
        .select("item_id", "item_name", "units", "net_sales", "unit_cost", margin.alias("margin"),
                F.try_divide(margin * 100, F.col("net_sales")).alias("margin_pct"))
    )


def baskets(staged: DataFrame) -> DataFrame:
    """(items, bills): how many bills hold exactly this sorted set of items, refunds left out.

    Most bills repeat a basket seen before, so all later steps read far fewer rows than
    there are bills. A basket is bounded by the menu.
    """
    return (staged.where(F.col("quantity") > 0)
            .groupBy("site_id", "bill_number").agg(F.array_sort(F.collect_set("item_desc")).alias("items"))
            .groupBy("items").agg(F.count(F.lit(1)).alias("bills")))


def items_bought_together(basket_counts: DataFrame) -> DataFrame:
    """Pairs of items on one bill, and their lift: how much more often than by chance.

    ``basket_counts`` comes from :func:`baskets` and is read three times: store it first.
    """
    single = (basket_counts.select(F.explode("items").alias("item"), "bills")
              .groupBy("item").agg(F.sum("bills").alias("n")))
    total = basket_counts.where(F.size("items") > 0).agg(F.sum("bills").alias("all_bills"))
    pairs = (
        basket_counts.where(F.size("items") > 1)
        .select(F.posexplode("items").alias("i", "item_a"), "items", "bills")
        .select("item_a", F.explode(F.expr("slice(items, i + 2, size(items))")).alias("item_b"), "bills")
        .groupBy("item_a", "item_b").agg(F.sum("bills").alias("bills_together"))
    )
    lift = F.col("bills_together") * F.col("all_bills").cast("double") / (F.col("bills_a").cast("double") * F.col("bills_b"))
    return (
        pairs.join(single.select(F.col("item").alias("item_a"), F.col("n").alias("bills_a")), "item_a")
        .join(single.select(F.col("item").alias("item_b"), F.col("n").alias("bills_b")), "item_b")
        .crossJoin(F.broadcast(total))  # one row
        .select("item_a", "item_b", "bills_together", "bills_a", "bills_b", lift.alias("lift"))
    )
