"""Sales, quality and profiling reports over the source folder, one function per report.

Reports that take ``selection`` can be narrowed to a period and to menu categories with the
arguments ``first_date``, ``last_date`` (both inclusive) and ``categories``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators import forecast, menu, quality, sales
from tillwise.plans.marts import item_dimension, slot_demand, staged
from tillwise.sources.storage import materialize, write_table
from tillwise.sources.tables import read_table

REFERENCE_TABLES = ("ingredients", "stock_suppliers", "recipe_lines", "menu_promotions",
                    "staff_members", "staff_availability", "staff_leave", "stock_capacity")


def load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.load_profile(read_table(spark, base_dir, "pos_lines"))


def sales_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_overview(staged(spark, base_dir))


def quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.quality_counts(staged(spark, base_dir))


def category_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.category_conflicts(staged(spark, base_dir))


def sales_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_domain(staged(spark, base_dir))


def selected(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    """Cleaned sales lines of the chosen period and categories."""
    return sales.filter_sales(staged(spark, base_dir), **selection)


def sales_kpis(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    return sales.sales_kpis(selected(spark, base_dir, **selection))


def sales_dashboard(spark: SparkSession, base_dir: str, first_date: dt.date | None = dt.date(2024, 7, 1),
                    last_date: dt.date | None = dt.date(2025, 3, 31), categories: tuple[str, ...] = ("COFFEE", "BAKERY")) -> DataFrame:
    """All figures of the sales dashboard for a period and a choice of categories, in one table."""
    return sales.sales_dashboard(selected(spark, base_dir, first_date=first_date, last_date=last_date, categories=categories))


def monthly_sales(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    return sales.monthly_sales(selected(spark, base_dir, **selection))


def daily_sales(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    return sales.daily_sales(selected(spark, base_dir, **selection))


def bills_by_weekday(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    return sales.bills_by_weekday(selected(spark, base_dir, **selection))


def bills_by_hour(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    return sales.bills_by_hour(selected(spark, base_dir, **selection))


def weekday_hour_heatmap(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    return sales.weekday_hour_heatmap(selected(spark, base_dir, **selection))


def hourly_profile(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    return sales.hourly_profile(selected(spark, base_dir, **selection))


def category_summary(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    return sales.category_summary(selected(spark, base_dir, **selection))


def category_share(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    return sales.category_share(selected(spark, base_dir, **selection))


def top_items(spark: SparkSession, base_dir: str, k: int = 20, **selection) -> DataFrame:
    return sales.top_items(selected(spark, base_dir, **selection), k)


def headline_insights(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    return sales.headline_insights(selected(spark, base_dir, **selection))


def promo_sales(spark: SparkSession, base_dir: str,
                patterns: tuple[str, ...] = sales.DEFAULT_PROMO_PATTERNS) -> DataFrame:
    return sales.promo_sales(staged(spark, base_dir), patterns)


def find_promo_items(spark: SparkSession, base_dir: str,
                     patterns: tuple[str, ...] = sales.DEFAULT_FIND_PATTERNS) -> DataFrame:
    return sales.find_promo_items(staged(spark, base_dir), patterns)


def bill_values(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    return sales.bill_values(selected(spark, base_dir, **selection))


def bill_summary(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    return sales.bill_summary(selected(spark, base_dir, **selection))


def bill_value_quantiles(spark: SparkSession, base_dir: str, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Approximate quartiles and 95th percentile of bill value per site and period.

    One small sketch per site and date is stored as ``bill_value_sketches``; periods (default: the
    quarters from 2024 to mid 2025, and all of them) are answered from these alone.
    """
    sketches = write_table(sales.daily_bill_sketches(staged(spark, base_dir)), "bill_value_sketches")
    starts = [dt.date(2024 + q // 4, q % 4 * 3 + 1, 1) for q in range(7)]
    quarters = [(a, b - dt.timedelta(days=1)) for a, b in zip(starts, starts[1:])]
    return sales.quantiles_of_periods(sketches, periods or [*quarters, (quarters[0][0], quarters[-1][1])])


def bill_value_histogram(spark: SparkSession, base_dir: str, bins: int = 50, **selection) -> DataFrame:
    return sales.bill_value_histogram(selected(spark, base_dir, **selection), bins)


def smallest_bill_lines(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    return sales.smallest_bill_lines(selected(spark, base_dir, **selection))


def items_missing_bom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold items without any recipe row: their ingredient use is invisible to purchasing."""
    recipes = read_table(spark, base_dir, "recipe_lines", ["item_id"])
    return (item_dimension(spark, base_dir).join(recipes, "item_id", "left_anti")
            .select("item_id", "item_name", "category", F.lit("Missing BOM").alias("status")))


def chain_site_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites compared on revenue, bills, revenue per bill and busy slots; ranked by revenue."""
    kpis = sales.sales_kpis(staged(spark, base_dir))
    busy = slot_demand(spark, base_dir).groupBy("site_id").agg(
        F.count_if(F.col("min_staff") >= 2).cast("long").alias("busy_slots"))
    return sales_rank(kpis.join(busy, "site_id", "left"))


def sales_rank(kpis: DataFrame) -> DataFrame:
    """Rank sites by revenue (1 is largest; ties share a rank).

    One row per site reaches the window, so its single partition holds the site
    list, never sales lines.
    """
    order = Window.orderBy(F.col("revenue").desc())
    return kpis.select(
        "site_id", "revenue", "bills", "revenue_per_bill",
        F.coalesce("busy_slots", F.lit(0)).cast("long").alias("busy_slots"),
        F.rank().over(order).cast("int").alias("revenue_rank"))


def late_rows_skipped(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["site_id", "date", "exported_at"]
    return quality.late_rows_skipped(read_table(spark, base_dir, "pos_lines", cols))


def reference_table_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = {name: read_table(spark, base_dir, name) for name in REFERENCE_TABLES}
    return quality.reference_table_checks(tables)


def approx_daily_bills(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct bills per site and date (a few KB of state per group)."""
    lines = staged(spark, base_dir)
    return lines.groupBy("site_id", "date").agg(
        F.greatest(F.approx_count_distinct("bill_number", rsd), F.lit(1)).cast("double").alias("est_bills"))


def approx_top_items(spark: SparkSession, base_dir: str, support: float = 0.01) -> DataFrame:
    """Items holding at least ``support`` of their site's lines, in one scan."""
    lines = staged(spark, base_dir).select("site_id", F.col("item_desc").alias("item_name"))
    return sales.heavy_hitters(lines, "site_id", "item_name", support)


def item_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    costs = menu.recipe_costs(read_table(spark, base_dir, "recipe_lines"), read_table(spark, base_dir, "ingredients"))
    return menu.item_margins(menu.item_sales(staged(spark, base_dir)), item_dimension(spark, base_dir), costs)


def items_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return menu.items_bought_together(materialize(menu.baskets(staged(spark, base_dir))))


def forecast_daily_bills(spark: SparkSession, base_dir: str, first: dt.date = dt.date(2025, 1, 6),
                         fortnights: int = 12) -> DataFrame:
    """Bills per site and day of consecutive fortnights, each forecast from the sales before it."""
    daily = materialize(forecast.daily_bills(staged(spark, base_dir)))
    return forecast.forecast_daily_bills(daily, first, fortnights)
