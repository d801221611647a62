"""Sales reports behind the dashboard and the exploratory notebook.

All take staged lines (cleaned text, ``time_s`` seconds or NULL). A bill is the
pair (site_id, cleaned bill_number): bill numbers repeat across sites. Money is
summed as DECIMAL(18,4) so totals are exact and independent of partition order,
then returned as double.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.numeric import round_half_up
from tillwise.functions.text import like_any
from tillwise.functions.timeofday import day_of_week, hour_of
from tillwise.operators.items import most_frequent
from tillwise.operators.joins import broadcast_if_small
from tillwise.sources.schemas import MONEY
from tillwise.sources.storage import materialize

DEFAULT_PROMO_PATTERNS = ("%2+1%", "%3+2%", "%1+1%", "%BUNDLE%")
DEFAULT_FIND_PATTERNS = ("%2+1%", "%3+2%")
HEATMAP_HOURS = tuple(range(10, 24)) + (0, 1)   # opening hours in display order


def money_sum(col: str) -> Column:
    """Exact sum of a money column; NULLs add nothing, all-NULL gives NULL."""
    return F.sum(F.col(col).cast(MONEY))


def revenue_sum(col: str = "total") -> Column:
    """Revenue of the lines, 0 where every total is NULL."""
    return F.coalesce(money_sum(col), F.lit(0))


def money_mean(col: str) -> Column:
    """Mean of the non-NULL values of a money column: exact decimal sum over the count."""
    return F.sum(F.col(col).cast(MONEY)).cast("double") / F.count(col)


def as_double(c: Column) -> Column:
    return c.cast("double")


def category_or_misc(col: str = "category") -> Column:
    return F.coalesce(F.col(col), F.lit("MISC"))


def with_calendar(staged: DataFrame) -> DataFrame:
    return staged.withColumns({"day_of_week": day_of_week("date"), "hour": hour_of(F.col("time_s"))})


# ---------------------------------------------------------------- profiling and quality

def load_profile(raw: DataFrame, by: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Rows, date range and NULLs per column of the raw table (blank text is not NULL)."""
    nulls = {f"null_{c}": F.count_if(F.col(c).isNull()).cast("long")
             for c in ("transaction_time", "tax", "discount", "total", "category")}
    return raw.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), *[v.alias(k) for k, v in nulls.items()],
    )


def sales_overview(staged: DataFrame) -> DataFrame:
    """One row over all lines: lines, bills, items, date range, revenue, mean line value (2 dp)."""
    return staged.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("site_id", "bill_number").alias("bills"),
        F.count_distinct("item_desc").alias("items"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        round_half_up(money_sum("total"), 2).alias("revenue"),
        round_half_up(F.sum(F.col("total").cast(MONEY)) / F.count("total"), 2).alias("mean_line_value"),
    )


def quality_counts(staged: DataFrame, by: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Failed and missing times, unmatched items and non-positive totals per site.

    The item dimension holds every distinct cleaned name, so a line is unmatched
    exactly when its item is NULL; that is counted directly, without the join.
    """
    return staged.groupBy(*by).agg(
        F.count_if(F.col("time_parse_failed")).cast("long").alias("failed_times"),
        F.count_if(F.col("transaction_time").isNull()).cast("long").alias("missing_times"),
        F.count_if(F.col("item_desc").isNull()).cast("long").alias("unmatched_items"),
        F.count_if(F.col("total") <= 0).cast("long").alias("non_positive_totals"),
    )


def category_conflicts(staged: DataFrame) -> DataFrame:
    """Items under more than one non-NULL category, listed in code point order with ' / '."""
    pairs = (staged.where(F.col("category").isNotNull())
             .select(F.col("item_desc").alias("item_name"), "category").distinct())
    return (
        pairs.groupBy("item_name")
        .agg(F.count(F.lit(1)).alias("n_categories"),
             F.array_join(F.array_sort(F.collect_list("category")), " / ").alias("categories"))
        .where(F.col("n_categories") > 1)
    )


def sales_domain(staged: DataFrame, by: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Date bounds, sorted categories (NULL as MISC), lines and bills: the dashboard's filters."""
    return staged.groupBy(*by).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.array_sort(F.collect_set(category_or_misc())).alias("categories"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("bill_number").alias("bills"),
    )


# ---------------------------------------------------------------- KPIs and time series

def filter_sales(staged: DataFrame, first_date=None, last_date=None,
                 categories: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Optional inclusive date range and category list (NULL counts as MISC; empty = all; case doesn't matter)."""
    out = staged
    if first_date is not None:
        out = out.where(F.col("date") >= F.lit(first_date).cast("date"))
    if last_date is not None:
        out = out.where(F.col("date") <= F.lit(last_date).cast("date"))
    if categories:
        out = out.where(category_or_misc().isin([c.strip().upper() for c in categories]))
    return out


def sales_kpis(staged: DataFrame, by: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Revenue, bills, revenue per bill and active days per site."""
    agg = staged.groupBy(*by).agg(
        money_sum("total").alias("rev"),
        F.count_distinct("bill_number").alias("bills"),
        F.count_distinct("date").alias("active_days"),
    )
    return agg.select(
        *by, as_double(F.coalesce(F.col("rev"), F.lit(0))).alias("revenue"), "bills",
        F.coalesce(F.try_divide(as_double(F.col("rev")), F.col("bills")), F.lit(0.0)).alias("revenue_per_bill"),
        "active_days",
    )


def monthly_sales(staged: DataFrame, by: tuple[str, ...] = ("site_id",)) -> DataFrame:
    m = F.trunc("date", "month")
    return (
        staged.withColumn("month", m).groupBy(*by, "month")
        .agg(F.count_distinct("bill_number").alias("bills"), revenue_sum().alias("rev"))
        .select(*by, "month", F.date_format("month", "MMM yyyy").alias("label"), "bills",
                as_double(F.col("rev")).alias("revenue"))
    )


def daily_sales(staged: DataFrame, by: tuple[str, ...] = ("site_id",)) -> DataFrame:
    return (
        staged.groupBy(*by, "date")
        .agg(revenue_sum().alias("rev"), F.count_distinct("bill_number").alias("bills"))
        .select(*by, "date", as_double(F.col("rev")).alias("revenue"), "bills")
    )


def bills_by_weekday(staged: DataFrame, by: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Distinct (bill, date) pairs per weekday, with the full English day name."""
    return (
        staged.select(*by, "bill_number", "date", day_of_week("date").alias("day_of_week"),
                      F.date_format("date", "EEEE").alias("day_name"))
        .groupBy(*by, "day_of_week", "day_name")
        .agg(F.count_distinct("bill_number", "date").alias("bills"))
    )


def bills_by_hour(staged: DataFrame, by: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Distinct (bill, date) pairs per parsed hour; missing or failed times form the NULL hour."""
    return (
        staged.select(*by, "bill_number", "date", hour_of(F.col("time_s")).alias("hour"))
        .groupBy(*by, "hour").agg(F.count_distinct("bill_number", "date").alias("bills"))
    )


def weekday_hour_heatmap(staged: DataFrame, by: tuple[str, ...] = ("site_id",),
                         hours: tuple[int, ...] = HEATMAP_HOURS) -> DataFrame:
    """Distinct bills per weekday and hour, one column per opening hour; all seven weekdays.

    Empty cells stay NULL. The weekday spine comes from exploding 0-6 per site, not a join.
    Lines with no time or an hour outside ``hours`` are not filtered before the aggregate:
    such a filter is pushed below the projection and parses every clock time a second
    time, while the pivot below already keeps only the listed hours.
    """
    cells = (
        with_calendar(staged)
        .groupBy(*by, "day_of_week", "hour")
        .agg(F.count_distinct("bill_number").alias("bills"))
    )
    wide = cells.groupBy(*by, "day_of_week").agg(
        *[F.max(F.when(F.col("hour") == h, F.col("bills"))).alias(f"h{h:02d}") for h in hours]
    )
    spine = staged.select(*by).distinct().withColumn(
        "day_of_week", F.explode(F.sequence(F.lit(0), F.lit(6))))
    return spine.join(wide, [*by, "day_of_week"], "left")


def hourly_profile(staged: DataFrame, by: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Distinct (bill, date, hour) visits per hour over the site's active days."""
    visits = (
        staged.where(F.col("time_s").isNotNull())
        .select(*by, "bill_number", "date", hour_of(F.col("time_s")).alias("hour"))
        .groupBy(*by, "hour").agg(F.count_distinct("bill_number", "date").alias("visits"))
    )
    days = staged.groupBy(*by).agg(F.count_distinct("date").alias("active_days"))
    return visits.join(days, list(by)).select(
        *by, "hour", "visits", (F.col("visits") / F.col("active_days")).alias("avg_bills_per_day"))


def sales_dashboard(staged: DataFrame, items: int = 15) -> DataFrame:
    """Every figure of the sales dashboard as ``site_id, figure, label, value``.

    The lines are read once for what is counted by bill and once for what is summed by item;
    both summaries are kept, and all figures are taken from them.
    """
    total = F.sum(F.col("total").cast(MONEY)).cast(MONEY).alias("total")
    visits = materialize(staged.groupBy("site_id", "date", "bill_number", (hour_of(F.col("time_s")) * 3600).alias("time_s")).agg(total))
    goods = materialize(staged.groupBy("site_id", "category", "item_desc").agg(total, F.sum("quantity").alias("quantity")))
    days, day = daily_sales(visits), F.col("date").cast("string")
    heat = weekday_hour_heatmap(visits)
    hours = [c for c in heat.columns if c.startswith("h")]
    parts = [(sales_kpis(visits), "kpi", {c: F.lit(c) for c in ("revenue", "bills", "revenue_per_bill", "active_days")}),
             (category_share(goods), "category", {"revenue": F.col("category")}),
             (top_items(goods, items), "item", {"revenue": F.col("item_name")}),
             (days, "daily revenue", {"revenue": day}), (days, "daily bills", {"bills": day}),
             (heat, "heatmap", {c: F.concat_ws(" ", "day_of_week", F.lit(c)) for c in hours}),
             (hourly_profile(visits), "hourly", {"avg_bills_per_day": F.format_string("%02d", "hour")})]
    long = [report.select("site_id", F.lit(figure).alias("figure"), F.explode(F.array(*[
        F.struct(label.alias("label"), as_double(F.col(value)).alias("value")) for value, label in values.items()])).alias("cell"))
        for report, figure, values in parts]
    return reduce(DataFrame.union, long).select("site_id", "figure", "cell.*").where("value IS NOT NULL")


# ---------------------------------------------------------------- categories and items

def category_summary(staged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Lines, units, revenue and mean line value per category (NULL as MISC)."""
    return (
        staged.withColumn("category", category_or_misc()).groupBy(*by, "category")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
             as_double(money_sum("total")).alias("revenue"),
             as_double(money_mean("total")).alias("avg_line_value"))
    )


def category_revenue(staged: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Revenue (exact decimal) per site and category, with the site's total alongside."""
    per = (staged.withColumn("category", category_or_misc())
           .groupBy(*by, "category").agg(F.coalesce(money_sum("total"), F.lit(0)).alias("rev")))
    site = Window.partitionBy(*by) if by else Window.partitionBy()
    return per.withColumn("site_rev", F.sum("rev").over(site))


def category_share(staged: DataFrame, by: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Revenue per category and its percent of the site's revenue (NULL when that is 0)."""
    per = category_revenue(staged, by)
    return per.select(
        *by, "category", as_double(F.col("rev")).alias("revenue"),
        F.try_divide(as_double(F.col("rev") * 100), as_double(F.col("site_rev"))).alias("share_pct"),
    )


def item_totals(staged: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return (
        staged.groupBy(*by, F.col("item_desc").alias("item_name"))
        .agg(F.coalesce(money_sum("total"), F.lit(0)).alias("rev"),
             F.sum("quantity").cast("long").alias("units"))
    )


def top_items(staged: DataFrame, k: int = 20, by: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """The k items with most revenue per site (ties by name), with units and main category."""
    totals = item_totals(staged, by)
    cats = most_frequent(staged.withColumnRenamed("item_desc", "item_name"),
                         [*by, "item_name"], "category", "category")
    order = Window.partitionBy(*by).orderBy(F.col("rev").desc(), F.col("item_name").asc())
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(cats, [*by, "item_name"], "left").select(
        *by, F.col("rank").cast("int"), "item_name", category_or_misc().alias("category"),
        as_double(F.col("rev")).alias("revenue"), "units",
    )


def headline_insights(staged: DataFrame, by: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """One row per site: top category and share, peak hour, busiest weekday, top two items."""
    cats = category_revenue(staged, by)
    top_cat = cats.groupBy(*by).agg(
        F.min(F.struct((-F.col("rev")).alias("r"), F.col("category").alias("c"),
                       F.col("rev").alias("v"), F.col("site_rev").alias("t"))).alias("b"))
    top_cat = top_cat.select(
        *by, F.col("b.c").alias("top_category"),
        F.try_divide(as_double(F.col("b.v") * 100), as_double(F.col("b.t"))).alias("top_category_share_pct"),
        F.col("b.t").alias("site_rev"))

    visits = (with_calendar(staged.where(F.col("time_s").isNotNull()))
              .select(*by, "bill_number", "day_of_week", "hour").distinct())
    peak_hour = (visits.groupBy(*by, "hour").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy(*by).agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("hour").alias("h")))
                                   ["h"].alias("peak_hour")))
    busiest = (visits.groupBy(*by, "day_of_week").agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*by).agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("day_of_week").alias("d")))
                                 ["d"].alias("busiest_day_of_week")))

    order = Window.partitionBy(*by).orderBy(F.col("rev").desc(), F.col("item_name").asc())
    top2 = (item_totals(staged, by).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= 2)
            .groupBy(*by).agg(
                F.array_sort(F.collect_list(F.struct("rank", "item_name"))).alias("names"),
                F.sum("rev").alias("top_rev")))
    top2 = top2.select(*by, F.array_join(F.transform("names", lambda s: s["item_name"]), ", ")
                       .alias("top_items"), "top_rev")
    return (
        top_cat.join(peak_hour, list(by), "left").join(busiest, list(by), "left")
        .join(top2, list(by), "left")
        .select(*by, "top_category", "top_category_share_pct", "peak_hour", "busiest_day_of_week",
                "top_items",
                F.try_divide(as_double(F.col("top_rev") * 100), as_double(F.col("site_rev")))
                .alias("top_items_share_pct"))
    )


def promo_sales(staged: DataFrame, patterns=DEFAULT_PROMO_PATTERNS) -> DataFrame:
    """Lines, mean quantity, rate and discount, and revenue of items whose name matches."""
    hits = staged.where(like_any("item_desc", list(patterns)))
    return (
        hits.groupBy(F.col("item_desc").alias("item_name"), "category")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.avg("quantity").alias("avg_quantity"),
             as_double(money_mean("rate")).alias("avg_rate"),
             as_double(money_mean("discount")).alias("avg_discount"),
             as_double(money_sum("total")).alias("revenue"))
    )


def find_promo_items(staged: DataFrame, patterns=DEFAULT_FIND_PATTERNS) -> DataFrame:
    """Distinct (item_name, category) whose cleaned name matches any pattern."""
    return (staged.where(like_any("item_desc", list(patterns)))
            .select(F.col("item_desc").alias("item_name"), "category").distinct())


# ---------------------------------------------------------------- bills

def bill_values(staged: DataFrame) -> DataFrame:
    """Value (0 when every total is NULL), distinct items and lines per bill."""
    return staged.groupBy("site_id", "bill_number").agg(
        as_double(F.coalesce(money_sum("total"), F.lit(0))).alias("value"),
        F.count_distinct("item_desc").alias("distinct_items"),
        F.count(F.lit(1)).alias("lines"),
    )


SKETCH_SIZE = 800  # a period's ranks are then off by about half a percent at most


def daily_bill_sketches(staged: DataFrame) -> DataFrame:
    """Per site and date the number of bills and a KLL sketch of their values, of bounded size."""
    bills = staged.groupBy("site_id", "date", "bill_number").agg(as_double(revenue_sum()).alias("value"))
    return bills.groupBy("site_id", "date").agg(F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"), F.count("*").alias("bills"))


def quantiles_of_periods(sketches: DataFrame, periods: list[tuple[dt.date, dt.date]], percents: tuple[int, ...] = (25, 50, 75, 95)) -> DataFrame:
    """Approximate bill values per site, period (first and last date, inclusive) and percent, from daily sketches."""
    known = F.array(*[F.struct(F.lit(a).alias("first_date"), F.lit(b).alias("last_date")) for a, b in periods])
    of_day = F.filter(known, lambda p: F.col("date").between(p.first_date, p.last_date))
    merged = (sketches.withColumn("period", F.explode(of_day)).groupBy("site_id", "period.first_date", "period.last_date")
              .agg(F.kll_merge_agg_double("sketch").alias("sketch"), F.sum("bills").alias("bills")))
    answers = F.array(*[F.struct(F.lit(p).alias("percent"), F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias("bill_value"))
                        for p in percents])
    return merged.withColumn("answer", F.explode(answers)).select("site_id", "first_date", "last_date", "answer.*", "bills")


def bill_summary(staged: DataFrame) -> DataFrame:
    per_bill = staged.groupBy("site_id", "bill_number").agg(
        F.coalesce(money_sum("total"), F.lit(0)).alias("value"),
        F.count_distinct("item_desc").alias("items"),
    )
    return per_bill.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("bills"),
        round_half_up(F.sum(F.col("items").cast(T.DecimalType(38, 0))) / F.count(F.lit(1)), 2)
        .alias("avg_items"),
        round_half_up(F.min("value"), 2).alias("min_value"),
        round_half_up(F.sum("value") / F.count(F.lit(1)), 2).alias("avg_value"),
        round_half_up(F.max("value"), 2).alias("max_value"),
    )


def bill_value_histogram(staged: DataFrame, bins: int = 50) -> DataFrame:
    """Bills per equal-width value bin from the site's least to greatest bill value."""
    values = bill_values(staged).select("site_id", "value")
    bounds = values.groupBy("site_id").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = values.join(bounds, "site_id").withColumn("width", width).withColumn(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.lit(bins), F.floor((F.col("value") - F.col("lo")) / F.col("width")).cast("int") + 1)),
    )
    return binned.groupBy("site_id", "bin", "lo", "width").agg(F.count(F.lit(1)).alias("bills")).select(
        "site_id", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_start"), "bills")


def smallest_bill_lines(staged: DataFrame) -> DataFrame:
    """Every line of each site's lowest-value bill (ties to the smallest bill number).

    The chosen bills, one a site, are stored first: the lines then meet them without a shuffle.
    """
    per_bill = staged.groupBy("site_id", "bill_number").agg(
        F.coalesce(money_sum("total"), F.lit(0)).alias("bill_value"))
    smallest = per_bill.groupBy("site_id").agg(
        F.min(F.struct("bill_value", "bill_number")).alias("b")
    ).select("site_id", F.col("b.bill_number").alias("bill_number"), F.col("b.bill_value").alias("bill_value"))
    return staged.join(broadcast_if_small(materialize(smallest)), ["site_id", "bill_number"]).select(
        "site_id", "bill_number", "date", F.col("item_desc").alias("item_name"), "quantity",
        "rate", "total", as_double(F.col("bill_value")).alias("bill_value"))


def heavy_hitters(lines: DataFrame, group: str, item: str, support: float) -> DataFrame:
    """Items holding at least ``support`` of their group's lines, with their line counts.

    One scan: counts are combined map-side per (group, item), so each task keeps
    one counter per distinct item it sees (menu-sized, like a frequent-items
    summary with that many counters) and only those counters are shuffled. The
    group totals are a second, tiny aggregate of the same counters.
    """
    counts = lines.groupBy(group, item).agg(F.count(F.lit(1)).alias("est_lines"))
    totals = counts.groupBy(group).agg(F.sum("est_lines").alias("__total"))
    return (counts.join(totals, group)
            .where(F.col("est_lines") >= F.lit(support) * F.col("__total"))
            .select(group, item, "est_lines"))
