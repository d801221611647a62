"""Item dimension and sales fact of the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.keys import surrogate_key
from tillwise.functions.timeofday import format_hms, read_hms
from tillwise.operators.numbering import number_by_group, number_rows
from tillwise.operators.staging import MONEY_COLUMNS, money_to_decimal


def most_frequent(df: DataFrame, keys: list[str], value: str, out: str, times: Column | None = None) -> DataFrame:
    """Per ``keys``, the ``value`` on most rows; NULL is a value and can win. A row counts ``times``, or once.

    Ties go to the smallest value in code point order, NULL last. One partial
    aggregation of (key, value) counts, then a ``min`` over a struct that orders by
    count descending, NULL-ness and value: no window, no per-key sort.
    """
    counts = df.groupBy(*keys, value).agg((F.count(F.lit(1)) if times is None else F.sum(times)).alias("__n"))
    best = F.min(F.struct((-F.col("__n")).alias("n"), F.col(value).isNull().alias("z"),
                          F.col(value).alias("v")))
    return counts.groupBy(*keys).agg(best["v"].alias(out))


def canonical_category(lines: DataFrame) -> DataFrame:
    """(item_name, category): the cleaned category seen on most lines of each cleaned name.

    ``lines`` may be counted before: a column ``times`` says how often each row occurs.
    """
    times = F.col("times") if "times" in lines.columns else None
    return most_frequent(lines.withColumnRenamed("item_desc", "item_name"), ["item_name"], "category", "category", times)


def assign_item_ids(items: DataFrame) -> DataFrame:
    """``ITM`` plus the 1-based rank of the name in code point order, at least 3 digits."""
    numbered = number_rows(items, [F.col("item_name").asc_nulls_last()], "__rank")
    return numbered.withColumn("item_id", surrogate_key("ITM", 3, F.col("__rank"))).drop("__rank")


def build_item_dimension(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """One row per cleaned item name: id, canonical category and promotion (exact name match).

    ``lines`` must already carry cleaned ``item_desc`` and ``category``.
    """
    items = assign_item_ids(canonical_category(lines))
    promos = promotions.select("item_name", "promotion_type", "stock_multiplier")
    return (
        items.join(promos, "item_name", "left")
        .select("item_id", "item_name", "category", "promotion_type", "stock_multiplier")
    )


def refresh_item_dimension(stored: DataFrame, lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """The ``stored`` dimension plus the items first seen in ``lines``; known items keep their id.

    Added items take the numbers after the highest stored one, in code point order.
    Category and promotion are set anew for all. Recipes stay attached to their items,
    which a numbering from scratch would not ensure.
    """
    known = stored.select("item_id", "item_name", F.lit(False).alias("is_new"))
    highest = stored.agg(F.coalesce(F.max(F.substring("item_id", 4, 20).cast("long")), F.lit(0)).alias("highest"))
    categories = canonical_category(lines)
    unseen = categories.select("item_name").join(known, "item_name", "left_anti")
    added = (number_rows(unseen, [F.col("item_name").asc_nulls_last()], "rank")
             .crossJoin(F.broadcast(highest))  # one row
             .select(surrogate_key("ITM", 3, F.col("highest") + F.col("rank")).alias("item_id"), "item_name",
                     F.lit(True).alias("is_new")))
    promos = promotions.select("item_name", "promotion_type", "stock_multiplier")
    return (known.unionByName(added).join(categories, "item_name", "left").join(promos, "item_name", "left")
            .select("item_id", "item_name", "category", "promotion_type", "stock_multiplier", "is_new"))


def item_lookup(items: DataFrame) -> DataFrame:
    """The id and multiplier of each item name, for joining to lines."""
    return items.select("item_name", "item_id", "stock_multiplier")


def lines_of_fact(fact: DataFrame) -> DataFrame:
    """The sales ``fact`` as staged lines that demand can be counted from; items go by their id, not their name."""
    return fact.select("site_id", "date", "bill_number", "quantity", "time_parse_failed",
                       F.col("item_id").alias("item_desc"), read_hms("transaction_time").alias("time_s"))


def fact_order(df: DataFrame) -> list[Column]:
    """Transaction order within a date: site, bill, time (NULL last), item, then the other columns."""
    cols = ["site_id", "bill_number", "transaction_time", "item_id",
            "time_parse_failed", "quantity", *MONEY_COLUMNS]
    return [F.col(c).asc_nulls_last() for c in cols]


def build_transaction_fact(staged: DataFrame, items: DataFrame, unique_names: bool = False) -> DataFrame:
    """Staged lines linked to item ids and numbered ``TXN%06d``; duplicates kept.

    ``staged`` comes from :func:`tillwise.operators.staging.staged_lines`; pass
    ``items`` through a size-checked broadcast when it is a materialised dimension. If no
    item name occurs twice in it (``unique_names``), lines are counted without looking items up.
    """
    linked = (
        money_to_decimal(staged)
        .join(items.select(F.col("item_name").alias("item_desc"), "item_id"), "item_desc", "left")
        .select("site_id", "bill_number", "date",
                format_hms(F.col("time_s")).alias("transaction_time"),
                "time_parse_failed", "item_id", "quantity", *MONEY_COLUMNS)
    )
    numbered = number_by_group(linked, "date", fact_order(linked), "__row", staged if unique_names else None)
    return numbered.select(
        surrogate_key("TXN", 6, F.col("__row")).alias("transaction_id"),
        "site_id", "bill_number", "date", "transaction_time", "time_parse_failed",
        "item_id", "quantity", *MONEY_COLUMNS,
    )
