"""Transaction ids that keep the sales order when lines are added later.

An id is a path of labels. The first lines are labelled by their number; a line that is added
later takes the id of the stored line before it and appends a label. So it sorts right behind
that line, and no stored id ever changes. Numbers are written as a letter for their length and
their digits (``a7``, ``b12``), which sorts like the numbers and shows where a label ends. What
a later batch appends starts with a smaller number than what earlier ones appended to the same
id, since it stands between that line and theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.numbering import number_by_group

PREFIX = "TXN"
MOST_BATCHES = 999_999
GROUP = ("date", "site_id")
WITHIN = ("bill_number", "transaction_time", "item_desc")


def number_label(number: Column) -> Column:
    digits = number.cast("string")
    return F.concat(F.char(F.length(digits) + 96), digits)


def sales_order() -> list[Column]:
    """The order of the lines of a date."""
    return [F.col(c).asc_nulls_last() for c in ("site_id", *WITHIN)]


def first_ids(lines: DataFrame) -> DataFrame:
    """Number staged ``lines`` in the order of date, site, bill, time (NULL last) and item; ``batch`` is 0."""
    numbered = number_by_group(lines, "date", sales_order(), "__row")
    return numbered.select(F.concat(F.lit(PREFIX), number_label(F.col("__row"))).alias("transaction_id"), *lines.columns,
                           F.lit(0).alias("batch"))


def ids_before(stored: DataFrame, groups: DataFrame) -> DataFrame:
    """Per date and site of ``groups``, the id of the last stored line of any earlier date or site.

    Only one row per date and site is ordered: the sites of a date in one task, and the dates in one.
    """
    last = groups.join(stored.groupBy(*GROUP).agg(F.max("transaction_id").alias("last")), [*GROUP], "full")
    earlier = lambda window: F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    by_date = last.groupBy("date").agg(F.max("last").alias("last")).select("date", earlier(Window.orderBy("date")).alias("day_before"))
    by_site = last.select(*GROUP, earlier(Window.partitionBy("date").orderBy("site_id")).alias("site_before"))
    return by_site.join(by_date, "date").select(*GROUP, F.coalesce("site_before", "day_before").alias("before"))


def later_ids(stored: DataFrame, lines: DataFrame, batch: int) -> DataFrame:
    """Give staged ``lines`` ids that put them in order among the ``stored`` lines, whose ids stay.

    ``batch`` must be greater than that of every stored line. Lines equal in all order columns
    follow the stored ones. Only the dates and sites of the new lines are sorted line by line.
    """
    if not 0 < batch <= MOST_BATCHES:
        raise ValueError(f"batch {batch} is not between 1 and {MOST_BATCHES}")
    numbered = number_by_group(lines, "date", sales_order(), "__row")
    groups = lines.select(*GROUP).distinct()
    known = stored.join(groups, [*GROUP], "left_semi").select("transaction_id", *GROUP, *WITHIN)
    together = known.unionByName(numbered, allowMissingColumns=True)
    order = [F.col(c).asc_nulls_last() for c in (*WITHIN, "transaction_id")]
    previous = F.last("transaction_id", ignorenulls=True).over(Window.partitionBy(*GROUP).orderBy(*order))
    placed = together.withColumn("__previous", previous).where(F.col("__row").isNotNull()).join(ids_before(stored, groups), [*GROUP])
    label = F.concat(F.lit(f"{MOST_BATCHES - batch:06d}"), number_label(F.col("__row")))
    parent = F.coalesce("__previous", "before", F.lit(PREFIX))
    return placed.select(F.concat(parent, label).alias("transaction_id"), *lines.columns, F.lit(batch).alias("batch"))
