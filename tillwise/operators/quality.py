"""Load audits: late export rows and reference-table checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.timeofday import on_grid, parse_time


def late_rows_skipped(raw: DataFrame) -> DataFrame:
    """Per site: rows an incremental date-based load never stores, and the worst lag.

    A row is skipped when its date is on or before the greatest date among rows
    of its site exported strictly earlier. The running maximum is built in two
    levels so no site's history lands in one task: whole earlier export days
    (one row per site and day), then earlier batches within the same day.
    """
    batches = raw.groupBy("site_id", "exported_at").agg(F.max("date").alias("bmax"))
    batches = batches.withColumn("eday", F.to_date("exported_at"))
    days = batches.groupBy("site_id", "eday").agg(F.max("bmax").alias("dmax"))
    earlier_days = Window.partitionBy("site_id").orderBy("eday").rowsBetween(
        Window.unboundedPreceding, -1)
    days = days.withColumn("prior_days", F.max("dmax").over(earlier_days)).drop("dmax")
    earlier_in_day = Window.partitionBy("site_id", "eday").orderBy("exported_at").rowsBetween(
        Window.unboundedPreceding, -1)
    batches = (
        batches.withColumn("prior_today", F.max("bmax").over(earlier_in_day))
        .join(days, ["site_id", "eday"])
        .select("site_id", "exported_at", F.greatest("prior_days", "prior_today").alias("prior"))
    )
    cells = raw.groupBy("site_id", "exported_at", "date").agg(F.count(F.lit(1)).alias("n"))
    flagged = cells.join(batches, ["site_id", "exported_at"]).withColumn(
        "skip", F.coalesce(F.col("date") <= F.col("prior"), F.lit(False)))
    return flagged.groupBy("site_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("skip"), F.col("n"))), F.lit(0)).cast("long").alias("skipped"),
        F.max(F.when(F.col("skip"), F.datediff(F.to_date("exported_at"), F.col("date"))))
        .cast("int").alias("latest_skip_lag_days"),
    )


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows identical to an earlier row (NULLs compare equal), as a one-value frame."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("repeated_rows"))


def orphans(df: DataFrame, key: str, parent: DataFrame, parent_key: str,
            skip_null: bool = False) -> DataFrame:
    child = df.where(F.col(key).isNotNull()) if skip_null else df
    known = parent.select(F.col(parent_key).alias(key)).distinct()
    return child.join(known, key, "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows"))


def reference_table_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts, repeated rows, orphan keys and off-grid availability per reference table.

    Each measure is a one-row aggregate keyed by the table name; they are joined
    on that key, then the tables are unioned.
    """
    t = tables
    orphan_rules = {
        "ingredients": lambda: orphans(t["ingredients"], "supplier_id", t["stock_suppliers"],
                                       "supplier_id", skip_null=True),
        "recipe_lines": lambda: orphans(t["recipe_lines"], "ingredient_id", t["ingredients"],
                                        "ingredient_id"),
        "staff_availability": lambda: orphans(t["staff_availability"], "staff_id",
                                              t["staff_members"], "staff_id"),
        "staff_leave": lambda: orphans(t["staff_leave"], "staff_id", t["staff_members"], "staff_id"),
        "stock_capacity": lambda: orphans(t["stock_capacity"], "ingredient_id", t["ingredients"],
                                          "ingredient_id"),
    }
    rows = []
    for name, df in tables.items():
        keyed = lambda frame: frame.withColumn("table_name", F.lit(name))
        counts = df.agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            (F.count_if(~F.coalesce(on_grid(parse_time("slot_start")), F.lit(False)))
             if name == "staff_availability" else F.lit(0)).cast("long").alias("off_grid_rows"),
        )
        orphan = (orphan_rules[name]() if name in orphan_rules
                  else df.agg(F.lit(0).alias("orphan_rows")))
        rows.append(
            keyed(counts).join(keyed(repeated_rows(df)), "table_name")
            .join(keyed(orphan), "table_name")
            .select("table_name", "rows", "repeated_rows",
                    F.col("orphan_rows").cast("long"), "off_grid_rows")
        )
    return reduce(DataFrame.unionByName, rows)
