"""Plan files: the chosen schedule and the purchase order as CSV with a header.

Managers open these in a spreadsheet, and the audits can read an edited schedule
back. Each plan is written partitioned by site, so one site's file can be handed
over or replaced on its own, and read back under a declared schema so dates and
numbers keep their types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tillwise.sources.till_files import CSV_TEXT, READ_CSV_TEXT


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Columns of each plan kind as written, in file order.
PLAN_SCHEMAS: dict[str, T.StructType] = {
    "schedule": _schema(
        ("staff_id", T.StringType()), ("date", T.DateType()), ("slot_pos", T.IntegerType()),
        ("site_id", T.LongType()),
    ),
    # As managers hand it back: one file for all sites, people possibly unknown.
    "edited_schedule": _schema(
        ("staff_id", T.StringType()), ("date", T.DateType()), ("slot_pos", T.IntegerType()),
    ),
    "order": _schema(
        ("ingredient_id", T.StringType()), ("ingredient_name", T.StringType()),
        ("supplier_id", T.StringType()), ("unit", T.StringType()),
        ("p75_weekly_demand", T.DoubleType()), ("current_stock", T.DoubleType()),
        ("purchase_units", T.LongType()), ("total_qty_ordered", T.DoubleType()),
        ("stock_after_delivery", T.DoubleType()), ("purchase_cost", T.DoubleType()),
        ("site_id", T.LongType()),
    ),
    "funded_order": _schema(
        ("ingredient_id", T.StringType()), ("revenue", T.DoubleType()), ("purchase_units", T.LongType()),
        ("funded_units", T.LongType()), ("funded_cost", T.DoubleType()), ("site_id", T.LongType()),
    ),
}


def write_plan(df: DataFrame, kind: str, path: str, by: tuple[str, ...] = ("site_id",)) -> None:
    """Overwrite ``path`` with the plan as headed CSV, one folder per value of ``by``."""
    columns = [f.name for f in PLAN_SCHEMAS[kind].fields]
    (df.select(*columns).write.mode("overwrite").partitionBy(*by)
     .options(**CSV_TEXT).csv(path))


def read_plan(spark: SparkSession, kind: str, path: str, missing_ok: bool = False) -> DataFrame | None:
    """Read a plan written by :func:`write_plan` (or edited by hand) under its schema.

    Text keeps its quotes, line breaks and outer white space, and empty text stays apart from
    NULL. Malformed rows stop the read. A missing folder gives ``None`` when
    ``missing_ok``, else the read error.
    """
    schema = PLAN_SCHEMAS[kind]
    try:
        df = spark.read.schema(schema).options(**READ_CSV_TEXT).csv(path)
        df.schema  # resolve the path now so a missing plan fails here
        return df.select(*[f.name for f in schema.fields])
    except AnalysisException:
        if missing_ok:
            return None
        raise
