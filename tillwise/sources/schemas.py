"""Declared schemas of the source tables as the tills and back office export them."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


POS_LINES = _schema(
    ("site_id", _L), ("date", _DATE), ("bill_number", _S), ("item_desc", _S),
    ("transaction_time", _S), ("quantity", _I), ("rate", _D), ("tax", _D),
    ("discount", _D), ("total", _D), ("category", _S), ("exported_at", _TS),
)
STAFF_MEMBERS = _schema(
    ("staff_id", _S), ("site_id", _L), ("staff_name", _S), ("role", _S),
    ("guaranteed_hours_per_fortnight", _D), ("hourly_rate", _D),
)
STAFF_AVAILABILITY = _schema(
    ("staff_id", _S), ("day_of_week", _I), ("slot_start", _S), ("available", _I),
)
STAFF_LEAVE = _schema(("staff_id", _S), ("leave_date", _DATE), ("leave_type", _S))
STOCK_CAPACITY = _schema(
    ("site_id", _L), ("ingredient_id", _S), ("location", _S), ("max_quantity", _D),
)
STOCK_COUNTS = _schema(
    ("site_id", _L), ("ingredient_id", _S), ("current_stock", _D), ("counted_at", _TS),
)
INGREDIENTS = _schema(
    ("ingredient_id", _S), ("ingredient_name", _S), ("unit", _S), ("shelf_life_days", _I),
    ("purchase_unit_name", _S), ("purchase_unit_size", _D), ("purchase_unit_cost", _D),
    ("supplier_id", _S),
)
STOCK_SUPPLIERS = _schema(
    ("supplier_id", _S), ("supplier_name", _S), ("lead_time_days", _I), ("contact", _S),
)
RECIPE_LINES = _schema(("item_id", _S), ("ingredient_id", _S), ("quantity_per_item", _D))
MENU_PROMOTIONS = _schema(
    ("item_name", _S), ("promotion_type", _S), ("stock_multiplier", _D),
)

SCHEDULE = _schema(("staff_id", _S), ("date", _DATE), ("slot_pos", _I))
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "pos_lines": POS_LINES,
    "staff_members": STAFF_MEMBERS,
    "staff_availability": STAFF_AVAILABILITY,
    "staff_leave": STAFF_LEAVE,
    "stock_capacity": STOCK_CAPACITY,
    "stock_counts": STOCK_COUNTS,
    "ingredients": INGREDIENTS,
    "stock_suppliers": STOCK_SUPPLIERS,
    "recipe_lines": RECIPE_LINES,
    "menu_promotions": MENU_PROMOTIONS,
    "schedule": SCHEDULE,
}

# Raw sales table as stored after ingest: money as DECIMAL(18,4), no export stamp.
MONEY = T.DecimalType(18, 4)
RAW_SALES = _schema(
    ("site_id", _L), ("date", _DATE), ("bill_number", _S), ("item_desc", _S),
    ("transaction_time", _S), ("quantity", _I), ("rate", MONEY), ("tax", MONEY),
    ("discount", MONEY), ("total", MONEY), ("category", _S),
)
