"""Comparison helpers shared by the tests."""

from __future__ import annotations

import decimal
import math

import duckdb

from tillwise.sources.schemas import SOURCE_SCHEMAS


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, list):
        return tuple(value)
    return value


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con
