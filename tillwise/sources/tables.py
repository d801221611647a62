"""Projected, schema-checked scans of the source tables.

Every source is read under its declared schema. The file footer is compared with
the declaration first (a metadata read, no data scanned), so a column that was
renamed, dropped or retyped upstream stops the job instead of silently turning
into NULLs.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillwise.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(f"{name}: expected {want}; missing {missing}; unexpected {extra}")


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None,
               validate: bool = True) -> DataFrame:
    """Scan ``name`` from ``base_dir`` under its declared schema, optionally projected."""
    declared = SOURCE_SCHEMAS[name]
    path = table_path(base_dir, name)
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    df = spark.read.schema(declared).parquet(path)
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A table stored as a few large row groups scans in a few tasks, leaving the
    per-row parsing that follows on a few cores. Then one shuffle spreads it; a
    table already split into enough partitions is returned unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
