"""Where jobs keep their tables and checkpoints.

Outputs go under ``spark.tillwise.warehouse`` when set, else under the session's
``spark.sql.warehouse.dir``; both are expected to be shared storage on a cluster.
Checkpoints use the cluster's ``spark.checkpoint.dir``; only when that is unset
does a job set one of its own, inside the warehouse.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    explicit = spark.conf.get("spark.tillwise.warehouse", None)
    if explicit:
        return explicit.rstrip("/")
    return posixpath.join(spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "tillwise")


def table_location(spark: SparkSession, name: str) -> str:
    return posixpath.join(warehouse_dir(spark), name)


def source_scoped_location(spark: SparkSession, name: str, source: str) -> str:
    """Location of a job's state that must not be shared between different source folders."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return posixpath.join(warehouse_dir(spark), name, tag)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or posixpath.join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: computes ``df`` once and cuts its lineage (survives lost executors).

    Writing a reliable checkpoint runs the plan again after the action that
    triggers it, unless its rows are held; so they are persisted for the write
    and released once the files are in the checkpoint folder.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def write_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = (),
                fmt: str = "parquet", **options: str) -> DataFrame:
    """Overwrite table ``name`` in the warehouse and return a scan of what was written."""
    spark = df.sparkSession
    path = table_location(spark, name)
    writer = df.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = spark.read.format(fmt).options(**options)
    if fmt != "parquet":
        reader = reader.schema(df.schema)
    return reader.load(path).select(*df.columns)
