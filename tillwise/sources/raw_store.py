"""The stored raw sales table: full replace, idempotent incremental append, profile.

Layout: ``<raw>/date=<d>/load_id=<id>/part-*.parquet``. Partitioning by date keeps
date filters on the scan; the ``load_id`` sub-partition makes every append
replaceable as a unit. An incremental run writes only its own
``(date, load_id)`` partitions with dynamic partition overwrite, so rerunning the
same batch after a stop rewrites exactly what the first attempt may have left and
never duplicates rows. Per-site high-water marks live in a small state table,
one partition per load, written only after the data commit, so an interrupted
run recomputes the same batch against the same marks.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators.staging import money_to_decimal, normalise_text
from tillwise.sources.schemas import POS_LINES, RAW_SALES
from tillwise.sources.tables import check_schema

LOAD_ID = "load_id"
FULL_LOAD = "full"
RAW_COLUMNS = tuple(f.name for f in RAW_SALES.fields)


def read_exports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Till export files under the declared schema; other columns or types are rejected."""
    if fmt == "parquet":
        check_schema(spark.read.parquet(path).schema, POS_LINES, path)
        return spark.read.schema(POS_LINES).parquet(path)
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        if header != [f.name for f in POS_LINES.fields]:
            raise ValueError(f"{path}: header {header} differs from the declared columns")
        return (spark.read.schema(POS_LINES).option("header", True).option("mode", "FAILFAST")
                .csv(path))
    raise ValueError(f"unsupported export format {fmt!r}")


def clean_exports(exports: DataFrame) -> DataFrame:
    """Cleaned text, DECIMAL(18,4) money, no export stamp: the raw table's columns."""
    return money_to_decimal(normalise_text(exports)).select(*RAW_COLUMNS)


def state_path(raw_path: str) -> str:
    return raw_path.rstrip("/") + "_loads"


def high_water_marks(rows: DataFrame) -> DataFrame:
    return rows.groupBy("site_id").agg(F.max("date").alias("max_date"))


def _by_date(rows: DataFrame) -> DataFrame:
    """Gather the rows of a date for the write, large dates in several tasks, so that dates get few files."""
    return rows.hint("rebalance", "date")


def replace_raw(cleaned: DataFrame, raw_path: str) -> DataFrame:
    """Replace the whole raw table (and its high-water marks); returns a scan of it."""
    spark = cleaned.sparkSession
    (_by_date(cleaned.withColumn(LOAD_ID, F.lit(FULL_LOAD))).write.mode("overwrite")
     .partitionBy("date", LOAD_ID).parquet(raw_path))
    stored = read_raw(spark, raw_path)
    (high_water_marks(stored).withColumn(LOAD_ID, F.lit(FULL_LOAD)).write.mode("overwrite")
     .partitionBy(LOAD_ID).parquet(state_path(raw_path)))
    return stored


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    return spark.read.parquet(raw_path).select(*RAW_COLUMNS)


def append_incremental(cleaned_batch: DataFrame, raw_path: str, load_id: str) -> DataFrame:
    """Append batch rows dated strictly after their site's stored maximum date.

    A site with nothing stored takes all its rows. Returns the rows of this load
    as stored. Rerunning the same ``load_id`` leaves the table as after one run.
    """
    spark = cleaned_batch.sparkSession
    marks = (spark.read.parquet(state_path(raw_path))
             .groupBy("site_id").agg(F.max("max_date").alias("max_date")))
    fresh = (cleaned_batch.join(marks, "site_id", "left")
             .where(F.col("max_date").isNull() | (F.col("date") > F.col("max_date"))))
    return _add_load(fresh, raw_path, load_id)


def _add_load(fresh: DataFrame, raw_path: str, load_id: str) -> DataFrame:
    """Write ``fresh`` as the partitions of one load and note its marks; returns the rows as stored."""
    spark = fresh.sparkSession
    (_by_date(fresh.select(*RAW_COLUMNS).withColumn(LOAD_ID, F.lit(load_id))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date", LOAD_ID).parquet(raw_path))
    appended = spark.read.parquet(raw_path).where(F.col(LOAD_ID) == load_id).select(*RAW_COLUMNS)
    # Marks of this load go to their own state partition, written after the data.
    (high_water_marks(appended).withColumn(LOAD_ID, F.lit(load_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_ID)
     .parquet(state_path(raw_path)))
    return appended


LINE = ("hash_0", "hash_1")


def _hashed(rows: DataFrame) -> DataFrame:
    """Add two hashes that tell different rows apart; a hash passes over NULLs, so their places count as well."""
    nulls = sum(F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(RAW_COLUMNS))
    return rows.withColumns({name: F.xxhash64(F.lit(seed), nulls, *RAW_COLUMNS) for seed, name in enumerate(LINE)})


def backfill(cleaned: DataFrame, raw_path: str) -> DataFrame:
    """Add the rows of a complete export that the raw table lacks, each as often as it is missing.

    Rows are compared as bags, NULL equal to NULL, by 128 bits of hashes: the export is read once, and
    of the stored rows only the hashes are shuffled. What is missing is written as a load of its own, so
    no stored file changes, and a run that was stopped is finished by the next. Returns the added rows.
    """
    stored = _hashed(read_raw(cleaned.sparkSession, raw_path)).groupBy(*LINE).agg(F.count(F.lit(1)).alias("times_stored"))
    copy = F.row_number().over(Window.partitionBy(*LINE).orderBy(LINE[0]))
    missing = (_hashed(cleaned).withColumn("copy", copy).join(stored, [*LINE], "left")
               .where(F.col("copy") > F.coalesce("times_stored", F.lit(0))))
    return _add_load(missing, raw_path, f"backfill-{uuid.uuid4().hex}")


def appended_per_site(appended: DataFrame) -> DataFrame:
    return appended.groupBy("site_id").agg(F.count(F.lit(1)).alias("rows_appended"))


def raw_location(base: str, name: str = "raw_transactions") -> str:
    return posixpath.join(base.rstrip("/"), name)
