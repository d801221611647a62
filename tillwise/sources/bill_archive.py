"""Sales lines stored for finding single bills, for receipts and complaints.

Lines are sorted by site and bill number across all files, so the value ranges in the file
footers rule out nearly every file and row group for a given bill.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.text import WHITE_SPACE

ORDER = ("site_id", "bill_number")


def store_bills(cleaned: DataFrame, path: str, files: int | None = None) -> None:
    """Replace the archive at ``path`` by cleaned lines, in about ``files`` files (default: one per shuffle partition)."""
    ranged = cleaned.repartitionByRange(files, *ORDER) if files else cleaned.repartitionByRange(*ORDER)
    (ranged.sortWithinPartitions(*ORDER).write.mode("overwrite")
     .option("parquet.bloom.filter.enabled#bill_number", "true").parquet(path))


def find_bills(spark: SparkSession, path: str, bills: Iterable[tuple[int, str]]) -> DataFrame:
    """All stored lines of ``bills``, given as (site, bill number); case and outer white space don't matter."""
    by_site = defaultdict(set)
    for site, number in bills:
        by_site[site].add(number.strip(WHITE_SPACE).upper())
    wanted = [(F.col("site_id") == site) & F.col("bill_number").isin(sorted(numbers)) for site, numbers in sorted(by_site.items())]
    return spark.read.parquet(path).where(reduce(lambda a, b: a | b, wanted, F.lit(False)))
