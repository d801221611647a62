"""Till export files as the tills write them: CSV under the tills' own headers.

Columns may come in any order, differ between files and have white space around their
headers; a file without one of the expected headers is rejected.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.sources.schemas import POS_LINES

# Header in the file, without outer white space -> column of the raw sales table.
TILL_HEADERS = {
    "site_id": "site_id", "Date": "date", "Bill Number": "bill_number", "Item Desc": "item_desc",
    "Time": "transaction_time", "Quantity": "quantity", "Rate": "rate", "Tax": "tax",
    "Discount": "discount", "Total": "total", "Category": "category",
}

# Text keeps its commas, quotes, line breaks and outer white space; "" is empty, nothing is NULL.
CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "dateFormat": "yyyy-MM-dd"}
# An absent value is read as \x00: Spark would otherwise turn "" into NULL as well.
READ_CSV_TEXT = {**CSV_TEXT, "multiLine": True, "mode": "FAILFAST", "nullValue": "\x00"}


def file_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The first line of every file, with the files that start with it."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), "value",
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("at"))
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return {r["header"]: r["files"] for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def read_till_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of all files in ``path`` under our column names.

    Raises ``ValueError`` naming the header that a file lacks. Quoted line breaks keep a
    file from being split, so each file is read by one task: tills write one file a night.
    """
    kinds = {f.name: f.dataType for f in POS_LINES.fields}
    parts = []
    for header, files in file_headers(spark, path).items():
        found = [h.strip() for h in next(csv.reader([header.lstrip("\ufeff")]))]
        missing = [h for h in TILL_HEADERS if h not in found]
        if missing:
            raise ValueError(f"{files[0]}: missing header {', '.join(map(repr, missing))}")
        names = [TILL_HEADERS.get(h, f"_other_{i}") for i, h in enumerate(found)]
        schema = T.StructType([T.StructField(n, kinds.get(n, T.StringType())) for n in names])
        rows = (spark.read.schema(schema).options(**READ_CSV_TEXT).csv(files))
        parts.append(rows.select(*TILL_HEADERS.values()))
    if not parts:
        raise ValueError(f"{path}: no till files with a header")
    return reduce(DataFrame.unionByName, parts)
