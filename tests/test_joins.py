"""A join side is broadcast by its measured size, not by its number of rows."""

from pyspark.sql import functions as F

from tillwise.operators.joins import broadcast_if_small


def hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().logical().toString().lower()


def test_size_decides(spark):
    narrow = spark.range(1000).withColumn("name", F.lit("x"))
    wide = spark.range(1000).withColumn("name", F.repeat(F.lit("x"), 1000))
    assert hinted(broadcast_if_small(narrow, 100_000)) and not hinted(broadcast_if_small(wide, 100_000))
    assert not hinted(broadcast_if_small(narrow, 10_000))  # more rows than could fit
    assert hinted(broadcast_if_small(narrow.where("id < 0"), 100_000))
