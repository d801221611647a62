"""Dense 1-based row numbers over a total order, without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row into one task. Here
rows are range-partitioned on the order keys (Spark samples the keys to pick
balanced boundaries, so a hot date or site is split across tasks), sorted within
each partition, and numbered as the partition's offset plus the position inside it.
The partitioned rows are checkpointed once: positions and counts come from the same
rows, whichever columns each of them needs. The counts are one row per partition, a
proven small broadcast.

Where the order begins with a column of many values of like size, such as the date of a
sale, :func:`number_by_group` takes each value as a partition. That computes the rows once,
where a range partition also samples them, and stores none in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.storage import materialize

_PID, _MID, _N, _OFF, _GROUP = "__pid", "__mid", "__n", "__off", "__group"


def number_rows(df: DataFrame, order: list[Column], name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: each row's 1-based position in ``order``.

    Rows equal on every order key get consecutive numbers in an unspecified order,
    so include every column that may differ when the numbering must be stable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(ranged.withColumns({_PID: F.spark_partition_id(), _MID: F.monotonically_increasing_id()}))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N))
        .withColumn(_OFF, F.coalesce(F.sum(_N).over(before), F.lit(0)))
        .drop(_N)
    )
    position = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col(_OFF) + position + 1)
        .drop(_PID, _MID, _OFF)
    )


def number_by_group(df: DataFrame, group: str, order: list[Column], name: str, counted: DataFrame | None = None) -> DataFrame:
    """Add ``name``: each row's 1-based position by ``group`` (NULL last), then in ``order``.

    All rows of a group come out of one task, sorted, so a write partitioned by ``group`` needs no
    further shuffle. The groups are ordered in one task and broadcast: one row each. Their rows are
    counted in ``counted``, if given: it has as many rows of each group as ``df``, but takes less to compute.
    """
    before = Window.orderBy(F.col(_GROUP).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        (counted or df).groupBy(F.col(group).alias(_GROUP)).agg(F.count(F.lit(1)).alias(_N))
        .select(_GROUP, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFF))
    )
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return (
        ranked.join(F.broadcast(offsets), F.col(group).eqNullSafe(F.col(_GROUP)))
        .withColumn(name, F.col(_OFF) + F.col(name))
        .drop(_GROUP, _OFF)
    )
