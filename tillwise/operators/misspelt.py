"""Item names that look like typing errors of a name sold more often.

Names within a few edits of each other are found by equality joins. Cut a name into one more
piece than there may be edits: at least one piece survives the edits unchanged and stands at
most that many characters from its place. So names meet on (length, piece number, piece), and
only those that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _numbers(low: Column | int, high: Column | int) -> Column:
    as_column = lambda n: n if isinstance(n, Column) else F.lit(n)
    return F.explode(F.sequence(as_column(low), as_column(high)))


def similar_names(names: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``item_name, other_name, distance`` of different names at most ``distance`` edits apart, both ways round."""
    edge = lambda length, piece: F.floor(length * piece / (distance + 1)).cast("int")
    piece, length = F.col("piece"), F.col("length")
    sized = names.select("item_name", F.char_length("item_name").alias("length"))
    pieces = sized.withColumn("piece", _numbers(0, distance)).select(
        F.col("item_name").alias("other_name"), "length", "piece",
        F.substr("item_name", edge(length, piece) + 1, edge(length, piece + 1) - edge(length, piece)).alias("part"))
    probes = (sized.withColumnRenamed("length", "own_length")
              .withColumn("length", _numbers(F.greatest(F.col("own_length") - distance, F.lit(0)), F.col("own_length") + distance))
              .withColumn("piece", _numbers(0, distance)).withColumn("shift", _numbers(-distance, distance))
              .withColumn("start", edge(length, piece) + F.col("shift"))
              .withColumn("size", edge(length, piece + 1) - edge(length, piece))
              .where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.col("own_length")))
              .select("item_name", "length", "piece", F.substr("item_name", F.col("start") + 1, F.col("size")).alias("part")).distinct())
    met = probes.join(pieces, ["length", "piece", "part"]).where(F.col("item_name") != F.col("other_name"))
    return (met.select("item_name", "other_name").distinct()
            .withColumn("distance", F.levenshtein("item_name", "other_name", distance)).where(F.col("distance") >= 0))


def misspelt_items(lines: DataFrame, distance: int = 2) -> DataFrame:
    """Cleaned names of ``lines`` with their likely right name: the nearest one that is on more lines.

    Ties go to the name on more lines, then to the smaller one in code point order.
    """
    names = lines.groupBy(F.col("item_desc").alias("item_name")).agg(F.count(F.lit(1)).alias("lines"))
    others = names.select(F.col("item_name").alias("other_name"), F.col("lines").alias("other_lines"))
    pairs = (similar_names(names.select("item_name"), distance).join(names, "item_name").join(others, "other_name")
             .where(F.col("other_lines") > F.col("lines")))
    best = F.min(F.struct("distance", (-F.col("other_lines")).alias("rank"), "other_name", "other_lines"))
    return pairs.groupBy("item_name", "lines").agg(best.alias("best")).select(
        "item_name", "lines", F.col("best.other_name").alias("likely_name"), F.col("best.other_lines").alias("likely_lines"), "best.distance")
