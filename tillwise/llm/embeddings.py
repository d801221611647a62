"""Near-duplicate vectors by cosine similarity within k-means cells.

Spherical k-means, fitted on a bounded sample, places each vector in the cell of its nearest
centre. A label is divided into as many cells as its own number of vectors asks for. A
vector also visits other cells that lie so close that a similar vector may be beyond the
border: all of them for an exact result, or the nearest few, so that work grows with the
table. Every pair that meets is judged by its cosine and counts for both vectors once.
Equal vectors of one label are compared once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.common import stored
from tillwise.llm.components import connected_components, local_roots

SAMPLE = 20_000      # vectors that the centres are fitted on
CELL_VECTORS = 8_192
MAX_CELLS = 4_096    # bounds the centres sent to each task
BLOCK = 8_192
ROWS_AT_ONCE = 256


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, passes: int = 12, seed: int = 7) -> np.ndarray:
    """Unit centres; a cell that runs empty takes a random vector instead."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(passes):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        empty = np.linalg.norm(sums, axis=1) < 1e-9
        sums[empty] = vectors[rng.integers(len(vectors), size=int(empty.sum()))]
        centres = unit(sums)
    return np.unique(centres, axis=0)


def cells_to_visit(vectors: np.ndarray, centres: np.ndarray, similarity: float, visits: int | None) -> np.ndarray:
    """Cells that may hold a similar vector, one row per vector, its own first; -1 fills up short rows.

    A vector at angle g from the border between two cells is at least g away from all
    vectors beyond it, so only borders within the linking angle matter.
    """
    dots = vectors @ centres.T
    nearest = np.argsort(-dots, axis=1, kind="stable")[:, :visits]
    own = nearest[:, 0]
    reach = np.sqrt(1 - similarity * similarity) + 1e-9
    gaps = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    beyond = np.take_along_axis(dots, own[:, None], 1) - np.take_along_axis(dots, nearest, 1) > reach * gaps[own[:, None], nearest]
    beyond[:, 0] = False
    return np.where(beyond, -1, nearest)


def compare_block(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links and a root for every linked row, from comparing the rows that ask with those that answer.

    Rows ask in their own cell only. A pair from two cells may meet in both; then the cell with
    the lower number counts it. What a visitor finds there counts for it as well.
    """
    ids, copies, home = (rows[c].to_numpy() for c in ("id", "copies", "home"))
    vectors, visited = unit(np.stack(rows["embedding"])), np.stack(rows["visited"])
    links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
    asks, target = np.flatnonzero(rows["asks"]), np.flatnonzero(rows["answers"])
    for start in range(0, len(asks), ROWS_AT_ONCE):
        some = asks[start:start + ROWS_AT_ONCE]
        a, b = np.nonzero(vectors[some] @ vectors[target].T >= similarity)
        a, b = some[a], target[b]
        visitor = home[b] != home[a]
        elsewhere = np.zeros(len(a), bool)
        elsewhere[visitor] = (visited[a[visitor]] == home[b[visitor], None]).any(1) & (home[b[visitor]] < home[a[visitor]])
        met = (ids[a] != ids[b]) & ~elsewhere
        a, b, visitor = a[met], b[met], visitor[met]
        np.add.at(links, a, copies[b])
        np.add.at(links, b[visitor], copies[a[visitor]])
        roots = local_roots(a, b, len(ids), roots)
    told = (links > 0) | (roots != np.arange(len(ids)))
    return pd.DataFrame({"id": ids[told], "links": links[told], "root": ids[roots[told]]})


def similar_vectors(vectors: DataFrame, similarity: float = 0.93, visits: int | None = None) -> DataFrame:
    """Links and groups of ``vec_id, embedding, label``: ``vec_id, n_links, component_id, kept``.

    Vectors link when their labels are equal and their cosine, in double precision, is at
    least ``similarity`` (above 0). A null label, and a vector that is null, empty, zero or
    holds a null or a non-finite component, links with nothing. ``component_id`` is the smallest
    ``vec_id`` reachable over links, and only that vector of a group is ``kept``.
    ``visits`` bounds the cells in which a vector looks for links; without it none is missed. With
    3, over 95% of random pairs at a cosine of 0.93 are found, and all while a label fits three cells.
    An empty table gives an empty result. Vectors of different lengths are not compared. Different vectors that share an id, or
    have none, link like any others; in a group without any id all are kept.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    rows = stored(rows.withColumn("usable", usable))
    distinct = stored(rows.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).withColumns(
            {"size": F.size("embedding"), "id": F.monotonically_increasing_id()}))

    found = None
    for (size,) in distinct.select("size").distinct().collect():  # embedding models in the table, mostly one
        linked = stored(links_of_size(distinct.where(F.col("size") == size), similarity, visits))
        found = linked if found is None else found.union(linked)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = groups.withColumnRenamed("node", "id")
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    member = stored(distinct.join(counted, "id", "left").join(groups, "id", "left").select(
        "label", "embedding", "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component")))
    named = member.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = stored(member.drop("vec_id").join(named, "component").drop("component"))
    joined = rows.where("usable").join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return joined.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def links_of_size(distinct: DataFrame, similarity: float, visits: int | None) -> DataFrame:
    """``id, links, root`` for distinct vectors of one length; an id may have several rows to sum."""
    sample = distinct.orderBy(F.xxhash64("label", "embedding")).limit(SAMPLE).select("embedding").toPandas()
    cells = F.least(F.ceil(F.count("*") / CELL_VECTORS), F.lit(MAX_CELLS)).cast("int")
    of_label = distinct.groupBy("label").agg(cells.alias("cells"))
    centres = spherical_kmeans(unit(np.stack(sample["embedding"])), of_label.agg(F.max("cells")).first()[0])

    def assign(frames):
        for frame in frames:
            for count, part in frame.groupby("cells"):  # a label of few cells uses the first centres
                visited = cells_to_visit(unit(np.stack(part["embedding"])), centres[:count], similarity, visits)
                row, place = np.nonzero(visited >= 0)
                yield part.iloc[row].drop(columns="cells").assign(
                    cell=visited[row, place].astype(np.int32), home=visited[row, 0].astype(np.int32), visited=list(visited[row].astype(np.int32)))

    placed = distinct.join(of_label, "label").select("label", "id", "copies", "embedding", "cells")
    fields = [T.StructField(name, T.IntegerType()) for name in ("cell", "home")]
    schema = T.StructType([*placed.drop("cells").schema.fields, *fields, T.StructField("visited", T.ArrayType(T.IntegerType()))])
    placed = stored(placed.mapInPandas(assign, schema))
    # A large cell is dealt into blocks: asking rows of one block meet answering rows of another.
    blocks = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = placed.join(blocks, ["label", "cell"]).withColumn("own", own).withColumn("other", other)
    at_home, same = F.col("home") == F.col("cell"), F.col("own") == F.col("other")
    answering = dealt.select("*", F.col("other").alias("ask"), F.col("own").alias("answer"), (at_home & same).alias("asks"), F.lit(True).alias("answers"))
    asking = dealt.where(at_home & ~same).select(
        "*", F.col("own").alias("ask"), F.col("other").alias("answer"), F.lit(True).alias("asks"), F.lit(False).alias("answers"))
    return asking.union(answering).groupBy("label", "cell", "ask", "answer").applyInPandas(
        lambda rows: compare_block(rows, similarity), "id long, links long, root long")
