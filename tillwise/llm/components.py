"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import stored


def local_roots(left: np.ndarray, right: np.ndarray, n: int, roots: np.ndarray | None = None) -> np.ndarray:
    """Smallest reachable item of each of ``n`` items, given links and roots found before.

    Emitting (item, root) instead of the links keeps a dense group at one edge per item.
    """
    roots = np.arange(n) if roots is None else roots
    while True:
        a, b = roots[left], roots[right]
        open_links = a != b
        if not open_links.any():
            return roots
        left, right, a, b = left[open_links], right[open_links], a[open_links], b[open_links]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (deeper := roots[roots] != roots).any():
            roots[deeper] = roots[roots[deeper]]


def digest(edges: DataFrame):
    """Differs whenever the set of edges does."""
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges(a, b)``: ``node, component``.

    Alternates two steps until nothing changes: every larger neighbour of a node is
    linked to its smallest neighbour, then every smaller one too. Trees flatten to
    stars in a few passes. Minima are combined before they are shuffled and joined
    back to the edges, so a node with very many neighbours is never gathered in one
    place. Nodes without an edge to another node are absent.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = digest(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = stored(large.where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.greatest("b", "root").alias("a"), F.least("b", "root").alias("b"))
        edges = stored(small.union(least).where("a <> b").distinct())
        now = digest(edges)
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
