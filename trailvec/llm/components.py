"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailvec.config import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every end of the links ``a``, ``b``.

    Alternates two steps until nothing moves: every node points its larger
    neighbours at the smallest node that it knows, then its smaller ones.  Both
    steps keep all components; their number grows with the logarithm of the
    component's size.  Each round is checkpointed.  Links of a node to itself
    and links with a null end are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).checkpoint()
    neighbours = Window.partitionBy("a").orderBy("b")
    moved = True
    while moved:
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"), (F.col("low") != F.col("a")).alias("moved"))
        # Repeated links meet here, where they are dropped without another shuffle.
        smaller = larger.withColumn("low", F.first("b").over(neighbours)).distinct()
        end = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        edges = smaller.select(end.alias("a"), F.col("low").alias("b"), (F.col("moved") | (F.col("b") != F.col("low"))).alias("moved")).checkpoint()
        moved = not edges.where("moved").isEmpty()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def roots(size: int, pairs):
    """Smallest position linked to each of ``size`` positions, given arrays of linked pairs one after another."""
    import numpy as np

    parent = np.arange(size)

    def settle() -> None:
        while True:
            above = parent[parent]
            if np.array_equal(above, parent):
                return
            parent[:] = above

    for a, b in pairs:
        while len(a):
            a, b = parent[a], parent[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            settle()
    return parent
