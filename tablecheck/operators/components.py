"""Connected components of a graph given as vertex and edge DataFrames.

Edge contraction: each round every vertex that has edges merges into the
neighbour that comes first in the round's order (or stays), and the edges are
rewritten to the merged vertices until none is left. The first round orders by
id, so stars around their smallest member vanish at once; later rounds order
by a fresh hash, which shrinks any graph by a constant factor. Every join is a
plain equi-join of many edge rows with one row per vertex, so adaptive
execution can split the partition of a vertex with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.sources.storage import stored

MAX_ROUNDS = 200


def linked_components(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` (undirected) -> ``(id, component)`` of every vertex with an edge, component = smallest id."""
    edges = stored(
        edges.where(F.col("src") != F.col("dst")).select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    )
    labels = None
    for turn in range(MAX_ROUNDS):
        order = (lambda c: F.col(c)) if turn == 0 else (lambda c, turn=turn: F.xxhash64(F.lit(turn), c))
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = both.groupBy("src").agg(F.min(F.struct(order("dst").alias("o"), F.col("dst").alias("v"))).alias("first"))
        merged = stored(
            first.select(F.col("src").alias("id"), F.when(F.col("first.o") < order("src"), F.col("first.v")).otherwise(F.col("src")).alias("into"))
        )
        if labels is None:
            labels = merged.select("id", F.col("into").alias("label"))
        else:
            step = merged.withColumnRenamed("id", "label")
            labels = labels.join(step, "label", "left").select("id", F.coalesce("into", "label").alias("label"))
        edges = stored(
            edges.join(merged.toDF("src", "a"), "src")
            .join(merged.toDF("dst", "b"), "dst")
            .where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct()
        )
        if edges.isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = stored(labels)
    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    return labels.join(smallest, "label").select("id", "component")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)``, ``edges(src, dst)`` (undirected) -> ``(id, component)``, component = smallest id."""
    linked = linked_components(edges)
    return vertices.select("id").distinct().join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
