"""A Merkle manifest of a table: one digest for all rows, and a proof for each row that it is part of it.

Rows are leaves, grouped into trees, and the trees' roots are the leaves of a
top tree. Every node is stored once under its digest, with the digests of its
children. A proof is found from the top: the row's rank, written in base 16,
names the child to follow at each node, and the other children are collected.
Rows under one parent go down together, so the top of the tree is read once
and not once for each row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.operators.joins import join_null_safe
from tablecheck.operators.ordering import with_sorted_position
from tablecheck.sources.storage import new_output_dir, stored

#: Children of a node: 16, so that four bits of a rank choose one.
BITS = 4
WIDTH = 1 << BITS


def row_digest(columns: Sequence[Column]) -> Column:
    """Hex SHA-256 of the values in turn, each as its length in UTF-8 bytes, ``:`` and text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its ``siblings``, level by level."""
    return F.aggregate(siblings, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """Hex SHA-256 of all siblings, level by level from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), ""), 256)


@dataclass(frozen=True)
class Manifest:
    """``leaves(tree, at, row)``, ``subroots(tree, height, digest)`` of their trees, ``top(tree, height, digest)``, and where the nodes are."""

    leaves: DataFrame
    subroots: DataFrame
    top: DataFrame
    nodes: str


def _grow(level: DataFrame, folder: str) -> DataFrame:
    """``level(tree, n, at, digest)``, the leaves of trees with ``n`` leaves -> ``(tree, height, digest)`` of their roots.

    The nodes of each height are written below ``folder``.
    """
    most = level.agg(F.max("n")).first()[0] or 0
    roots, height = level.where("n = 1").select("tree", F.lit(0).alias("height"), "digest"), 0
    while most > 1:
        height, most = height + 1, -(-most // WIDTH)
        children = F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda c: c["digest"])
        nodes = level.where("n > 1").groupBy("tree", "n", F.shiftright("at", BITS).alias("parent")).agg(children.alias("children"))
        nodes = nodes.select("tree", F.shiftright(F.col("n") + WIDTH - 1, BITS).alias("n"), F.col("parent").alias("at"), F.sha2(F.array_join("children", ""), 256).alias("digest"), "children")
        nodes.write.parquet(f"{folder}/{height}")
        level = level.sparkSession.read.schema(nodes.schema).parquet(f"{folder}/{height}")
        roots = roots.unionByName(level.where("n = 1").select("tree", F.lit(height).alias("height"), "digest"))
    return roots


def merkle_manifest(rows: DataFrame, group: str, order: Sequence[str], digest: str) -> Manifest:
    """A tree for each value of ``group`` over its rows' ``digest`` by ``order``, and a top tree over the groups.

    Null sorts first, as a group and within one, and text sorts by its UTF-8
    bytes. Rows that tie on ``order`` follow by digest. All columns of ``rows``
    stay with the leaves.
    """
    spark = rows.sparkSession
    leaves = rows.select(F.col(group).alias("group"), F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row"))
    placed = with_sorted_position(leaves, [F.col("group"), *(F.col("row")[c] for c in order), F.col("digest")], "position")
    groups = placed.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    groups = stored(with_sorted_position(groups, [F.col("group")], "tree"))
    leaves = stored(join_null_safe(placed, groups, ["group"]).select("tree", "n", (F.col("position") - F.col("first")).alias("at"), "digest", "row"))
    folder = new_output_dir(spark, "merkle-nodes")
    subroots = stored(_grow(leaves.drop("row"), f"{folder}/groups"))
    top = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("n"), F.col("tree").alias("at"), "digest")
    return Manifest(leaves.select("tree", "at", "row"), subroots, stored(_grow(top, f"{folder}/top")), folder)


def _level(children: Column, digit: Column) -> Column:
    """The children before and after the one chosen."""
    return F.struct(
        F.array_join(F.slice(children, F.lit(1), digit), "").alias("before"),
        F.array_join(F.slice(children, digit + 2, F.lit(WIDTH)), "").alias("after"),
    )


def _descend(starts: DataFrame, folder: str, wanted: DataFrame | None) -> DataFrame:
    """``starts(tree, height, digest, path, ...)`` -> the lowest nodes, with ``at`` and ``children``; ``path`` has the siblings passed.

    A tree of one leaf comes back with that leaf as its only child. With
    ``wanted(tree, at)``, only the way to these leaves is followed.
    """
    spark = starts.sparkSession
    starts = starts.withColumn("at", F.lit(0).cast("long"))
    found = starts.where("height = 0").withColumn("children", F.array("digest"))
    coming = None
    for height in range(starts.agg(F.max("height")).first()[0] or 0, 0, -1):
        here = starts.where(F.col("height") == height)
        here = here if coming is None else here.unionByName(coming)
        if wanted is not None:
            here = here.join(wanted.select("tree", F.shiftright("at", BITS * height).alias("at")).distinct(), ["tree", "at"], "left_semi")
        # Equal nodes have one digest, so each digest is looked up once.
        nodes = spark.read.parquet(f"{folder}/{height}").groupBy("digest").agg(F.any_value("children").alias("children"))
        # A row has all siblings passed so far: far more than Spark expects of it when it looks for a side to broadcast.
        here = here.join(nodes.hint("merge"), "digest")
        if height == 1:
            return found.unionByName(here)
        forks = here.select("*", F.posexplode("children").alias("digit", "child"))
        coming = forks.withColumn("path", F.concat("path", F.array(_level(F.col("children"), F.col("digit"))))).select(
            *(F.col("child").alias("digest") if c == "digest" else (F.col("at") * WIDTH + F.col("digit")).alias("at") if c == "at" else F.col(c) for c in starts.columns)
        )
    return found


def inclusion_proofs(manifest: Manifest, wanted: Column | None = None) -> DataFrame:
    """``(row, subroot, root, siblings)`` of every leaf, or of those whose ``row`` meets the condition ``wanted``.

    ``siblings`` has an entry for each level from the leaf to the root, with the
    digests before and after the leaf's own node joined to one text each.
    """
    leaves = manifest.leaves if wanted is None else manifest.leaves.where(wanted)
    path = F.array().cast("array<struct<before: string, after: string>>")
    top = manifest.top.select("*", F.col("digest").alias("root"), path.alias("path"))
    trees = None if wanted is None else leaves.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at")).distinct()
    low = _descend(top, f"{manifest.nodes}/top", trees).select("*", F.posexplode("children").alias("digit", "child"))
    starts = low.select(
        (F.col("at") * WIDTH + F.col("digit")).alias("tree"), "root",
        F.when(F.col("height") == 0, F.col("path")).otherwise(F.concat("path", F.array(_level(F.col("children"), F.col("digit"))))).alias("path"),
    )
    starts = stored(starts.join(manifest.subroots.hint("merge"), "tree").withColumn("subroot", F.col("digest")))
    low = _descend(starts, f"{manifest.nodes}/groups", None if wanted is None else leaves)
    asked = leaves.groupBy("tree", F.shiftright("at", BITS).alias("at")).agg(F.collect_list(F.struct((F.col("at") % WIDTH).cast("int").alias("digit"), "row")).alias("asked"))
    found = low.join(asked, ["tree", "at"]).select("*", F.inline("asked"))
    down = F.when(F.col("height") == 0, F.col("path")).otherwise(F.concat("path", F.array(_level(F.col("children"), F.col("digit")))))
    return found.select("row", "subroot", "root", F.reverse(down).alias("siblings"))
