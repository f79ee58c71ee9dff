"""Clusters of integer vectors around centroids, computed with Spark's own expressions.

All arithmetic is on whole numbers, so results depend neither on the order of
rows nor on the number of partitions. Each pass sends the centroids to the
tasks as a literal in the plan and brings back one row of sums for each.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.sources.storage import stored

#: Components may lie this far from 0, so that distances fit 64 bits for up to 64 components.
LIMIT = 1 << 27


def whole_vectors(rows: DataFrame, id_col: str, vector: str, length: int, scale: int) -> DataFrame:
    """``(id, v)``: vectors of ``length`` components, each as ``floor(scale * x)``.

    Null vectors, other lengths, null and non-finite components are left out,
    and so are vectors with a component beyond ``LIMIT``.
    """
    scaled = rows.select(F.col(id_col).alias("id"), F.transform(vector, lambda x: x.cast("double") * scale).alias("v"))
    # NaN compares as larger than any number.
    fits = F.forall("v", lambda x: F.coalesce((x >= -LIMIT) & (x < LIMIT + 1), F.lit(False)))
    return scaled.where((F.size("v") == length) & fits).select("id", F.transform("v", lambda x: F.floor(x)).alias("v"))


def _product(a: str | Column, b: str | Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def nearest(centroids: Sequence[Sequence[int]]) -> Column:
    """Struct of the squared ``distance`` from ``v`` to the nearest centroid and its number, ``cluster``; ties go to the smaller number.

    ``squares`` is the sum of the squares of ``v``.
    """
    # Constants in the plan: each centroid with the sum of its squares, as |v - c|^2 = |v|^2 - 2 v.c + |c|^2.
    known = F.from_json(F.lit(json.dumps([{"c": list(c), "s": sum(x * x for x in c)} for c in centroids])), "array<struct<c: array<bigint>, s: bigint>>")
    distance = lambda c: F.col("squares") + c["s"] - 2 * _product("v", c["c"])
    return F.array_min(F.transform(known, lambda c, k: F.struct(distance(c).alias("distance"), k.alias("cluster"))))


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the mean of its vectors, rounded down; those without vectors stay."""
    columns = [F.sum(F.get("v", F.lit(k))).alias(f"s{k}") for k in range(len(centroids[0]))]
    sums = vectors.select("v", nearest(centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(F.count("*").alias("n"), *columns)
    new = list(centroids)
    for r in sums.collect():  # one row for each centroid at most
        new[r.cluster] = [total // r.n for total in r[2:]]
    return new


def centroid_clusters(rows: DataFrame, id_col: str, vector: str, length: int = 64, clusters: int = 40, rounds: int = 5, scale: int = 256, seed: str = "2") -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` of every vector that :func:`whole_vectors` keeps.

    The first centroids are the vectors whose ``seed:id`` has the smallest
    SHA-256. ``distance`` is squared; inertias are its sums over the cluster and
    over all vectors, null beyond 64 bits. Vectors without an id are assigned
    and count, but are no first centroids. Repeated rows all count. With fewer
    vectors than ``clusters`` there are fewer centroids, and without any there
    are no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    vectors = stored(whole_vectors(rows, id_col, vector, length, scale).withColumn("squares", _product("v", "v")))
    first = vectors.where("id IS NOT NULL").orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "v").limit(clusters)
    centroids = [list(r.v) for r in first.select("v").collect()]
    if not centroids:
        centroids = [[0] * length]
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    assigned = stored(vectors.select("id", nearest(centroids).alias("near")).select("id", F.col("near.cluster"), F.col("near.distance")))
    total = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    sums = [(r.cluster, r.total) for r in assigned.groupBy("cluster").agg(total("distance").alias("total")).collect()]
    fit = lambda x: int(x) if x < 1 << 63 else None
    inertia = fit(sum(t for _, t in sums))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    known = spark.createDataFrame([(k, fit(t), inertia, digests[k]) for k, t in sums], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
