"""Join helpers: null-safe keys, and group sizes attached to rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.columns import qcol

#: Bits in the table of repeated fingerprints.
SLOTS = 1 << 26


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping one copy of each key column.

    Spark plans ``<=>`` keys as ordinary hash/sort keys, so this still shuffles
    (or broadcasts) like a plain equi-join.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("a join needs at least one key column")
    r = right
    renamed = {}
    for k in keys:
        tmp = f"__rk_{len(renamed)}"
        renamed[k] = tmp
        r = r.withColumnRenamed(k, tmp)
    cond = reduce(lambda a, b: a & b, [qcol(k).eqNullSafe(F.col(renamed[k])) for k in keys])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    if how in ("right", "right_outer"):
        for k in keys:
            out = out.withColumn(k, F.col(renamed[k]))
    elif how in ("full", "outer", "full_outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(qcol(k), F.col(renamed[k])))
    return out.drop(*renamed.values())


def attach_group_counts(rows: DataFrame, keys: Sequence[str], count_name: str, min_count: int = 1) -> DataFrame:
    """Add to each row the number of rows sharing its ``keys`` (NULL equal to NULL).

    Rows whose group has fewer than ``min_count`` rows are dropped (``min_count=2``
    keeps only repeated groups). Equivalent to ``count(*) over (partition by keys)``
    without a window, whose partitions can't be split:

    1. every row gets a fingerprint of its keys, and fingerprints are counted
       (a narrow shuffle, combined map-side); one seen once is a group of one;
    2. only rows with a repeated fingerprint are grouped by their exact keys;
    3. the sizes are joined to the rows by fingerprint and exact keys, so equal
       fingerprints of different keys never mix. Adaptive execution broadcasts
       the sizes where they are small and splits the partition of a hot group.
    """
    from tablecheck.functions.columns import row_fingerprint

    keys = list(keys)
    h1, h2 = row_fingerprint(rows, keys)
    tagged = rows.withColumn("__h1", h1).withColumn("__h2", h2)
    sizes = (
        with_repeated_fingerprint(tagged).groupBy("__h1", "__h2", *[qcol(k) for k in keys])
        .agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) >= max(2, min_count))
    )
    out = join_null_safe(tagged, sizes, ["__h1", "__h2", *keys], "inner" if min_count > 1 else "left").drop("__h1", "__h2")
    return out.withColumn(count_name, F.coalesce(qcol(count_name), F.lit(1).cast("bigint")))


def with_repeated_fingerprint(tagged: DataFrame, how: str = "left_semi", keys: Sequence[str] = (), exact: bool = True) -> DataFrame:
    """Rows whose fingerprint (``__h1``, ``__h2``) occurs again within ``keys``; with ``how="left_anti"`` the others.

    Most rows have no copy. A bitmap of the repeated fingerprints, at most 8 MB,
    tells them apart where they are, so that only the others are joined and
    perhaps shuffled with all their columns. Unless ``exact``, that join is left
    out, and rows that share a bit with a repeated fingerprint count as repeated:
    enough for callers that compare full values next.
    """
    columns = [*keys, "__h1", "__h2"]
    repeated = tagged.groupBy(*[qcol(c) for c in columns]).agg(F.count(F.lit(1)).alias("__fn")).where(F.col("__fn") > 1).drop("__fn")
    slot = F.pmod(F.xxhash64(*[qcol(c) for c in columns]), F.lit(SLOTS))
    bits = repeated.groupBy(F.shiftright(slot, 15).alias("__row")).agg(F.bitmap_construct_agg(slot % (1 << 15)).alias("__bits"))
    # A null-safe join adds no filter to one side only, so the fingerprints are counted once for both uses.
    marked = join_null_safe(tagged.withColumn("__row", F.shiftright(slot, 15)), F.broadcast(bits), ["__row"], "left")
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright(slot % (1 << 15), 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), slot % 8).cast("int")) != 0, F.lit(False))
    part = lambda condition: marked.where(condition).select(*[qcol(c) for c in tagged.columns])
    maybe = join_null_safe(part(listed), repeated, columns, how) if exact else part(listed)
    if how == "left_semi":
        return maybe
    return part(~listed).unionByName(maybe) if exact else part(~listed)
