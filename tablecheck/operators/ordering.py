"""Global positions: number rows 0..n-1 in a sort order without a single-task window.

A ``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted (Spark's distributed sort),
each row takes ``monotonically_increasing_id()`` (partition id in the upper
bits, position within the partition in the lower 33 bits), and each partition's
offset is the number of rows in the partitions before it. Offsets are one row
per partition, a proven small table, so they are broadcast. The sorted rows are
checkpointed first, so every later pass sees the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.sources.storage import checkpointed

_LOW_BITS = 33


def with_sorted_position(df: DataFrame, order: Sequence[Column], name: str = "sort_pos") -> DataFrame:
    """Add ``name``: the row's 0-based position in ``order``. Rows tied on every key take adjacent positions."""
    # Rows equal on every key would all fall in one range; a last key taken from
    # each row's input position (stable for the same input) lets ranges split them.
    tie = F.col("__tie")
    keyed = df.withColumn("__tie", F.monotonically_increasing_id())
    order = list(order) + [tie]
    sorted_df = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = checkpointed(sorted_df.withColumn("__mid", F.monotonically_increasing_id()).drop("__tie"))
    part = F.shiftright(F.col("__mid"), _LOW_BITS)
    local = F.col("__mid") - F.shiftleft(part, _LOW_BITS)
    sizes = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__size"))
    # One row per partition: the running sum runs over a table the size of the partition count.
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna({"__off": 0})
    out = tagged.join(F.broadcast(offsets), part == F.col("__part"), "inner")
    return out.withColumn(name, (F.col("__off") + local).cast("bigint")).drop("__mid", "__part", "__off")
