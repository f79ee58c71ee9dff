"""Running aggregates over a global order without a single-task window.

The rows are cut into blocks of consecutive positions. Within a block a
window runs over at most ``block_rows`` rows; across blocks, a running
maximum over the per-block maxima (one row per block) supplies what came
before. Rows are shuffled once, by block, and the small per-block table
joins on the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.functions.columns import qcol

BLOCK_ROWS = 1_000_000


def with_running_max_before(
    df: DataFrame, pos_col: str, value_col: str, name: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``name``: the largest ``value_col`` among rows with a smaller ``pos_col`` (NULL if none)."""
    block = F.floor(qcol(pos_col) / F.lit(block_rows)).cast("bigint")
    rows = df.withColumn("__block", block)
    within = Window.partitionBy("__block").orderBy(qcol(pos_col)).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__within", F.max(qcol(value_col)).over(within))
    per_block = rows.groupBy("__block").agg(F.max(qcol(value_col)).alias("__bmax"))
    # One row per block: the running maximum of earlier blocks.
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("__block", F.max("__bmax").over(earlier).alias("__before"))
    out = rows.join(prefix, "__block", "left")
    before = F.greatest(F.col("__before"), F.col("__within"))
    return out.withColumn(name, before).drop("__block", "__within", "__before")
