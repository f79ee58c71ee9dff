"""Row positions in stored order: a stable 0-based index for every row of a table.

Stored order is the table's files by path, then the rows within each file.
Parquet exposes each row's position in its file (``_metadata.row_index``), so
a row's index is its file's offset plus that position. Offsets need one count
per file, computed once and broadcast: the table of files is as small as the
file listing the driver already holds. Positions depend only on the files, so
every later pass over the same files sees the same positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_parquet_with_row_index(spark: SparkSession, path: str, name: str = "row_idx") -> DataFrame:
    """Read Parquet files and add ``name``, the row's position in stored order."""
    df = spark.read.parquet(path)
    tagged = df.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__pos"))
    sizes = tagged.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    # One row per file; the running sum orders files by path.
    offsets = sizes.select(
        "__file",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    out = tagged.join(F.broadcast(offsets), "__file", "inner")
    return out.withColumn(name, (F.col("__off") + F.col("__pos")).cast("bigint")).drop("__file", "__pos", "__off")


def with_row_index(df: DataFrame, order_by=None, name: str = "row_idx") -> DataFrame:
    """Add ``name``, each row's 0-based position in ``order_by`` (column names or Columns, unique together).

    For positions in stored file order read the table with
    :func:`read_parquet_with_row_index` instead.
    """
    from tablecheck.operators.ordering import with_sorted_position

    if not order_by:
        raise ValueError("give a unique order; stored order needs read_parquet_with_row_index")
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return with_sorted_position(df, order, name)
