"""A table that grows by batches: each write adds one partition and rewrites nothing.

A batch that is written again gets a new attempt, and readers take only the
newest attempt of each batch, so a rerun replaces its own rows and no others.
Spark moves files into place when the write commits: a stopped write adds
nothing. Writing a batch without rows changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def files_id(table: DataFrame) -> str:
    """An id of the files that ``table`` is read from: the same for the same files, new when one is added or written again."""
    fields = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    files = table.select(*fields).groupBy("file_path").agg(F.max(F.struct("file_size", "file_modification_time")).alias("state"))
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), "file_path", "state").cast("decimal(38,0)"))
    n, one, two = files.agg(F.count("*"), total(1), total(2)).first()
    return f"{n}-{one or 0}-{two or 0}"


def write_batch(rows: DataFrame, root: str, batch_id: str) -> DataFrame:
    """Add ``rows`` to the table at ``root`` and return the rows of all batches, with their ``batch_id``."""
    named = rows.withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(time.time_ns()))
    named.write.mode("append").partitionBy("batch_id", "attempt").parquet(root)
    fields = [T.StructField(f.name, f.dataType) for f in named.schema]
    table = rows.sparkSession.read.schema(T.StructType(fields)).parquet(root)
    newest = table.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    # One row per batch. Sent to all tasks, since a join by key would put a batch's rows into one.
    return table.join(F.broadcast(newest), ["batch_id", "attempt"], "left_semi").drop("attempt")
