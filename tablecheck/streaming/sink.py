"""Streams of running totals, kept as a table with the newest totals of each key."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Batches in which a stream reads the files that its table has.
BATCHES = 4
#: Bytes of a table's files for each partition of its stream's state.
STATE_BYTES = 32 << 20


def _append(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch_id").parquet(table)


def newest_rows(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for each key (NULL equal to NULL), without ``batch_id``."""
    rest = [c for c in table.columns if c not in (*keys, "batch_id")]
    newest = table.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("newest"))
    return newest.select(*(F.col(c) if c in keys else F.col("newest")[c].alias(c) for c in table.columns if c != "batch_id"))


def state_partitions(spark: SparkSession, path: str) -> int:
    """Partitions for the state of a stream over the table at ``path``: one for each core, more for a large table, at most the session's number.

    Every batch opens and saves each partition, which takes longer than the
    work on a small one.
    """
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    size = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(spark.sparkContext.defaultParallelism, -(-size // STATE_BYTES)))


@contextmanager
def _shuffle_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    """A stream started in this block has ``number`` partitions of state, for good: Spark keeps the number with its progress."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, number)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def keep_totals(
    totals: DataFrame, root: str, keys: Sequence[str], finish: Callable[[DataFrame], DataFrame] = lambda rows: rows, partitions: int | None = None
) -> DataFrame:
    """Run the stream ``totals`` over all that has arrived; returns the newest ``finish(totals)`` of each key.

    ``root`` holds the stream's progress and its result table, partitioned by
    batch; a later run with the same ``root`` goes on where this one ends.
    A new stream's state has ``partitions`` partitions, by default the session's number.
    """
    spark, table = totals.sparkSession, f"{root}/table"
    none = finish(spark.createDataFrame([], totals.schema))
    _append(none, table, 0)  # the table exists even if nothing has arrived
    stream = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda batch, batch_id: _append(finish(batch), table, batch_id))
        .trigger(availableNow=True)
    )
    with _shuffle_partitions(spark, partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))):
        query = stream.start()
    query.awaitTermination()
    schema = T.StructType([*none.schema.fields, T.StructField("batch_id", T.LongType())])
    return newest_rows(spark.read.schema(schema).parquet(table), keys)


def read_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream a Parquet table's files in path order; a single-file table streams from its folder by name.

    Each batch visits every partition of the stream's state, so a table of many
    files is read in ``BATCHES`` batches and not file by file.
    """
    table = spark.read.parquet(path)
    schema, files_per_batch = table.schema, -(-len(table.inputFiles()) // BATCHES) or 1
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)
