"""Audit trail: each run's findings appended to a table partitioned by run id.

A run is written with dynamic partition overwrite, so writing run R replaces
the partition ``run_id=R`` and nothing else. Spark stages the new files and
moves them into place at job commit: a stopped run leaves no partial
partition, a restarted run leaves exactly one copy, and other runs remain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def publish(spark: SparkSession, report: DataFrame, root: str, run_id: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Write ``report`` stamped with ``run_id`` and ``run_ts`` (default: now) and return the run's rows."""
    ts = run_ts or dt.datetime.now(dt.timezone.utc)
    stamped = report.select(
        F.lit(run_id).alias("run_id"), F.lit(ts).cast("timestamp").alias("run_ts"), *report.columns
    )
    write_runs(stamped, root)
    return read_run(spark, root, run_id)


def write_runs(report: DataFrame, root: str) -> None:
    """Write ``report(run_id, ...)``; each run replaces its own earlier rows and no others."""
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(root)


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """All runs, ``run_id`` first."""
    found = spark.read.option("basePath", root).parquet(root).schema
    # Run ids are text: left to Spark, "007" would be read as 7 and "2026-01-05" as a date.
    schema = T.StructType([T.StructField("run_id", T.StringType()) if f.name == "run_id" else f for f in found])
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    return df.select("run_id", *[c for c in df.columns if c != "run_id"])


def read_run(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    return read_runs(spark, root).where(F.col("run_id") == run_id)
