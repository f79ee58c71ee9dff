"""Streaming per-story logged hours over progress notes.

Redelivered notes are dropped by note_id in the state store (their copies can
arrive days apart, so no watermark bounds that state); the remaining notes
feed an additive per-story aggregate in update mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.numbers import parse_integer
from tablecheck.sources.storage import new_output_dir
from tablecheck.sources.tables import table_path
from tablecheck.streaming.sink import keep_totals, read_table_stream, state_partitions


def run_logged_hours(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    root = state_root or new_output_dir(spark, "stream_logged_hours")
    notes = read_table_stream(spark, table_path(folder, "progress_notes"))
    parsed, status = parse_integer(F.col("hours_text"))
    once = notes.dropDuplicates(["note_id"]).where(F.col("Story_ID").isNotNull())
    per_story = (
        once.select("plan_id", "Story_ID", parsed.alias("parsed"), (status == "ok").alias("ok"))
        .groupBy("plan_id", "Story_ID")
        .agg(
            F.count(F.lit(1)).alias("n_notes"),
            F.count_if("ok").alias("n_ok"),
            F.sum(F.col("parsed").cast("decimal(38,0)")).try_cast("bigint").alias("__sum"),
        )
    )

    def hours(batch: DataFrame) -> DataFrame:
        logged = F.when(F.col("n_ok") == 0, F.lit(0).cast("bigint")).otherwise(F.col("__sum"))
        return batch.select("plan_id", "Story_ID", "n_notes", "n_ok", logged.alias("logged_hours"))

    return keep_totals(per_story, root, ["plan_id", "Story_ID"], hours, state_partitions(spark, table_path(folder, "progress_notes")))
