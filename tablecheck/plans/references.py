"""References between the plan tables that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.sources.tables import load_table

#: Tables that name a plan.
WITH_PLAN = ("stories", "plan_files", "returned_files", "progress_notes")


def unmatched(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Values of ``keys`` in ``rows`` that ``known`` lacks, with their number of rows; values with a NULL are not checked.

    Rows are counted before the join, so a value named by very many rows is one row there.
    """
    named = rows.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("n_rows"))
    return named.join(known.select(*keys).distinct(), keys, "left_anti")


def broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Plans and stories that some table names but that don't exist: source, target, plan_id, Story_ID, n_rows."""
    plans, stories, notes = (load_table(spark, folder, t) for t in ("plans", "stories", "progress_notes"))
    found = [
        unmatched(load_table(spark, folder, t).select("plan_id"), plans, ["plan_id"]).select(
            F.lit(t).alias("source"), F.lit("plans").alias("target"), "plan_id", F.lit(None).cast("string").alias("Story_ID"), "n_rows"
        )
        for t in WITH_PLAN
    ]
    lost = unmatched(notes.select("plan_id", "Story_ID"), stories, ["plan_id", "Story_ID"])
    found.append(lost.select(F.lit("progress_notes").alias("source"), F.lit("stories").alias("target"), "plan_id", "Story_ID", "n_rows"))
    return reduce(DataFrame.unionByName, found)
