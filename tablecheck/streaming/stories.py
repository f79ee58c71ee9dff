"""Streaming validation of story rows as they arrive.

stream_validate_plans
    A plan's score needs its row count, missing cells and rule breaks, which
    add up across batches, and its number of distinct rows, which does not.
    The stream therefore has two branches, added up per plan in one query:
    every row with its defects, and every distinct row once, told apart by a
    SHA-256 digest of its cells in Spark's state store. So the scores are
    right after every batch, and state holds digests instead of long texts.

stream_daily_defects
    Additive daily counts by edit day; a late row updates its own day.

Late rows are simply counted; nothing is dropped by a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.columns import comparable_expr
from tablecheck.plans.metrics import defect_flags
from tablecheck.plans.quality import QualityReport
from tablecheck.plans.stories import PLAIN_SPEC, PLAN_COLUMNS, _defect_counts, plans, specs
from tablecheck.sources.storage import new_output_dir
from tablecheck.sources.tables import table_path
from tablecheck.streaming.sink import keep_totals, read_table_stream, state_partitions

DAY_MICROS = 86_400_000_000


def story_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_stream(spark, table_path(folder, "stories"))


def run_validate_plans(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    root = state_root or new_output_dir(spark, "stream_validate_plans")
    all_specs = list(specs(spark, folder).values())
    plan_spec = plans(spark, folder).select("plan_id", "spec_id")

    rows = story_stream(spark, folder)
    flags, layout = defect_flags(rows, all_specs, PLAN_COLUMNS, ["plan_id"])
    number = lambda condition: F.when(condition, F.lit(1)).otherwise(F.lit(0))
    each = rows.select("plan_id", F.lit(1).alias("__n_rows"), *(number(flag).alias(c) for c, flag in flags.items()), F.lit(0).alias("__n_distinct"))
    cells = F.struct(*(comparable_expr(F.col(c), rows.schema[c].dataType).alias(c) for c in PLAN_COLUMNS))
    once = rows.select("plan_id", F.sha2(F.to_json(cells), 256).alias("row")).dropDuplicates()
    once = once.select("plan_id", *(F.lit(int(c == "__n_distinct")).alias(c) for c in each.columns[1:]))
    totals = each.unionByName(once).groupBy("plan_id").agg(*(F.sum(c).alias(c) for c in each.columns[1:]))

    def scores(batch: DataFrame) -> DataFrame:
        counts = batch.withColumn("__n_surplus", F.col("__n_rows") - F.col("__n_distinct"))
        report = QualityReport(
            counts, all_specs, PLAN_COLUMNS, group_cols=["plan_id"], group_specs=plan_spec,
            default_spec=PLAIN_SPEC, metrics=(counts, layout),
        )
        return report.scores().select("plan_id", "spec_id", "n_rows", "deductions", "score", "rating")

    return keep_totals(totals, root, ["plan_id"], scores, state_partitions(spark, table_path(folder, "stories")))


def run_daily_defects(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    root = state_root or new_output_dir(spark, "stream_daily_defects")
    rows = story_stream(spark, folder)
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("edited_at")) / F.lit(DAY_MICROS)).cast("int"))
    counts = _defect_counts(spark, folder, rows.withColumn("day", day), ["day"])
    return keep_totals(counts, root, ["day"], partitions=state_partitions(spark, table_path(folder, "stories")))
