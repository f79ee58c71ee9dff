"""Repairs of story rows that need no guess, and estimates that their own tasks contradict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.operators.duplicates import dedupe
from tablecheck.plans.stories import ROW_EQUALITY, plain_spec, plan_report, stories
from tablecheck.sources.storage import new_output_dir, write_and_read

#: White space that people type without seeing it: space, tab, line feed, carriage return, no-break space.
_SPACE = "[ \\t\\n\\r\\u00A0]+"
_TASK_HOURS = r"(?s)^.*\(([0-9]{1,4}) hrs?\)\z"


def _loose(text: Column) -> Column:
    """The text without regard to ASCII case, runs of white space and white space at the ends."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(lower, _SPACE, " "))


def _allowed_value(column: str, allowed: tuple[str, ...]) -> Column:
    """The allowed value that the cell means, or the cell itself where it means none."""
    out = F.when(F.col(column).isin(list(allowed)), F.col(column))
    for value in allowed:
        out = out.when(_loose(F.col(column)) == _loose(F.lit(value)), F.lit(value))
    return out.otherwise(F.col(column))


def repair_stories(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the stories with typing slips and surplus copies mended; returns each plan's score before and after.

    Phase and Type values that differ from an allowed one only in case or white
    space become that value; then one row of each group of equal rows stays
    (smallest line_no, then earliest edit). Misspellings stay as they are.
    """
    st, spec = stories(spark, folder), plain_spec(spark, folder)
    fixed = {c: _allowed_value(c, spec.rule("one_of", c).allowed) for c in ("Phase", "Type")}
    n_fixed = sum((F.coalesce(value != F.col(c), F.lit(False)).cast("long") for c, value in fixed.items()), F.lit(0))

    prefer = [F.col("line_no"), F.col("edited_at").isNull(), F.col("edited_at")]
    keep = [c for c in st.columns if c not in ROW_EQUALITY] + ["Est_Hours"]
    mended = dedupe(st.withColumns(fixed), ROW_EQUALITY, prefer, keep=keep).select(*st.columns)
    mended = write_and_read(mended, out_path or new_output_dir(spark, "stories_repaired"))

    before = plan_report(spark, folder, st, {"n_fixed": F.sum(n_fixed)}).scores().select("plan_id", "n_rows", "n_fixed", F.col("score").alias("score_before"))
    after = plan_report(spark, folder, mended).scores().select("plan_id", F.col("n_rows").alias("n_left"), F.col("score").alias("score_after"))
    return before.join(after, "plan_id").select("plan_id", "n_rows", "n_fixed", (F.col("n_rows") - F.col("n_left")).alias("n_dropped"), "score_before", "score_after")


def estimates_vs_task_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Story rows whose estimate differs from the hours that all of their tasks list, as in ``Learn recursion (2 hrs)``.

    Rows without an estimate, without tasks or with a task that lists no hours are not judged.
    """
    hours = F.transform(F.split("Tasks", r" \| "), lambda task: F.regexp_extract(task, _TASK_HOURS, 1).try_cast("bigint"))
    listed = stories(spark, folder).select("plan_id", "line_no", "Story_ID", hours.alias("hours"), "Est_Hours")
    listed = listed.where(F.forall("hours", lambda h: h.isNotNull()) & ~F.isnan("Est_Hours"))
    total = F.aggregate("hours", F.lit(0).cast("bigint"), lambda a, h: a + h)
    summed = listed.select("plan_id", "line_no", "Story_ID", F.size("hours").alias("n_tasks"), total.alias("task_hours"), "Est_Hours")
    return summed.where("Est_Hours != task_hours")
