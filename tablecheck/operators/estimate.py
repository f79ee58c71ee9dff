"""Estimate a story's hours from its task list, learned from rows with valid hours.

A story's Tasks list its parts with hours, as in ``Review backfills (2 hrs)``.
The model is ``hours = task_hours + offset``, where ``task_hours`` is the sum of
the listed hours and ``offset`` is the median residual of the training rows of
the same Type (all training rows when the Type is unseen). Rows whose Tasks
list no hours fall back to the median training hours of their Type. Both
medians are approximate percentiles, grouped by Type, so training is one
aggregate over the table; predictions are clipped to the valid range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.columns import missing
from tablecheck.operators.joins import join_null_safe
from tablecheck.spec import Rule

# An hours mark inside a task list: "(3 hrs)", "(1.5 hr)".
TASK_HOURS_PATTERN = r"\(([0-9]+(?:\.[0-9]+)?) hrs?\)"
HELD_OUT_EVERY = 5


def task_hours(tasks):
    marks = F.regexp_extract_all(tasks, F.lit(TASK_HOURS_PATTERN), 1)
    total = F.aggregate(marks, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return F.when(F.size(marks) > 0, total)


def predict_hours(st: DataFrame, hours_rule: Rule, accuracy: int = 10_000) -> DataFrame:
    lo, hi = float(hours_rule.lo), float(hours_rule.hi)
    valid = ~missing(st, "Est_Hours") & F.col("Est_Hours").between(lo, hi)
    rows = st.select(
        "plan_id",
        "line_no",
        "Type",
        "Est_Hours",
        valid.alias("__valid"),
        (valid & (F.pmod(F.col("line_no"), F.lit(HELD_OUT_EVERY)) == 0)).alias("held_out"),
        task_hours(F.col("Tasks")).alias("__task_hours"),
    )
    train = rows.where(F.col("__valid") & ~F.col("held_out"))
    resid = F.col("Est_Hours") - F.col("__task_hours")
    by_type = train.groupBy("Type").agg(
        F.percentile_approx("Est_Hours", 0.5, accuracy).alias("__med_hours"),
        F.percentile_approx(F.when(F.col("__task_hours").isNotNull(), resid), 0.5, accuracy).alias("__med_resid"),
    )
    overall = train.agg(
        F.percentile_approx("Est_Hours", 0.5, accuracy).alias("__all_hours"),
        F.percentile_approx(F.when(F.col("__task_hours").isNotNull(), resid), 0.5, accuracy).alias("__all_resid"),
    )
    targets = rows.where(F.col("held_out") | ~F.col("__valid"))
    # overall has one row; by_type one row per distinct Type, joined by a lookup
    # join that spreads the most common Types over many tasks.
    known = by_type.where(F.col("Type").isNotNull())
    model = join_null_safe(targets.join(F.broadcast(overall), how="cross"), known, ["Type"], "left")
    offset = F.coalesce(F.col("__med_resid"), F.col("__all_resid"), F.lit(0.0))
    base = F.coalesce(F.col("__med_hours"), F.col("__all_hours"), F.lit((lo + hi) / 2))
    raw = F.when(F.col("__task_hours").isNotNull(), F.col("__task_hours") + offset).otherwise(base)
    return model.select("plan_id", "line_no", "held_out", F.least(F.greatest(raw, F.lit(lo)), F.lit(hi)).alias("predicted"))
