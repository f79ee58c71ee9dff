"""How plans change over time: versions of stories, hours left by week, scores by month.

Weeks and months are few for any story or plan, so windows over them stay
small. Nothing else here runs in a window: neighbouring states of a story are
found by their positions in one distributed sort, which splits even a story
with very many edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.functions.columns import comparable_expr, fold_nan, missing, row_fingerprint
from tablecheck.operators.joins import join_null_safe, with_repeated_fingerprint
from tablecheck.operators.ordering import with_sorted_position
from tablecheck.plans.metrics import additive_counts
from tablecheck.plans.notes import DAY_MICROS, distinct_notes, progress_notes, week_start_utc, with_parsed_hours
from tablecheck.plans.quality import QualityReport
from tablecheck.plans.stories import PLAIN_SPEC, PLAN_COLUMNS, STORY_KEY, plain_spec, plans, specs, stories
from tablecheck.sources.audit import read_runs, write_runs
from tablecheck.sources.storage import new_output_dir, stored, write_and_read


def preferred(columns: list[str]) -> Column:
    """Struct whose ``min`` is the row with the largest line_no, then the first in the columns' order (NULLs last)."""
    order = [x for c in columns for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    return F.struct((-F.col("line_no")).alias("last_line"), *order)


def story_states(st: DataFrame) -> DataFrame:
    """One row per (plan_id, Story_ID, edited_at) with the plan columns; NaN hours as NULL. Rows without a Story_ID are left out."""
    rest = [c for c in PLAN_COLUMNS if c != "Story_ID"]
    rows = st.where("Story_ID IS NOT NULL").groupBy(*STORY_KEY, "edited_at").agg(F.min(preferred(rest)).alias("s"))
    picked = rows.select(*STORY_KEY, "edited_at", *[F.col("s")[c].alias(c) for c in rest])
    return picked.withColumn("Est_Hours", fold_nan(picked, "Est_Hours"))


# ---------------------------------------------------------------------------
# Versions of stories


def _versions_of_edited(states: DataFrame) -> DataFrame:
    order = [F.col("plan_id"), F.col("Story_ID"), F.col("edited_at").asc_nulls_first()]
    same_story = (F.col("plan_id") == F.col("b.plan_id")) & (F.col("Story_ID") == F.col("b.Story_ID"))
    placed = with_sorted_position(states, order, "place")
    before = placed.select((F.col("place") + 1).alias("place"), F.struct(*STORY_KEY, *[c for c in PLAN_COLUMNS if c != "Story_ID"]).alias("b"))
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("b")[c]), F.lit(c)) for c in PLAN_COLUMNS]))
    first = ~F.coalesce(same_story, F.lit(False))
    compared = placed.join(before, "place", "left").withColumn("changed", F.when(first, F.array().cast("array<string>")).otherwise(differs)).withColumn("first", first)
    starts = compared.where("first OR size(changed) > 0").drop("place", "b")
    placed = with_sorted_position(starts, order, "place")
    after = placed.select((F.col("place") - 1).alias("place"), F.struct(*STORY_KEY, "edited_at").alias("b"))
    zero = placed.where("first").select(*STORY_KEY, F.col("place").alias("zero"))
    return placed.join(after, "place", "left").join(zero, STORY_KEY).select(
        *STORY_KEY, (F.col("place") - F.col("zero") + 1).cast("int").alias("version"), F.col("edited_at").alias("valid_from"),
        F.when(same_story, F.col("b.edited_at")).alias("valid_to"), *[c for c in PLAN_COLUMNS if c != "Story_ID"], "changed",
    )


def story_versions(st: DataFrame) -> DataFrame:
    """Every version of each story with the plan columns, from when to when it was valid, and the columns that changed.

    Successive states that are equal in all plan columns (missing equal to
    missing) are one version; a return to earlier content is a new one.
    """
    states = stored(story_states(st))
    edited = states.groupBy(*STORY_KEY).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    once = states.join(edited, STORY_KEY, "left_anti").select(
        *STORY_KEY, F.lit(1).alias("version"), F.col("edited_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        *[c for c in PLAN_COLUMNS if c != "Story_ID"], F.array().cast("array<string>").alias("changed"),
    )
    return once.unionByName(_versions_of_edited(states.join(edited, STORY_KEY, "left_semi")))


def story_history(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Every version of each story with the time it was valid, written as a table with all plan columns."""
    table = write_and_read(story_versions(stories(spark, folder)), out_path or new_output_dir(spark, "story_history"))
    return table.select(*STORY_KEY, "version", "valid_from", "valid_to", "Phase", "Type", "Est_Hours", "changed")


# ---------------------------------------------------------------------------
# Hours left


def _hours_of_states(st: DataFrame) -> DataFrame:
    """``story_states`` with the estimated hours alone.

    Most states have one row, whose texts aren't needed to choose it. Only rows
    that share story and edit time are compared, and shuffled, with all columns.
    """
    columns = [*STORY_KEY, "edited_at", "Est_Hours"]
    h1, h2 = row_fingerprint(st, [*STORY_KEY, "edited_at"])
    tagged = st.where("Story_ID IS NOT NULL").withColumns({"__h1": h1, "__h2": h2})
    alone = with_repeated_fingerprint(tagged, "left_anti", exact=False)
    several = story_states(with_repeated_fingerprint(tagged, exact=False))
    return alone.withColumn("Est_Hours", fold_nan(alone, "Est_Hours")).select(columns).unionByName(several.select(columns))


def plan_burndown(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated hours left in each plan at the end of every week in which hours were logged.

    A story's hours left fall with its logged hours and never below zero, so
    the changes of all stories in a week add up to the plan's change.
    """
    rule = plain_spec(spark, folder).rule("range", "Est_Hours")
    latest = _hours_of_states(stories(spark, folder)).groupBy(*STORY_KEY).agg(F.max(F.struct("edited_at", "Est_Hours")).alias("s"))
    estimates = latest.where(F.col("s.Est_Hours").between(rule.lo, rule.hi)).select(*STORY_KEY, F.col("s.Est_Hours").cast("decimal(28,15)").alias("estimate"))

    # Decimals with 15 digits after the point hold the hours as typed; each step leaves room for the next sum.
    exact = lambda c: c.try_cast("decimal(37,15)")
    notes = with_parsed_hours(distinct_notes(progress_notes(spark, folder))).where("status = 'ok' AND Story_ID IS NOT NULL")
    weekly = notes.groupBy(*STORY_KEY, week_start_utc(F.col("noted_at")).alias("week_start")).agg(F.sum(F.col("parsed").cast("decimal(20,0)")).alias("logged"))
    by_week = Window.partitionBy(*STORY_KEY).orderBy("week_start")
    left = F.greatest(F.lit(0).cast("decimal(37,15)"), F.col("estimate") - exact(F.sum("logged").over(by_week)))
    story = weekly.join(estimates, STORY_KEY).withColumn("left", exact(left))
    story = story.withColumn("before", F.coalesce(F.lag("left").over(by_week), exact(F.col("estimate"))))
    change = story.groupBy("plan_id", "week_start").agg(
        F.sum(F.col("left") - F.col("before")).alias("hours"), F.sum((F.col("left") > 0).cast("long") - (F.col("before") > 0).cast("long")).alias("stories")
    )
    totals = estimates.groupBy("plan_id").agg(F.sum("estimate").alias("estimate"), F.count("*").alias("n"))
    so_far = Window.partitionBy("plan_id").orderBy("week_start")
    hours = lambda c: F.round(c, 6).cast("double")
    return change.join(totals, "plan_id").select(
        "plan_id", "week_start", hours(F.col("estimate")).alias("est_hours"),
        hours(exact(F.col("estimate")) + exact(F.sum("hours").over(so_far))).alias("left_hours"),
        (F.col("n") + F.sum("stories").over(so_far)).alias("n_open"),
    )


# ---------------------------------------------------------------------------
# Scores by month


def _surplus_by_run(st: DataFrame) -> DataFrame:
    """Copies beyond the first per (plan_id, run_id); the first copy is the one of the earliest run.

    Only rows whose fingerprint repeats are grouped by their full values.
    """
    h1, h2 = row_fingerprint(st, PLAN_COLUMNS)
    values = [comparable_expr(F.col(c), st.schema[c].dataType).alias(c) for c in PLAN_COLUMNS]
    rows = with_repeated_fingerprint(st.select("plan_id", "run_id", *values, h1.alias("__h1"), h2.alias("__h2")), keys=["plan_id"])
    firsts = rows.groupBy("plan_id", *PLAN_COLUMNS).agg(F.min("run_id").alias("run_id"))
    both = rows.select("plan_id", "run_id", F.lit(1).alias("n")).unionByName(firsts.select("plan_id", "run_id", F.lit(-1).alias("n")))
    return both.groupBy("plan_id", "run_id").agg(F.sum("n").alias("__n_surplus"))


def monthly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``(run_id, plan_id, n_rows, score, rating)`` of each plan as of the end of each month with edits.

    Every row is counted once, in its first month (the first of all when it has
    no edit time), and a month's totals are the sums up to it.
    """
    st = stories(spark, folder)
    day = F.date_from_unix_date(F.floor(F.unix_micros("edited_at") / F.lit(DAY_MICROS)).cast("int"))
    month = F.substring(day.cast("string"), 1, 7)
    runs = sorted(r.m for r in st.select(month.alias("m")).where("m IS NOT NULL").distinct().collect())  # calendar months
    st = st.withColumn("run_id", F.coalesce(month, F.lit(runs[0] if runs else None)))
    all_specs = list(specs(spark, folder).values())
    aggs, layout = additive_counts(st, all_specs, PLAN_COLUMNS, ["plan_id", "run_id"])
    counts = join_null_safe(st.groupBy("plan_id", "run_id").agg(*aggs), _surplus_by_run(st), ["plan_id", "run_id"], "left")
    names = [c for c in counts.columns if c.startswith("__")]
    later = F.filter(F.lit(runs).cast("array<string>"), lambda r: r >= F.col("first"))
    grid = counts.groupBy("plan_id").agg(F.min("run_id").alias("first")).select("plan_id", F.explode(later).alias("run_id"))
    so_far = Window.partitionBy("plan_id").orderBy("run_id")
    totals = join_null_safe(grid, counts, ["plan_id", "run_id"], "left").select(
        "plan_id", "run_id", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far).alias(c) for c in names]
    )
    spec_of = join_null_safe(grid, plans(spark, folder).select("plan_id", "spec_id"), ["plan_id"])
    report = QualityReport(
        totals, all_specs, PLAN_COLUMNS, group_cols=["plan_id", "run_id"], group_specs=spec_of, default_spec=PLAIN_SPEC, metrics=(totals, layout)
    )
    return report.scores().select("run_id", "plan_id", "n_rows", "score", "rating")


def table_quality_trend(spark: SparkSession, folder: str, audit_root: str | None = None) -> DataFrame:
    """Score of every plan at the end of each month, and whether it got better or worse since the month before.

    The scores are kept in an audit table with a partition per run; a run that
    is repeated replaces its own rows. The trend is read from that table.
    """
    root = audit_root or new_output_dir(spark, "quality_trend")
    scores = stored(monthly_scores(spark, folder))
    write_runs(scores, root)
    if scores.isEmpty():
        runs = scores
    else:
        runs = read_runs(spark, root)
    previous = F.lag("score").over(Window.partitionBy("plan_id").orderBy("run_id"))
    step = F.col("score") - F.col("prev_score")
    trend = F.when(step.isNull(), "new").when(step > 1e-9, "better").when(step < -1e-9, "worse").otherwise("same")
    return runs.withColumn("prev_score", previous).select("run_id", "plan_id", "n_rows", "score", "rating", "prev_score", trend.alias("trend"))
