"""The study-plan domain: story rows, their specs and the plan-quality jobs.

Story rows carry eleven plan columns (the columns of a plan file) plus load
fields: ``plan_id``, ``line_no`` (position in the plan's file) and ``edited_at``.
Plans name the spec they are checked against; a plan absent from ``plans`` is
checked against the plain plan spec.

Each job takes ``(spark, folder)``, reads the tables it needs from the folder
and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.plans.quality import QualityReport
from tablecheck.sources.tables import load_table
from tablecheck.spec import TableSpec, load_specs

# The eleven columns of a plan file, in file order.
PLAN_COLUMNS = [
    "Sprint",
    "Sprint_Name",
    "Phase",
    "Story_ID",
    "Story_Name",
    "Type",
    "Description",
    "Tasks",
    "Est_Hours",
    "Resources",
    "Acceptance_Criteria",
]
LOAD_COLUMNS = ["plan_id", "line_no", "edited_at"]
PLAIN_SPEC = 1


def stories(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "stories")


def plans(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "plans")


def specs(spark: SparkSession, folder: str) -> dict[int, TableSpec]:
    return load_specs(load_table(spark, folder, "spec_columns"), load_table(spark, folder, "spec_rules"))


def plain_spec(spark: SparkSession, folder: str) -> TableSpec:
    return specs(spark, folder)[PLAIN_SPEC]


def table_report(spark: SparkSession, folder: str) -> QualityReport:
    """The whole stories table under the plain spec; rows and keys compare within a plan."""
    return QualityReport(stories(spark, folder), [plain_spec(spark, folder)], PLAN_COLUMNS, scope_cols=["plan_id"])


def plan_report(spark: SparkSession, folder: str, rows: DataFrame | None = None, extra: dict[str, Column] | None = None) -> QualityReport:
    """Every plan under the spec its plan names (the plain spec for unknown plans), judged by ``rows`` or the stories table."""
    return QualityReport(
        stories(spark, folder) if rows is None else rows,
        specs(spark, folder).values(),
        PLAN_COLUMNS,
        group_cols=["plan_id"],
        group_specs=plans(spark, folder).select("plan_id", "spec_id"),
        default_spec=PLAIN_SPEC,
        extra=extra,
    )


# ---------------------------------------------------------------------------
# Whole-table scores


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score (0-100, unrounded) and rating of the whole stories table under the plain spec."""
    return table_report(spark, folder).scores().select("score", "rating")


def score_deductions(spark: SparkSession, folder: str) -> DataFrame:
    """Each penalized category with points above zero: position, category, pct, points."""
    return (
        table_report(spark, folder)
        .deductions()
        .select("position", "category", "pct", "points")
    )


def defect_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of cells missing, rows copied and rows breaking each plain-spec rule."""
    return table_report(spark, folder).rates().select("position", "category", "n_bad", "n_total", "pct")


def validate_story_table(spark: SparkSession, folder: str) -> DataFrame:
    """The six validation verdicts of the whole stories table under the plain spec."""
    return table_report(spark, folder).verdicts()


# ---------------------------------------------------------------------------
# Per-plan scores


def plan_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rating of every plan under its own spec."""
    return plan_report(spark, folder).scores().select("plan_id", "spec_id", "n_rows", "deductions", "score", "rating")


def defect_rates_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The defect rates of every plan under its own spec, rules without a penalty included."""
    return plan_report(spark, folder).rates().select("plan_id", "position", "category", "n_bad", "n_total", "pct")


def score_deductions_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Each plan's penalized categories with points above zero, under its own spec."""
    return plan_report(spark, folder).deductions().select("plan_id", "position", "category", "pct", "points")


def validate_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Six verdicts per plan, each plan under its own spec; keys compare within the plan."""
    return plan_report(spark, folder).verdicts()


def worst_plans(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` lowest-scoring plans (ties by plan id) with their owners: a top-k report."""
    scores = plan_scores(spark, folder)
    owners = plans(spark, folder).select("plan_id", "owner")
    top = scores.orderBy(F.col("score").asc(), F.col("plan_id").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(_rank_window()).cast("int")
    )
    return ranked.join(owners, "plan_id", "left").select("rank", "plan_id", "owner", "score", "rating")


def _rank_window():
    from pyspark.sql import Window

    # Applied to at most ``n`` rows left by the top-k above.
    return Window.orderBy(F.col("score").asc(), F.col("plan_id").asc())


def owner_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per owner: plan count, mean and lowest score, and plans per rating."""
    from tablecheck.plans.scoring import EXCELLENT, FAIR, GOOD, POOR

    scores = plan_scores(spark, folder)
    owners = plans(spark, folder).select("plan_id", "owner")
    s = scores.join(owners, "plan_id", "left")
    return s.groupBy("owner").agg(
        F.count(F.lit(1)).alias("n_plans"),
        F.avg("score").alias("avg_score"),
        F.min("score").alias("min_score"),
        F.count_if(F.col("rating") == EXCELLENT).alias("n_excellent"),
        F.count_if(F.col("rating") == GOOD).alias("n_good"),
        F.count_if(F.col("rating") == FAIR).alias("n_fair"),
        F.count_if(F.col("rating") == POOR).alias("n_poor"),
    )


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Plans per rating, their share of all scored plans and their story rows."""
    from pyspark.sql import Window

    per = plan_scores(spark, folder).groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_plans"), F.sum("n_rows").alias("n_rows")
    )
    # At most four rows, one per rating.
    total = F.sum("n_plans").over(Window.partitionBy())
    return per.select(
        "rating", "n_plans", (F.col("n_plans") / total * 100.0).alias("pct_plans"), F.col("n_rows").cast("bigint")
    )


# ---------------------------------------------------------------------------
# Shape, nulls and profiles


def _plain_value_rule(spark: SparkSession, folder: str, kind: str, column: str):
    return plain_spec(spark, folder).rule(kind, column)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, plan columns (11) and cells of the stories table."""
    from tablecheck.operators.findings import table_shape as shape

    return shape(stories(spark, folder), PLAN_COLUMNS)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count and percent of rows for each plan column that has a missing value."""
    from tablecheck.operators.findings import null_profile as profile

    return profile(stories(spark, folder), PLAN_COLUMNS)


def null_profile_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The missing-value profile of each plan, percent of that plan's rows."""
    from tablecheck.operators.findings import null_profile as profile

    return profile(stories(spark, folder), PLAN_COLUMNS, group_cols=["plan_id"])


def null_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing cell of the plan columns: plan_id, line_no, column_name."""
    from tablecheck.operators.findings import null_cells as cells

    return cells(stories(spark, folder), PLAN_COLUMNS, ["plan_id", "line_no"])


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per stories column: missing values, exact distinct values and text lengths in code points."""
    from tablecheck.operators.profile import column_profile as profile

    return profile(stories(spark, folder))


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every Phase and Type value, flagged by the plain spec's allow-lists."""
    from tablecheck.operators.profile import value_frequencies as freq

    spec = plain_spec(spark, folder)
    allowed = {c: spec.rule("one_of", c).allowed for c in ("Phase", "Type")}
    return freq(stories(spark, folder), allowed).select("column_name", "value", "n", "allowed")


# ---------------------------------------------------------------------------
# Value rules


def hours_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Story rows whose hours are present and outside the plain spec's range; missing hours pass."""
    from tablecheck.operators.findings import range_violations

    rule = _plain_value_rule(spark, folder, "range", "Est_Hours")
    return range_violations(stories(spark, folder), "Est_Hours", rule.lo, rule.hi).select(
        "plan_id", "line_no", "Story_ID", "Est_Hours"
    )


def invalid_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Story rows whose Phase is NULL or not exactly one of the plain spec's phases."""
    from tablecheck.operators.findings import enum_violations

    rule = _plain_value_rule(spark, folder, "one_of", "Phase")
    return enum_violations(stories(spark, folder), "Phase", rule.allowed).select("plan_id", "line_no", "Story_ID", "Phase")


def invalid_type(spark: SparkSession, folder: str) -> DataFrame:
    """Story rows whose Type is NULL or not exactly one of the plain spec's types."""
    from tablecheck.operators.findings import enum_violations

    rule = _plain_value_rule(spark, folder, "one_of", "Type")
    return enum_violations(stories(spark, folder), "Type", rule.allowed).select("plan_id", "line_no", "Story_ID", "Type")


def rule_findings(spark: SparkSession, folder: str) -> DataFrame:
    """All plain-spec value rules in one pass: one row per (story row, broken rule)."""
    from tablecheck.operators.findings import rule_findings as findings

    spec = plain_spec(spark, folder)
    return findings(stories(spark, folder), spec.value_rules(), ["plan_id", "line_no"])


def rule_findings_by_plan_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Each row checked with its own plan's spec rules.

    Every spec's value rules are evaluated on every row in one pass (specs are
    a handful of rules), then findings are kept where the rule's spec is the
    plan's spec. Findings meet their plans in a plain join, in which adaptive
    execution can split the rows of a very large plan.
    """
    from tablecheck.operators.findings import rule_findings as findings
    from tablecheck.operators.joins import join_null_safe
    from tablecheck.spec import union_rules

    all_specs = specs(spark, folder)
    rule_spec = {r.rule_id: s.spec_id for s in all_specs.values() for r in s.rules}
    rules = [r for r in union_rules(list(all_specs.values())) if r.is_value_rule]
    st = stories(spark, folder)
    f = findings(st, rules, ["plan_id", "line_no"])
    spec_of_rule = None
    for rid, sid in rule_spec.items():
        spec_of_rule = (F.when(F.col("rule_id") == rid, F.lit(sid)) if spec_of_rule is None else spec_of_rule.when(F.col("rule_id") == rid, F.lit(sid)))
    f = f.withColumn("rule_spec", spec_of_rule.cast("bigint"))
    plan_spec = plans(spark, folder).select("plan_id", "spec_id")
    joined = join_null_safe(f, plan_spec, ["plan_id"], "left")
    return joined.where(F.coalesce(F.col("spec_id"), F.lit(PLAIN_SPEC)) == F.col("rule_spec")).select(
        "plan_id", "line_no", F.col("rule_spec").alias("spec_id"), "rule_id", "value", "num_value"
    )


def skipped_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Value rules whose column is not a stories column (case-sensitive): they check nothing."""
    cols = stories(spark, folder).columns
    rules = load_table(spark, folder, "spec_rules")
    return rules.where(F.col("kind").isin("range", "one_of") & ~F.col("column_name").isin(cols)).select(
        "spec_id", "rule_id", "rule_name", "column_name"
    )


def finding_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each plain-spec finding worded as the validator's report line.

    ``Row L: Story_ID 'S' has C = V``; one_of values are quoted, numbers are
    written as their shortest round-trip decimal, a missing value as nan.
    """
    from tablecheck.functions.numbers import float_text

    f = rule_findings_with_story(spark, folder)
    story = F.coalesce(F.col("Story_ID"), F.lit("nan"))
    value = F.when(
        F.col("num_value").isNotNull(), float_text(F.col("num_value"))
    ).otherwise(F.concat(F.lit("'"), F.coalesce(F.col("value"), F.lit("nan")), F.lit("'")))
    message = F.concat(
        F.lit("Row "), F.col("line_no").cast("string"), F.lit(": Story_ID '"), story, F.lit("' has "),
        F.col("column_name"), F.lit(" = "), value,
    )
    return f.select("plan_id", "line_no", "rule_name", message.alias("message"))


def rule_findings_with_story(spark: SparkSession, folder: str) -> DataFrame:
    from tablecheck.operators.findings import rule_findings as findings

    spec = plain_spec(spark, folder)
    return findings(stories(spark, folder), spec.value_rules(), ["plan_id", "line_no", "Story_ID"])


# ---------------------------------------------------------------------------
# Duplicates

ROW_EQUALITY = ["plan_id"] + PLAN_COLUMNS
STORY_KEY = ["plan_id", "Story_ID"]


def duplicate_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rows in repeated groups and surplus copies, over plan_id and the plan columns."""
    from tablecheck.operators.duplicates import duplicate_stats as stats

    return stats(stories(spark, folder), ROW_EQUALITY)


def duplicate_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each (plan_id, Story_ID) key, Story_ID present, that occurs more than once, most frequent first."""
    from tablecheck.operators.duplicates import duplicate_key_counts as counts

    return counts(stories(spark, folder), STORY_KEY)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every story row equal to another on plan_id and all plan columns, first copy included."""
    from tablecheck.operators.duplicates import duplicate_rows as dups

    st = stories(spark, folder)
    return dups(st, ROW_EQUALITY).select(*st.columns)


def duplicate_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every story row whose plan and Story_ID occur more than once (NULL equal to NULL), with the key's row count."""
    from tablecheck.operators.duplicates import duplicate_key_rows as dups

    return dups(stories(spark, folder), STORY_KEY).select("plan_id", "line_no", "Story_ID", "edited_at", "n_key")


def sorted_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows sorted so copies sit together, with their global position.

    Ascending by plan_id, the plan columns, line_no, edited_at; NULLs last and
    NaN after every number; text by code point.
    """
    from tablecheck.operators.ordering import with_sorted_position

    rows = duplicate_rows(spark, folder)
    order = [F.col(c).asc_nulls_last() for c in ROW_EQUALITY + ["line_no", "edited_at"]]
    return with_sorted_position(rows, order).select(
        "sort_pos", "plan_id", "line_no", "Sprint", "Phase", "Story_ID", "Est_Hours", "edited_at"
    )


def dedupe_stories_frame(st: DataFrame) -> DataFrame:
    from tablecheck.operators.duplicates import dedupe

    prefer = [F.col("line_no"), F.col("edited_at").isNull(), F.col("edited_at")]
    return dedupe(st, ROW_EQUALITY, prefer, keep=["line_no", "Est_Hours", "edited_at"]).select(
        "plan_id", "line_no", "Story_ID", "Est_Hours", "edited_at", "n_copies"
    )


def dedupe_stories(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Keep one row per group of equal story rows (smallest line_no, then earliest edit), written as a table."""
    from tablecheck.sources.storage import new_output_dir, write_and_read

    path = out_path or new_output_dir(spark, "stories_deduplicated")
    return write_and_read(dedupe_stories_frame(stories(spark, folder)), path)


# ---------------------------------------------------------------------------
# Quarantine, current versions and positions


def quarantine_flags(st: DataFrame, spec: TableSpec) -> DataFrame:
    """Every story row with ``reasons``: the row checks it breaks, sorted, empty when clean.

    missing_cell, duplicate_row (equal to another row of its plan on all plan
    columns), duplicate_key (its plan and Story_ID occur again, NULL equal to
    NULL) and one reason per broken value rule, named by the rule.
    """
    from tablecheck.plans.quality import row_reasons

    return row_reasons(st, spec, PLAN_COLUMNS, ["plan_id"])


def quarantine_stories(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Split story rows into quarantined (with reasons) and accepted tables; return the quarantined rows.

    Both tables are written in one pass as the two partitions of one table
    (``quarantined=true`` and ``quarantined=false``), so together they hold
    exactly the input rows.
    """
    from tablecheck.sources.storage import new_output_dir

    path = out_path or new_output_dir(spark, "stories_quarantine")
    flagged = quarantine_flags(stories(spark, folder), plain_spec(spark, folder))
    flagged = flagged.withColumn("quarantined", F.size("reasons") > 0)
    flagged.write.mode("errorifexists").partitionBy("quarantined").parquet(path)
    q = spark.read.schema(flagged.schema).parquet(path).where("quarantined")
    return q.select("plan_id", "line_no", "Story_ID", "Phase", "Type", "Est_Hours", "edited_at", "reasons")


def accepted_stories(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where("NOT quarantined").drop("quarantined")


def current_story_versions(st: DataFrame) -> DataFrame:
    """The latest edit of each (plan_id, Story_ID): latest edited_at, then largest line_no."""
    from tablecheck.operators.merge import latest_versions

    return latest_versions(
        st, STORY_KEY, order=["edited_at", "line_no"], keep=["Phase", "Type", "Est_Hours"], count_name="n_versions"
    ).select("plan_id", "Story_ID", "line_no", "edited_at", "Phase", "Type", "Est_Hours", "n_versions")


def merge_story_edits(spark: SparkSession, folder: str, table_root: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Add a batch of story edits to a table of batches; return the current version of each story over all of them.

    The latest edit wins in whatever order batches arrive. ``n_versions`` adds
    up over batches. A batch with the same ``batch_id`` replaces the earlier
    one; by default the id follows from the files read, so a rerun on the same
    files changes nothing and new files in the same folder are a new batch.
    """
    from tablecheck.sources.batches import files_id, write_batch
    from tablecheck.sources.storage import new_output_dir

    root = table_root or new_output_dir(spark, "story_edits")
    rows = stories(spark, folder)
    merged = write_batch(current_story_versions(rows), root, batch_id or files_id(rows))
    newest = F.max(F.struct("edited_at", "line_no", "Phase", "Type", "Est_Hours")).alias("v")
    return merged.groupBy(*STORY_KEY).agg(newest, F.sum("n_versions").alias("n_versions")).select(
        *STORY_KEY, "v.line_no", "v.edited_at", "v.Phase", "v.Type", "v.Est_Hours", "n_versions"
    )


def number_story_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row's 0-based position in stored order (files by path, then rows in a file)."""
    from tablecheck.sources.row_index import read_parquet_with_row_index
    from tablecheck.sources.tables import table_path

    return read_parquet_with_row_index(spark, table_path(folder, "stories")).select("row_idx", "plan_id", "line_no")


# ---------------------------------------------------------------------------
# Sprint and phase summaries


def _valid_hours(spark: SparkSession, folder: str, st: DataFrame):
    from tablecheck.functions.columns import missing

    rule = _plain_value_rule(spark, folder, "range", "Est_Hours")
    return ~missing(st, "Est_Hours") & F.col("Est_Hours").between(F.lit(rule.lo), F.lit(rule.hi))


def sprint_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per (plan, sprint label): rows, missing cells and rows breaking the hours, phase and type rules."""
    return _defect_counts(spark, folder, stories(spark, folder), ["plan_id", "Sprint"])


def _defect_counts(spark: SparkSession, folder: str, st: DataFrame, group_cols: list) -> DataFrame:
    from tablecheck.functions.columns import missing
    from tablecheck.operators.findings import rule_predicate

    spec = plain_spec(spark, folder)
    cells = None
    for c in PLAN_COLUMNS:
        term = missing(st, c).cast("bigint")
        cells = term if cells is None else cells + term
    return st.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(cells), F.lit(0)).cast("bigint").alias("n_missing_cells"),
        F.count_if(rule_predicate(st, spec.rule("range", "Est_Hours"))).alias("n_bad_hours"),
        F.count_if(rule_predicate(st, spec.rule("one_of", "Phase"))).alias("n_bad_phase"),
        F.count_if(rule_predicate(st, spec.rule("one_of", "Type"))).alias("n_bad_type"),
    )


def sprint_hours_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (plan, sprint label): rows, valid hour values, their total and maximum."""
    st = stories(spark, folder)
    valid = _valid_hours(spark, folder, st)
    return st.groupBy("plan_id", "Sprint").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(valid).alias("n_valid"),
        F.coalesce(F.sum(F.when(valid, F.col("Est_Hours"))), F.lit(0.0)).alias("total_hours"),
        F.max(F.when(valid, F.col("Est_Hours"))).alias("max_hours"),
    )


def phase_hours_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Hours per allowed phase over the current version of every story."""
    cur = current_story_versions(stories(spark, folder))
    allowed = plain_spec(spark, folder).rule("one_of", "Phase").allowed
    valid = _valid_hours(spark, folder, cur)
    return (
        cur.where(F.col("Phase").isin(list(allowed)))
        .groupBy("Phase")
        .agg(
            F.count(F.lit(1)).alias("n_stories"),
            F.count_if(valid).alias("n_valid"),
            F.coalesce(F.sum(F.when(valid, F.col("Est_Hours"))), F.lit(0.0)).alias("total_hours"),
        )
        .withColumn("avg_hours", F.when(F.col("n_valid") > 0, F.col("total_hours") / F.col("n_valid")))
    )


# ---------------------------------------------------------------------------
# Copied stories and plan families


def story_texts(st: DataFrame) -> DataFrame:
    """(Story_Name, Description, plan_id) of rows with both texts present."""
    return (
        st.where(F.col("Story_Name").isNotNull() & F.col("Description").isNotNull())
        .select("Story_Name", "Description", "plan_id")
    )


def possibly_shared_texts(st: DataFrame) -> DataFrame:
    """Story-text rows whose text may occur in two or more plans; every truly shared text is kept.

    Texts are long, so plans are first counted per 96-bit fingerprint of the
    text (a narrow shuffle). Rows of fingerprints seen in one plan only are
    dropped; callers then group the remaining rows by the exact text.
    """
    from tablecheck.functions.columns import row_fingerprint

    t = story_texts(st)
    h1, h2 = row_fingerprint(t, ["Story_Name", "Description"])
    tagged = t.withColumn("__h1", h1).withColumn("__h2", h2)
    per_print = tagged.select("__h1", "__h2", "plan_id").distinct().groupBy("__h1", "__h2").agg(
        F.count(F.lit(1)).alias("__plans")
    )
    shared = per_print.where(F.col("__plans") >= 2).select("__h1", "__h2")
    return tagged.join(shared, ["__h1", "__h2"], "left_semi").drop("__h1", "__h2")


def copied_stories_across_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Story texts (name and description, compared exactly) found in two or more plans."""
    t = possibly_shared_texts(stories(spark, folder))
    per_plan = t.groupBy("Story_Name", "Description", "plan_id").agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_plan.groupBy("Story_Name", "Description")
        .agg(F.count(F.lit(1)).alias("n_plans"), F.sum("__n").cast("bigint").alias("n_rows"))
        .where(F.col("n_plans") >= 2)
    )


def plan_families(spark: SparkSession, folder: str) -> DataFrame:
    """Plans linked, directly or through others, by shared story texts; family_id is the smallest plan id."""
    from tablecheck.operators.components import connected_components

    st = stories(spark, folder)
    t = possibly_shared_texts(st).distinct()
    # Star edges: every plan of a text links to the text's smallest plan.
    roots = t.groupBy("Story_Name", "Description").agg(F.min("plan_id").alias("root"), F.count(F.lit(1)).alias("__k"))
    edges = (
        t.join(roots.where(F.col("__k") >= 2), ["Story_Name", "Description"])
        .where(F.col("plan_id") != F.col("root"))
        .select(F.col("plan_id").alias("src"), F.col("root").alias("dst"))
        .distinct()
    )
    vertices = st.select(F.col("plan_id").alias("id")).distinct()
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("plan_id"), F.col("component").alias("family_id"), "family_size"
    )


# ---------------------------------------------------------------------------
# Sketches


def approx_distinct_story_ids(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Rows per plan, and a HyperLogLog++ estimate of its distinct Story_IDs (never above the row count)."""
    st = stories(spark, folder)
    return st.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("Story_ID", rsd).alias("__est")
    ).select("plan_id", "n_rows", F.least(F.col("__est"), F.col("n_rows")).cast("double").alias("est_distinct"))


def approx_hours_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of present hours per allowed phase (rank error <= n/accuracy)."""
    from tablecheck.functions.columns import missing

    st = stories(spark, folder)
    allowed = plain_spec(spark, folder).rule("one_of", "Phase").allowed
    rows = st.where(F.col("Phase").isin(list(allowed)) & ~missing(st, "Est_Hours"))
    q = F.percentile_approx("Est_Hours", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("Phase").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "Phase", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")
    )


# ---------------------------------------------------------------------------
# Row transforms


def hours_above_threshold(spark: SparkSession, folder: str, threshold: float = 75) -> DataFrame:
    """Story rows whose hours are present and strictly above ``threshold`` (75 by default)."""
    from tablecheck.operators.transforms import filter_above

    return filter_above(stories(spark, folder), "Est_Hours", threshold).select("plan_id", "line_no", "Est_Hours")


def short_story_ids(spark: SparkSession, folder: str, n: int = 7) -> DataFrame:
    """Story rows whose Story_ID is present and at most ``n`` code points long (7 by default)."""
    from tablecheck.operators.transforms import filter_max_length

    return filter_max_length(stories(spark, folder), "Story_ID", n).select("plan_id", "line_no", "Story_ID")


def squared_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Each story row's hours squared, rounded to three decimals by exact binary value."""
    from tablecheck.operators.transforms import square_round

    return square_round(stories(spark, folder), "Est_Hours", 3).select("plan_id", "line_no", "Est_Hours", "squared")


def round_hours_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Hours rounded to (line_no + 1) decimals, at most 15, by exact binary value."""
    from tablecheck.functions.numbers import MAX_ROUND_DIGITS
    from tablecheck.operators.transforms import round_by

    st = stories(spark, folder).withColumn(
        "digits", F.least(F.col("line_no") + 1, F.lit(MAX_ROUND_DIGITS)).cast("int")
    )
    return round_by(st, "Est_Hours", F.col("digits")).select("plan_id", "line_no", "digits", "rounded")


def hours_product_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Product of each plan's present hours (1 for none), independent of row order."""
    from tablecheck.operators.transforms import product_by

    return product_by(stories(spark, folder), "Est_Hours", ["plan_id"]).select("plan_id", "n_values", "product")


# ---------------------------------------------------------------------------
# Estimating hours


def predict_missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hours for rows whose hours are missing or out of range; also for held-out valid rows.

    See :mod:`tablecheck.operators.estimate`. Valid rows with ``line_no`` divisible
    by 5 are held out from training, so their predictions measure the model.
    """
    from tablecheck.operators.estimate import predict_hours

    return predict_hours(stories(spark, folder), plain_spec(spark, folder).rule("range", "Est_Hours"))


# ---------------------------------------------------------------------------
# Audit trail


def publish_audit_report(spark: SparkSession, folder: str, run_id: str = "manual", audit_root: str | None = None) -> DataFrame:
    """Append this run's per-plan verdicts to the audit table and return the rows written.

    The audit table is partitioned by ``run_id``; a run replaces only its own
    partition, atomically at commit, so reruns and restarts leave exactly one
    copy of the run and earlier runs untouched. Without ``audit_root`` the table
    lies in the folder that all sessions share.
    """
    from tablecheck.sources.audit import publish
    from tablecheck.sources.storage import lasting_root

    started = datetime.datetime.now(datetime.timezone.utc)
    root = audit_root or f"{lasting_root(spark)}/audit"
    return publish(spark, validate_plans(spark, folder), root, run_id, started)


# ---------------------------------------------------------------------------
# Streaming


def stream_validate_plans(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Per-plan scores kept current as story rows stream in; returns the final score table."""
    from tablecheck.streaming.stories import run_validate_plans

    return run_validate_plans(spark, folder, state_root)


def stream_daily_defects(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Daily row and defect counts by edit day, kept current as rows stream in."""
    from tablecheck.streaming.stories import run_daily_defects

    return run_daily_defects(spark, folder, state_root)


# ---------------------------------------------------------------------------
# Near-duplicates and misspellings

# Invisible characters (Java regex escapes): zero-width space, zero-width
# non-joiner, zero-width joiner, word joiner and the byte-order mark.
INVISIBLE = "[\\u200B\\u200C\\u200D\\u2060\\uFEFF]"
# White space, the non-breaking space included.
LOOSE_SPACE = "[\\s\\u00A0]"


def loose_text(col):
    """Text with invisible characters removed, white space trimmed and collapsed, and lower case."""
    no_invisible = F.regexp_replace(col, INVISIBLE, "")
    collapsed = F.regexp_replace(no_invisible, LOOSE_SPACE + "+", " ")
    return F.lower(F.trim(collapsed))


def irregular_story_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Story rows whose Story_ID differs from its canonical form, which silently breaks exact key matching.

    The canonical form drops invisible characters, trims white space (non-breaking
    included) and upper-cases. ``kinds`` names what differs, sorted: ``case``,
    ``invisible``, ``padding``.
    """
    st = stories(spark, folder).where(F.col("Story_ID").isNotNull())
    sid = F.col("Story_ID")
    visible = F.regexp_replace(sid, INVISIBLE, "")
    trimmed = F.regexp_replace(visible, "^" + LOOSE_SPACE + "+|" + LOOSE_SPACE + "+$", "")
    canonical = F.upper(trimmed)
    kinds = F.array_compact(
        F.array(
            F.when(trimmed != F.upper(trimmed), F.lit("case")),
            F.when(visible != sid, F.lit("invisible")),
            F.when(trimmed != visible, F.lit("padding")),
        )
    )
    return st.where(canonical != sid).select("plan_id", "line_no", "Story_ID", canonical.alias("canonical"), kinds.alias("kinds"))


def allowed_value_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For each Phase or Type value outside the plain spec's allow-list, the closest allowed value.

    Closeness is the edit distance between loose forms (see :func:`loose_text`);
    ties go to the allowed value first in the spec. Distinct values are few, so
    they are compared with the allow-list by a broadcast of the list.
    """
    spec = plain_spec(spark, folder)
    freq = value_frequencies(spark, folder).where(~F.col("allowed") & F.col("value").isNotNull())
    allowed_rows = [
        (c, i, v) for c in ("Phase", "Type") for i, v in enumerate(spec.rule("one_of", c).allowed or ())
    ]
    allowed = spark.createDataFrame(allowed_rows, "column_name string, rank int, suggestion string")
    pairs = freq.join(F.broadcast(allowed), "column_name").withColumn(
        "distance", F.levenshtein(loose_text(F.col("value")), loose_text(F.col("suggestion")))
    )
    best = pairs.groupBy("column_name", "value", "n").agg(
        F.min(F.struct("distance", "rank", "suggestion")).alias("__best")
    )
    return best.select(
        "column_name", "value", "n", F.col("__best.suggestion").alias("suggestion"), F.col("__best.distance").alias("distance")
    )


# ---------------------------------------------------------------------------
# Arrival order


def late_story_rows(spark: SparkSession, folder: str, tolerance_hours: float = 1.0, block_rows: int | None = None) -> DataFrame:
    """Rows that arrived after rows edited later: edited more than ``tolerance_hours`` before the newest earlier-stored edit.

    The stories table is in arrival order, so such rows reach daily and
    streaming results late. ``lag_hours`` is how far the row's edit lies
    behind the newest edit stored before it. Rows without an edit time are
    never late.
    """
    from tablecheck.operators.sequence import BLOCK_ROWS, with_running_max_before
    from tablecheck.sources.row_index import read_parquet_with_row_index
    from tablecheck.sources.tables import table_path

    rows = read_parquet_with_row_index(spark, table_path(folder, "stories")).select("row_idx", "plan_id", "line_no", "edited_at")
    m = with_running_max_before(rows, "row_idx", "edited_at", "newest_before", block_rows or BLOCK_ROWS)
    lag = (F.unix_micros(F.col("newest_before")) - F.unix_micros(F.col("edited_at"))) / F.lit(3_600_000_000.0)
    return m.withColumn("lag_hours", lag).where(F.col("lag_hours") > tolerance_hours).select(
        "row_idx", "plan_id", "line_no", "edited_at", "newest_before", "lag_hours"
    )
