"""Defect rates, penalty points, the 0-100 score, its rating and the six verdicts.

Everything here is an expression over one row of :mod:`tablecheck.plans.metrics`,
so scoring a table, or every group of a table, costs no extra pass over the data.

Score: start at 100 and subtract, for each penalized rule in position order,
``min(cap, pct / divisor)``; floor at 0. pct is the share of missing cells
(nulls), of surplus copies (duplicates) or of breaking rows (value rules), in
percent, and 0 for an empty table. The rating reads the unrounded score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecheck.plans.metrics import MetricLayout, rule_is_skipped
from tablecheck.spec import Rule, TableSpec

EXCELLENT = "EXCELLENT"
GOOD = "GOOD"
FAIR = "FAIR (needs work)"
POOR = "POOR (critical issues)"
RATINGS = (EXCELLENT, GOOD, FAIR, POOR)

CHECKS = ("schema", "nulls", "duplicate_rows", "duplicate_keys", "business_rules", "quality_score")


def rating(score: Column) -> Column:
    return (
        F.when(score >= 90, F.lit(EXCELLENT))
        .when(score >= 70, F.lit(GOOD))
        .when(score >= 50, F.lit(FAIR))
        .otherwise(F.lit(POOR))
    )


def _sum(cols: Sequence[Column]) -> Column:
    out = F.lit(0).cast("bigint")
    for c in cols:
        out = out + c
    return out


def n_bad_total(layout: MetricLayout, rule: Rule) -> tuple[Column, Column] | None:
    """(n_bad, n_total) of one rule, or None when the rule checks nothing."""
    n_rows = F.col("__n_rows")
    if rule.kind == "nulls":
        bad = _sum([F.col(m) for m in layout.miss.values()])
        return bad, n_rows * F.lit(len(layout.data_cols)).cast("bigint")
    if rule.kind == "duplicates":
        return F.col("__n_surplus"), n_rows
    if rule_is_skipped(layout, rule):
        return None
    return F.col(layout.bad[rule.rule_id]), n_rows


def percent(n_bad: Column, n_total: Column) -> Column:
    return F.when(n_total == 0, F.lit(0.0)).otherwise(n_bad.cast("double") / n_total.cast("double") * F.lit(100.0))


def points(rule: Rule, pct: Column) -> Column:
    if not rule.penalized:
        return F.lit(None).cast("double")
    return F.least(F.lit(float(rule.cap)), F.coalesce(pct, F.lit(0.0)) / F.lit(float(rule.divisor)))


def rate_structs(layout: MetricLayout, spec: TableSpec) -> list[Column]:
    """One struct per rule that checks something, in position order."""
    out = []
    for rule in spec.ordered_rules:
        nb = n_bad_total(layout, rule)
        if nb is None:
            continue
        bad, total = nb
        pct = percent(bad, total)
        out.append(
            F.struct(
                F.lit(rule.position).cast("int").alias("position"),
                F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
                F.lit(rule.name).alias("category"),
                F.lit(rule.kind).alias("kind"),
                bad.cast("bigint").alias("n_bad"),
                total.cast("bigint").alias("n_total"),
                pct.alias("pct"),
                F.lit(rule.penalized).alias("penalized"),
                points(rule, pct).alias("points"),
            )
        )
    return out


def deductions(layout: MetricLayout, spec: TableSpec) -> Column:
    """Sum of points, added in position order."""
    total = F.lit(0.0)
    for rule in spec.ordered_rules:
        if not rule.penalized:
            continue
        nb = n_bad_total(layout, rule)
        if nb is None:
            continue
        total = total + points(rule, percent(*nb))
    return total


def score_from_deductions(d: Column) -> Column:
    return F.greatest(F.lit(0.0), F.lit(100.0) - d)


def schema_issue_count(df_columns: dict[str, str], spec: TableSpec) -> int:
    """Missing spec columns plus present columns of another type (R3)."""
    from tablecheck.spec import type_matches

    issues = 0
    for c in spec.columns:
        if c.name not in df_columns:
            issues += 1
        elif not type_matches(c.expected_type, df_columns[c.name]):
            issues += 1
    return issues


def _verdict(step: int, issues: Column | None, fail_severity: str, skipped: bool = False) -> Column:
    if skipped:
        status, severity, count = F.lit("SKIPPED"), F.lit("INFO"), F.lit(None).cast("bigint")
    else:
        status = F.when(issues == 0, F.lit("PASSED")).otherwise(F.lit("FAILED"))
        severity = F.when(issues == 0, F.lit("INFO")).otherwise(F.lit(fail_severity))
        count = issues.cast("bigint")
    return F.struct(
        F.lit(step).cast("int").alias("step"),
        F.lit(CHECKS[step - 1]).alias("check_name"),
        status.alias("status"),
        severity.alias("severity"),
        count.alias("issue_count"),
        F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("string").alias("rating"),
    )


def verdict_structs(layout: MetricLayout, spec: TableSpec, schema_issues: Column) -> Column:
    """The six verdicts of one spec as an array of structs."""
    nulls = _sum([F.when(F.col(m) > 0, 1).otherwise(0) for m in layout.miss.values()])
    key_metric = layout.key_metric(spec.key) if spec.key else None
    rules = [
        F.col(layout.bad[r.rule_id]) for r in spec.value_rules() if not rule_is_skipped(layout, r)
    ]
    d = deductions(layout, spec)
    score = score_from_deductions(d)
    final = F.struct(
        F.lit(6).cast("int").alias("step"),
        F.lit(CHECKS[5]).alias("check_name"),
        F.lit("CALCULATED").alias("status"),
        F.lit("INFO").alias("severity"),
        F.lit(None).cast("bigint").alias("issue_count"),
        score.alias("score"),
        rating(score).alias("rating"),
    )
    return F.array(
        _verdict(1, schema_issues, "WARNING"),
        _verdict(2, nulls, "WARNING"),
        _verdict(3, F.col("__n_involved"), "WARNING"),
        _verdict(4, F.col(key_metric), "ERROR") if key_metric else _verdict(4, None, "ERROR", skipped=True),
        _verdict(5, _sum(rules), "WARNING"),
        final,
    )


def by_spec(spec_col: Column | None, specs: Sequence[TableSpec], build) -> Column:
    """Pick ``build(spec)`` by the row's spec id; a single spec needs no spec column."""
    if spec_col is None or len(specs) == 1:
        return build(specs[0])
    out = None
    for s in specs:
        expr = build(s)
        out = F.when(spec_col == s.spec_id, expr) if out is None else out.when(spec_col == s.spec_id, expr)
    return out
