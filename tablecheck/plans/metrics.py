"""Shared defect counts: the few scans that every score, rate and verdict is read from.

The validator needs, per table or per group: the row count, the missing cells of
each data column, the rows breaking each value rule, the full-row duplicate
groups and the rows with a repeated key. Computing each check separately would
scan the input once per check. Here they come from two passes:

* one aggregate over the rows (``count_if`` per column and per rule), which
  Spark combines map-side, so a hot group never lands whole in one task;
* duplicate rows: every row gets a 96-bit fingerprint of its data columns,
  and only fingerprints are grouped (a narrow shuffle). Rows whose
  fingerprint occurs once have no copy. Only rows whose fingerprint repeats
  are grouped by their full values, so a hash narrows the candidates but
  never decides equality;
* repeated keys: a grouping by the (narrow) key columns.

The results are small (one row per group) and joined on the group columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.columns import comparable_expr, fold_nan, missing, qcol, row_fingerprint
from tablecheck.operators.joins import join_null_safe, with_repeated_fingerprint
from tablecheck.spec import Rule, TableSpec, rule_broken, union_rules


@dataclass
class MetricLayout:
    """Where each count lives in the metrics frame."""

    group_cols: list[str]
    data_cols: list[str]
    miss: dict[str, str] = field(default_factory=dict)
    bad: dict[int, str] = field(default_factory=dict)
    key_rows: dict[tuple[str, ...], str] = field(default_factory=dict)
    skipped: set[int] = field(default_factory=set)

    def key_metric(self, key: Sequence[str]) -> str | None:
        return self.key_rows.get(tuple(key))


def _key_sets(specs: Sequence[TableSpec], columns: Sequence[str]) -> list[tuple[str, ...]]:
    have = set(columns)
    out: list[tuple[str, ...]] = []
    for s in specs:
        k = s.key
        if k and all(c in have for c in k) and k not in out:
            out.append(k)
    return out


def defect_metrics(
    df: DataFrame,
    specs: Sequence[TableSpec],
    data_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    scope_cols: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
    weight: str | None = None,
    with_keys: bool = True,
) -> tuple[DataFrame, MetricLayout]:
    """One row per group (or one row overall) holding every count the specs need.

    ``data_cols`` are the columns checked for nulls and compared for duplicates.
    ``scope_cols`` (such as a plan id on a whole-table report) take part in row
    and key equality without being data columns. Value rules on columns absent
    from ``df`` are recorded in ``layout.skipped``. With ``weight``, each row of
    ``df`` stands for that many equal rows (a table of row-group counts).
    Without ``with_keys``, rows with a repeated key aren't counted.
    """
    group_cols = list(group_cols)
    data_cols = list(data_cols)
    scope_cols = [c for c in scope_cols if c not in group_cols]
    layout = MetricLayout(group_cols, data_cols)

    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")

    def count_where(pred: Column) -> Column:
        return F.coalesce(F.sum(F.when(pred, w)), F.lit(0).cast("bigint")) if weight else F.count_if(pred)

    aggs: list[Column] = [(F.coalesce(F.sum(w), F.lit(0).cast("bigint")) if weight else F.count(F.lit(1))).alias("__n_rows")]
    for i, c in enumerate(data_cols):
        name = f"__m{i}"
        layout.miss[c] = name
        aggs.append(count_where(missing(df, c)).alias(name))
    for rule in union_rules(specs):
        if not rule.is_value_rule:
            continue
        pred = rule_broken(df, rule)
        if pred is None:
            layout.skipped.add(rule.rule_id)
            continue
        name = f"__b{rule.rule_id}"
        layout.bad[rule.rule_id] = name
        aggs.append(count_where(pred).alias(name))
    aggs.extend(extra_aggs)
    row_agg = df.groupBy(*[qcol(c) for c in group_cols]).agg(*aggs)

    if weight is None:
        parts = [_duplicate_counts(df, group_cols, scope_cols, data_cols)]
    else:
        parts = [_weighted_duplicate_counts(df, group_cols, scope_cols, data_cols, w)]
    for j, key in enumerate(_key_sets(specs, df.columns) if with_keys else []):
        name = f"__k{j}"
        layout.key_rows[key] = name
        per_key = df.groupBy(*[qcol(c) for c in group_cols + scope_cols + list(key)]).agg(F.sum(w).alias("__kn"))
        parts.append(
            per_key.groupBy(*[qcol(c) for c in group_cols]).agg(
                F.coalesce(F.sum(F.when(F.col("__kn") > 1, F.col("__kn"))), F.lit(0)).alias(name)
            )
        )

    out = row_agg
    for p in parts:
        if group_cols:
            out = join_null_safe(out, p, group_cols, "left")
        else:
            out = out.crossJoin(p)
    fill = {"__n_involved": 0, "__n_surplus": 0}
    fill.update({v: 0 for v in layout.key_rows.values()})
    out = out.fillna(fill).withColumn("__n_distinct", F.col("__n_rows") - F.col("__n_surplus"))
    return out, layout


def _group_stats(groups: DataFrame, group_cols: list[str]) -> DataFrame:
    return groups.groupBy(*[qcol(c) for c in group_cols]).agg(
        F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0)).alias("__n_involved"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("__n_surplus"),
    )


def _duplicate_counts(df: DataFrame, group_cols: list[str], scope_cols: list[str], data_cols: list[str]) -> DataFrame:
    """n_involved and n_surplus per group, grouping full rows only where fingerprints repeat."""
    keys = group_cols + scope_cols
    h1, h2 = row_fingerprint(df, data_cols)
    values = [comparable_expr(qcol(c), df.schema[c].dataType).alias(c) for c in data_cols]
    tagged = df.select(*[qcol(c) for c in keys], *values, h1.alias("__h1"), h2.alias("__h2"))
    rows = with_repeated_fingerprint(tagged, keys=keys)
    groups = rows.groupBy(*[qcol(c) for c in keys + data_cols]).agg(F.count(F.lit(1)).alias("__n"))
    return _group_stats(groups, group_cols)


def _weighted_duplicate_counts(
    df: DataFrame, group_cols: list[str], scope_cols: list[str], data_cols: list[str], w: Column
) -> DataFrame:
    keys = group_cols + scope_cols
    rows = df.select(*[qcol(c) for c in keys], *[fold_nan(df, c) for c in data_cols], w.alias("__w"))
    groups = rows.groupBy(*[qcol(c) for c in keys + data_cols]).agg(F.sum("__w").alias("__n"))
    return _group_stats(groups, group_cols)


def rule_is_skipped(layout: MetricLayout, rule: Rule) -> bool:
    return rule.is_value_rule and rule.rule_id not in layout.bad


def defect_flags(
    df: DataFrame, specs: Sequence[TableSpec], data_cols: Sequence[str], group_cols: Sequence[str]
) -> tuple[dict[str, Column], MetricLayout]:
    """The row conditions whose counts :func:`defect_metrics` gives (missing cells, rule breaks), by name, and their layout."""
    layout = MetricLayout(list(group_cols), list(data_cols))
    flags: dict[str, Column] = {}
    for i, c in enumerate(data_cols):
        layout.miss[c] = f"__m{i}"
        flags[f"__m{i}"] = missing(df, c)
    for rule in union_rules(specs):
        if not rule.is_value_rule:
            continue
        pred = rule_broken(df, rule)
        if pred is None:
            layout.skipped.add(rule.rule_id)
            continue
        layout.bad[rule.rule_id] = f"__b{rule.rule_id}"
        flags[f"__b{rule.rule_id}"] = pred
    return flags, layout


def additive_counts(
    df: DataFrame, specs: Sequence[TableSpec], data_cols: Sequence[str], group_cols: Sequence[str]
) -> tuple[list[Column], MetricLayout]:
    """The aggregates of :func:`defect_metrics` that add up across batches (rows, missing cells, rule breaks).

    Returns the aggregate expressions and a layout naming them; duplicate
    counts are left to the caller.
    """
    flags, layout = defect_flags(df, specs, data_cols, group_cols)
    return [F.count(F.lit(1)).alias("__n_rows"), *(F.count_if(flag).alias(name) for name, flag in flags.items())], layout
