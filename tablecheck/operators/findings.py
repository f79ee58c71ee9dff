"""Row-level findings: missing cells, rule violations and null profiles.

Findings are produced in a single pass with ``inline``/``explode`` over an
array of conditional structs: no shuffle, one output row per (row, finding).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.columns import dtype_of, missing, qcol
from tablecheck.spec import Rule, as_number, broken


def table_shape(df: DataFrame, data_cols: Sequence[str]) -> DataFrame:
    """n_rows, n_cols (the data columns) and n_cells = n_rows * n_cols."""
    n_cols = len(data_cols)
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.col("n_rows"),
        F.lit(n_cols).cast("int").alias("n_cols"),
        (F.col("n_rows") * F.lit(n_cols).cast("bigint")).alias("n_cells"),
    )


def null_cells(df: DataFrame, data_cols: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """One row per missing cell: the row's id columns and the column name."""
    names = F.array_compact(F.array(*[F.when(missing(df, c), F.lit(c)) for c in data_cols]))
    return df.select(*[qcol(c) for c in id_cols], F.explode(names).alias("column_name"))


def null_profile(df: DataFrame, data_cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Missing count and percent of rows per column that has any missing value, per group."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(missing(df, c)).alias(f"__m{i}") for i, c in enumerate(data_cols)
    ]
    counts = df.groupBy(*[qcol(c) for c in group_cols]).agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("null_count")) for i, c in enumerate(data_cols)]
    )
    long = counts.select(*[qcol(c) for c in group_cols], F.col("__rows"), F.inline(pairs))
    return long.where(F.col("null_count") > 0).select(
        *[qcol(c) for c in group_cols],
        "column_name",
        "null_count",
        (F.col("null_count") / F.col("__rows") * 100.0).alias("null_pct"),
    )


def rule_value(df: DataFrame, rule: Rule) -> tuple[Column, Column]:
    """(value text, numeric value) reported with a finding of ``rule``."""
    col = qcol(rule.column)
    dtype = dtype_of(df, rule.column)
    if rule.kind == "range":
        return F.lit(None).cast("string"), as_number(col, dtype)
    return col.cast("string"), F.lit(None).cast("double")


def rule_predicate(df: DataFrame, rule: Rule) -> Column:
    return broken(rule, qcol(rule.column), dtype_of(df, rule.column))


def applicable_rules(df: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """Value rules whose column exists in ``df``; the others check nothing."""
    return [r for r in rules if r.is_value_rule and r.column in df.columns]


def rule_findings(
    df: DataFrame, rules: Sequence[Rule], id_cols: Sequence[str], extra: Sequence[Column] = ()
) -> DataFrame:
    """One row per (row, broken rule), in one pass over ``df``.

    Columns: id columns, rule_id, rule_name, column_name, value (one_of rules),
    num_value (range rules), plus any ``extra`` columns of the row.
    """
    structs = []
    for r in applicable_rules(df, rules):
        value, num = rule_value(df, r)
        structs.append(
            F.when(
                rule_predicate(df, r),
                F.struct(
                    F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                    F.lit(r.name).alias("rule_name"),
                    F.lit(r.column).alias("column_name"),
                    value.alias("value"),
                    num.alias("num_value"),
                ),
            )
        )
    if not structs:
        return df.select(
            *[qcol(c) for c in id_cols],
            F.lit(None).cast("bigint").alias("rule_id"),
            F.lit(None).cast("string").alias("rule_name"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("value"),
            F.lit(None).cast("double").alias("num_value"),
            *extra,
        ).limit(0)
    return df.select(*[qcol(c) for c in id_cols], *extra, F.inline(F.array_compact(F.array(*structs))))


def range_violations(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value is present and outside [lo, hi]; missing values pass."""
    c = qcol(column)
    present = ~missing(df, column)
    return df.where(present & ~c.between(F.lit(lo), F.lit(hi)))


def enum_violations(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value is NULL or not exactly one of ``allowed``."""
    return df.where(~F.coalesce(qcol(column).isin(list(allowed)), F.lit(False)))

