"""QualityReport: rates, deductions, scores and verdicts of a table or of each group.

    report = QualityReport(stories, [spec], data_cols=PLAN_COLUMNS)
    report.scores()     # score and rating
    report.verdicts()   # the six validation steps

    per_plan = QualityReport(stories, specs.values(), PLAN_COLUMNS,
                             group_cols=["plan_id"], group_specs=plans.select("plan_id", "spec_id"),
                             default_spec=1)

A report can also start from counts kept elsewhere (``metrics=``), for
instance by a streaming job, as long as they follow the same layout.

Per-group reports give every group its own spec: the group's row of counts is
computed once for the union of all specs' rules, then each spec's expressions
are picked by the group's spec id. No rows are joined to specs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.columns import qcol
from tablecheck.operators.joins import join_null_safe
from tablecheck.plans import scoring
from tablecheck.plans.metrics import MetricLayout, defect_metrics
from tablecheck.spec import TableSpec, type_name

SPEC_COL = "__spec_id"


def _struct_array(structs: list[Column]) -> Column:
    if not structs:
        return F.lit(None)
    return F.array(*structs)


class QualityReport:
    def __init__(
        self,
        df: DataFrame,
        specs: Iterable[TableSpec],
        data_cols: Sequence[str],
        group_cols: Sequence[str] = (),
        scope_cols: Sequence[str] = (),
        group_specs: DataFrame | None = None,
        default_spec: int | None = None,
        schema_types: dict[str, str] | None = None,
        weight: str | None = None,
        metrics: tuple[DataFrame, MetricLayout] | None = None,
        extra: dict[str, Column] | None = None,
    ):
        """``extra``: further aggregates of the rows by name, counted in the same pass, which ``scores()`` returns too."""
        self.df = df
        self.specs = list(specs)
        if not self.specs:
            raise ValueError("at least one spec is needed")
        self.data_cols = list(data_cols)
        self.group_cols = list(group_cols)
        self.scope_cols = list(scope_cols)
        self.group_specs = group_specs
        self.default_spec = default_spec if default_spec is not None else self.specs[0].spec_id
        self.schema_types = schema_types or {f.name: type_name(f.dataType) for f in df.schema.fields}
        self.weight = weight
        self.extra = extra or {}
        self._counts = metrics
        self._metrics: dict[bool, tuple[DataFrame, MetricLayout]] = {}

    # -- counts ------------------------------------------------------------

    def metrics(self, with_keys: bool = False) -> tuple[DataFrame, MetricLayout]:
        """The counts of every group. Only verdicts need those of repeated keys."""
        if with_keys not in self._metrics:
            if self._counts is not None:
                m, layout = self._counts
            else:
                m, layout = defect_metrics(
                    self.df, self.specs, self.data_cols, self.group_cols, self.scope_cols,
                    extra_aggs=[agg.alias(name) for name, agg in self.extra.items()], weight=self.weight, with_keys=with_keys,
                )
            if len(self.specs) > 1:
                if self.group_specs is None:
                    raise ValueError("several specs need group_specs to choose between them")
                gs = self.group_specs.select(*[qcol(c) for c in self.group_cols], F.col("spec_id").alias(SPEC_COL))
                m = join_null_safe(m, gs, self.group_cols, "left")
                m = m.withColumn(SPEC_COL, F.coalesce(F.col(SPEC_COL), F.lit(self.default_spec)).cast("bigint"))
            else:
                m = m.withColumn(SPEC_COL, F.lit(self.specs[0].spec_id).cast("bigint"))
            self._metrics[with_keys] = (m, layout)
        return self._metrics[with_keys]

    def _pick(self, build) -> Column:
        return scoring.by_spec(F.col(SPEC_COL), self.specs, build)

    def _keys(self) -> list[Column]:
        return [qcol(c) for c in self.group_cols]

    # -- results -------------------------------------------------------------

    def rates(self) -> DataFrame:
        """One row per (group, rule that checks something): position, category, n_bad, n_total, pct, points."""
        m, layout = self.metrics()
        arr = self._pick(lambda s: _struct_array(scoring.rate_structs(layout, s)))
        return m.select(*self._keys(), F.col(SPEC_COL).alias("spec_id"), F.inline(arr))

    def deductions(self) -> DataFrame:
        """Penalized rules whose points are above zero."""
        return self.rates().where(F.col("penalized") & (F.col("points") > 0))

    def scores(self) -> DataFrame:
        """One row per group: spec_id, n_rows, extra aggregates, deductions, score, rating."""
        m, layout = self.metrics()
        d = self._pick(lambda s: scoring.deductions(layout, s))
        return (
            m.select(*self._keys(), F.col(SPEC_COL).alias("spec_id"), F.col("__n_rows").alias("n_rows"), *[qcol(c) for c in self.extra], d.alias("deductions"))
            .withColumn("score", scoring.score_from_deductions(F.col("deductions")))
            .withColumn("rating", scoring.rating(F.col("score")))
        )

    def verdicts(self) -> DataFrame:
        """Six rows per group: step, check_name, status, severity, issue_count, score, rating."""
        m, layout = self.metrics(with_keys=True)
        arr = self._pick(
            lambda s: scoring.verdict_structs(
                layout, s, F.lit(scoring.schema_issue_count(self.schema_types, s))
            )
        )
        return m.select(*self._keys(), F.inline(arr))


def row_reasons(df: DataFrame, spec: TableSpec, data_cols: Sequence[str], scope_cols: Sequence[str] = ()) -> DataFrame:
    """Every row with ``reasons``: the row checks it breaks, sorted, empty when clean.

    missing_cell, duplicate_row (equal to another row on scope and data columns),
    duplicate_key (its scope and key occur again, NULL equal to NULL) and one
    reason per broken value rule, named by the rule. Checks of columns that
    ``df`` doesn't have are left out.
    """
    from tablecheck.functions.columns import missing
    from tablecheck.operators.duplicates import group_sizes
    from tablecheck.operators.findings import applicable_rules, rule_predicate

    any_missing = reduce(lambda a, b: a | b, [missing(df, c) for c in data_cols], F.lit(False))
    rules = [F.when(rule_predicate(df, r), F.lit(r.name)) for r in applicable_rules(df, spec.value_rules())]
    out = df.withColumn("__broken", F.array(F.when(any_missing, F.lit("missing_cell")), *rules))
    out = group_sizes(out, [*scope_cols, *data_cols], "__n_row")
    if spec.key and all(c in df.columns for c in spec.key):
        out = group_sizes(out, [*scope_cols, *spec.key], "__n_key")
    else:
        out = out.withColumn("__n_key", F.lit(1))
    copies = F.array(F.when(F.col("__n_row") > 1, F.lit("duplicate_row")), F.when(F.col("__n_key") > 1, F.lit("duplicate_key")))
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.concat("__broken", copies))))
    return out.withColumn("reasons", reasons).drop("__broken", "__n_row", "__n_key")
