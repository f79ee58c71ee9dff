"""Table specs: the expected columns, the key and the value rules of a table.

A spec is configuration, not data: a handful of columns and rules. It is read
once on the driver and turned into Column expressions, so the rules run inside
whole-stage code generation next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.columns import FLOAT_TYPES, INTEGRAL_TYPES, missing_expr, qcol

KINDS = ("nulls", "duplicates", "range", "one_of")
VALUE_KINDS = ("range", "one_of")

# A decimal number as text: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Spec tables are configuration; refuse to pull anything larger onto the driver.
MAX_SPEC_ROWS = 100_000


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    expected_type: str
    is_key: bool = False
    position: int = 0


@dataclass(frozen=True)
class Rule:
    """One deduction category or value rule.

    ``nulls`` and ``duplicates`` look at the whole row; ``range`` (inclusive
    ``lo``..``hi``, missing values pass) and ``one_of`` (exact match, missing
    values fail) look at one column. Points are ``min(cap, pct / divisor)``;
    a rule without a divisor is checked but costs nothing.
    """

    rule_id: int
    position: int
    name: str
    kind: str
    column: str | None = None
    lo: float | None = None
    hi: float | None = None
    allowed: tuple[str, ...] | None = None
    divisor: float | None = None
    cap: float | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown rule kind {self.kind!r}")
        if self.kind in VALUE_KINDS and not self.column:
            raise ValueError(f"rule {self.name!r} needs a column")

    @property
    def penalized(self) -> bool:
        return self.divisor is not None and self.cap is not None

    @property
    def is_value_rule(self) -> bool:
        return self.kind in VALUE_KINDS


@dataclass(frozen=True)
class TableSpec:
    spec_id: int
    columns: tuple[ColumnSpec, ...]
    rules: tuple[Rule, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in sorted(self.columns, key=lambda c: c.position)]

    @property
    def key(self) -> tuple[str, ...]:
        return tuple(c.name for c in sorted(self.columns, key=lambda c: c.position) if c.is_key)

    @property
    def ordered_rules(self) -> list[Rule]:
        return sorted(self.rules, key=lambda r: r.position)

    def value_rules(self) -> list[Rule]:
        return [r for r in self.ordered_rules if r.is_value_rule]

    def rule(self, kind: str, column: str | None = None) -> Rule:
        for r in self.ordered_rules:
            if r.kind == kind and (column is None or r.column == column):
                return r
        raise KeyError(f"spec {self.spec_id} has no {kind} rule on {column}")


def _bounded_collect(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_SPEC_ROWS + 1).collect()
    if len(rows) > MAX_SPEC_ROWS:
        raise ValueError(f"{what} has more than {MAX_SPEC_ROWS} rows; it is not a spec table")
    return rows


def load_specs(spec_columns: DataFrame, spec_rules: DataFrame) -> dict[int, TableSpec]:
    """Build every spec from the ``spec_columns`` and ``spec_rules`` tables."""
    cols: dict[int, dict[int, ColumnSpec]] = {}
    for r in _bounded_collect(spec_columns, "spec_columns"):
        # Rows equal in (spec_id, position) are copies of one column.
        cols.setdefault(r["spec_id"], {})[r["position"]] = ColumnSpec(
            r["column_name"], r["expected_type"], bool(r["is_key"]), r["position"]
        )
    rules: dict[int, list[Rule]] = {}
    for r in _bounded_collect(spec_rules, "spec_rules"):
        allowed = r["allowed"]
        rules.setdefault(r["spec_id"], []).append(
            Rule(
                rule_id=r["rule_id"],
                position=r["position"],
                name=r["rule_name"],
                kind=r["kind"],
                column=r["column_name"],
                lo=r["lo"],
                hi=r["hi"],
                allowed=tuple(allowed) if allowed is not None else None,
                divisor=r["divisor"],
                cap=r["cap"],
            )
        )
    ids = set(cols) | set(rules)
    return {
        s: TableSpec(s, tuple(cols.get(s, {}).values()), tuple(sorted(rules.get(s, []), key=lambda x: x.position)))
        for s in sorted(ids)
    }


# ---------------------------------------------------------------------------
# Types


def type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def type_matches(expected: str, actual: T.DataType | str) -> bool:
    """Exact Spark type name, or a family: ``integral``, ``fractional``, ``numeric``."""
    name = actual if isinstance(actual, str) else type_name(actual)
    integral = {"tinyint", "smallint", "int", "bigint"}
    fractional = {"float", "double"}
    is_decimal = name.startswith("decimal")
    if expected == "integral":
        return name in integral
    if expected == "fractional":
        return name in fractional or is_decimal
    if expected == "numeric":
        return name in integral or name in fractional or is_decimal
    return name == expected


# ---------------------------------------------------------------------------
# Rule predicates


def as_number(col: Column, dtype: T.DataType) -> Column:
    """The value as a double; text that is not a plain decimal number gives NULL."""
    if isinstance(dtype, FLOAT_TYPES) or isinstance(dtype, INTEGRAL_TYPES) or isinstance(dtype, T.DecimalType):
        return col.cast("double")
    text = col.cast("string")
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def broken(rule: Rule, col: Column, dtype: T.DataType) -> Column:
    """True when the value breaks the rule; never NULL.

    range: a value that is present and outside [lo, hi] (text that is not a
    number counts as outside). one_of: NULL or not exactly an allowed value.
    """
    if rule.kind == "range":
        num = as_number(col, dtype)
        outside = ~num.between(F.lit(rule.lo), F.lit(rule.hi))
        return ~missing_expr(col, dtype) & F.coalesce(outside, F.lit(True))
    if rule.kind == "one_of":
        text = col if isinstance(dtype, T.StringType) else col.cast("string")
        return ~F.coalesce(text.isin(list(rule.allowed or ())), F.lit(False))
    raise ValueError(f"{rule.kind} is not a value rule")


def rule_broken(df: DataFrame, rule: Rule) -> Column | None:
    """The rule's predicate on ``df``, or None when its column is absent (the rule is skipped)."""
    if rule.column not in df.columns:
        return None
    return broken(rule, qcol(rule.column), df.schema[rule.column].dataType)


def union_rules(specs: Sequence[TableSpec]) -> list[Rule]:
    seen: dict[int, Rule] = {}
    for s in specs:
        for r in s.ordered_rules:
            seen.setdefault(r.rule_id, r)
    return list(seen.values())
