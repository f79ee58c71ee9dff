"""Schema checks against a spec: absent columns and mistyped columns.

Both read only the DataFrame's schema, so they start no Spark job. Names
compare case-sensitively (Spark's resolver does not); types compare exactly
or by family (``integral``, ``fractional``, ``numeric``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablecheck.spec import TableSpec, type_matches, type_name

ISSUE_SCHEMA = T.StructType([T.StructField("column_name", T.StringType(), False)])
TYPE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("expected", T.StringType(), False),
        T.StructField("actual", T.StringType(), False),
        T.StructField("ok", T.BooleanType(), False),
    ]
)


def _expected(expected: TableSpec | Mapping[str, str]) -> list[tuple[str, str]]:
    if isinstance(expected, TableSpec):
        return [(c.name, c.expected_type) for c in sorted(expected.columns, key=lambda c: c.position)]
    return list(expected.items())


def missing_columns(df: DataFrame, expected: TableSpec | Mapping[str, str]) -> DataFrame:
    """Expected columns absent from ``df``, one row each; extra columns and order are ignored."""
    have = set(df.columns)
    rows = [(name,) for name, _ in _expected(expected) if name not in have]
    return df.sparkSession.createDataFrame(rows, ISSUE_SCHEMA)


def check_types(df: DataFrame, expected: TableSpec | Mapping[str, str]) -> DataFrame:
    """For each expected column present in ``df``: expected type, actual type, ok."""
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = [
        (name, want, type_name(types[name]), type_matches(want, types[name]))
        for name, want in _expected(expected)
        if name in types
    ]
    return df.sparkSession.createDataFrame(rows, TYPE_SCHEMA)
