"""Missing values, NaN folding and column-name helpers.

A cell is *missing* when it is SQL NULL, or NaN in a floating-point column.
Spark's ``isNull`` is false for NaN, ``NaN > 100`` is true and grouping keeps NaN
apart from NULL, so every check goes through :func:`missing` and :func:`fold_nan`
instead of the bare expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.DoubleType, T.FloatType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def qcol(name: str) -> Column:
    """Reference a column by its exact name, even when it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def missing_expr(col: Column, dtype: T.DataType) -> Column:
    """True when the value is NULL, or NaN for float columns. Never NULL itself."""
    if is_float(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing(df: DataFrame, name: str) -> Column:
    return missing_expr(qcol(name), dtype_of(df, name))


def fold_nan_expr(col: Column, dtype: T.DataType) -> Column:
    """Turn NaN into NULL so that grouping and equality treat both as one missing value."""
    if is_float(dtype):
        return F.nanvl(col, F.lit(None).cast(dtype))
    return col


def comparable_expr(col: Column, dtype: T.DataType) -> Column:
    """A value that compares and hashes the way equality of cells is meant.

    NaN folds into NULL and -0.0 into 0.0 for floats; a map becomes its entries
    sorted by key, since Spark cannot compare or hash maps directly.
    """
    if is_float(dtype):
        return fold_nan_expr(col, dtype) + F.lit(0.0).cast(dtype)
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(col))
    return col


def fold_nan(df: DataFrame, name: str) -> Column:
    return fold_nan_expr(qcol(name), dtype_of(df, name)).alias(name)


def present(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The given names that are columns of ``df``, compared case-sensitively."""
    have = set(df.columns)
    return [n for n in names if n in have]


def fresh_name(df: DataFrame, base: str) -> str:
    """A helper column name that does not collide with the user's columns (case-insensitively)."""
    taken = {c.lower() for c in df.columns}
    name, i = base, 0
    while name.lower() in taken:
        i += 1
        name = f"{base}_{i}"
    return name


def row_fingerprint(df: DataFrame, cols: Iterable[str]) -> tuple[Column, Column]:
    """Two independent hashes (96 bits) of the comparable values and missing flags of ``cols``.

    Equal rows (missing equal to missing) always get equal fingerprints; a
    fingerprint narrows candidates but never decides equality.
    """
    parts: list[Column] = []
    for c in cols:
        dtype = dtype_of(df, c)
        parts += [comparable_expr(qcol(c), dtype), missing_expr(qcol(c), dtype)]
    return F.xxhash64(*parts), F.hash(*parts)
