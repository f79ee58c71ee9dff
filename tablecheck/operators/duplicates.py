"""Duplicate rows and duplicate keys, counted without putting a group in one task.

Equality treats missing as equal to missing (NULL and NaN alike). Counts come
from grouped aggregates, which Spark combines map-side; rows are matched back
to their group counts with :func:`tablecheck.operators.joins.attach_group_counts`,
a plain join that adaptive execution can split where one group is very large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.columns import fold_nan_expr, fresh_name, is_float, qcol
from tablecheck.operators.joins import attach_group_counts, with_repeated_fingerprint


def _folded_keys(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add comparable copies of key columns that need one; return the frame and the key names to use.

    Float columns get NaN folded into NULL. Map columns, which Spark cannot
    compare in joins, become their entries sorted by key.
    """
    keys = []
    for c in cols:
        dtype = df.schema[c].dataType
        if is_float(dtype):
            name = fresh_name(df, f"__fold_{c}")
            df = df.withColumn(name, fold_nan_expr(qcol(c), dtype))
            keys.append(name)
        elif isinstance(dtype, T.MapType):
            name = fresh_name(df, f"__entries_{c}")
            df = df.withColumn(name, F.array_sort(F.map_entries(qcol(c))))
            keys.append(name)
        else:
            keys.append(c)
    return df, keys


def duplicate_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n_rows, n_involved (rows in repeated groups), n_surplus (copies beyond the first), surplus_pct."""
    folded, keys = _folded_keys(df.select(*[qcol(c) for c in cols]), cols)
    groups = folded.groupBy(*[qcol(k) for k in keys]).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("n_involved"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("n_surplus"),
    ).withColumn(
        "surplus_pct",
        F.when(F.col("n_rows") == 0, F.lit(0.0)).otherwise(F.col("n_surplus") / F.col("n_rows") * 100.0),
    )


def duplicate_key_counts(df: DataFrame, keys: Sequence[str], count_name: str = "n") -> DataFrame:
    """Each non-null key occurring more than once with its row count, most frequent first."""
    present = df
    for k in keys:
        present = present.where(qcol(k).isNotNull())
    counts = present.groupBy(*[qcol(k) for k in keys]).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) > 1).orderBy(F.col(count_name).desc(), *[qcol(k).asc() for k in keys])


def group_sizes(df: DataFrame, cols: Sequence[str], count_name: str) -> DataFrame:
    """Every row with the number of rows equal to it on ``cols``, itself included."""
    folded, keys = _folded_keys(df, cols)
    return attach_group_counts(folded, keys, count_name).drop(*[k for k in keys if k not in cols])


def duplicate_rows(df: DataFrame, cols: Sequence[str], count_name: str = "n_copies") -> DataFrame:
    """Every row equal to another on ``cols`` (first copy included), with its group size."""
    folded, keys = _folded_keys(df, cols)
    out = attach_group_counts(folded, keys, count_name, min_count=2)
    return out.drop(*[k for k in keys if k not in cols])


def duplicate_key_rows(df: DataFrame, keys: Sequence[str], count_name: str = "n_key") -> DataFrame:
    """Every row whose key (NULL equal to NULL) occurs more than once, with the key's row count."""
    folded, fk = _folded_keys(df, keys)
    out = attach_group_counts(folded, fk, count_name, min_count=2)
    return out.drop(*[k for k in fk if k not in keys])


def dedupe(df: DataFrame, cols: Sequence[str], prefer: Sequence[Column], keep: Sequence[str], count_name: str = "n_copies") -> DataFrame:
    """One row per group of rows equal on ``cols``: the row that sorts first by ``prefer``.

    ``prefer`` are ascending sort keys (build NULLS LAST with ``isNull()`` first).
    ``keep`` lists the columns of the chosen row to return besides ``cols``.
    Rows whose fingerprint is unique are groups of one and pass through
    ungrouped; only rows with a repeated fingerprint are grouped by their full
    values. The choice is
    a ``min`` over a struct, so it aggregates map-side and a group of any size
    is reduced without being gathered in one task.
    """
    from tablecheck.functions.columns import row_fingerprint

    h1, h2 = row_fingerprint(df, cols)
    tagged = df.withColumn("__h1", h1).withColumn("__h2", h2)
    out_cols = [c for c in cols if c not in keep] + list(keep)
    single = with_repeated_fingerprint(tagged, "left_anti", exact=False).select(*[qcol(c) for c in out_cols], F.lit(1).cast("bigint").alias(count_name))
    copies = with_repeated_fingerprint(tagged, exact=False).drop("__h1", "__h2")
    several = _dedupe_exact(copies, cols, prefer, keep, count_name).select(*out_cols, count_name)
    return single.unionByName(several)


def _dedupe_exact(df: DataFrame, cols: Sequence[str], prefer: Sequence[Column], keep: Sequence[str], count_name: str) -> DataFrame:
    folded, keys = _folded_keys(df, cols)
    folded_cols = [c for k, c in zip(keys, cols) if k != c and c not in keep]
    pick = F.struct(*[p.alias(f"__s{i}") for i, p in enumerate(prefer)], *[qcol(c).alias(c) for c in [*keep, *folded_cols]])
    agg = folded.groupBy(*[qcol(k) for k in keys]).agg(
        F.min(pick).alias("__pick"), F.count(F.lit(1)).cast("bigint").alias(count_name)
    )
    # A row without a copy stays as it is.
    own = lambda k, c: F.when(F.col(count_name) == 1, F.col("__pick")[c]).otherwise(qcol(k)).alias(c)
    out_cols = [own(k, c) if c in folded_cols else qcol(c) for k, c in zip(keys, cols) if c not in keep]
    return agg.select(*out_cols, *[F.col("__pick")[c].alias(c) for c in keep], F.col(count_name))


def sorted_duplicates(df: DataFrame, cols: Sequence[str] | None = None, name: str = "sort_pos") -> DataFrame:
    """The repeated rows, ordered by every column left to right (NULLs last) so copies sit together.

    Adds ``name``, each row's 0-based position in that order, computed with a
    distributed sort rather than a single-task window.
    """
    from tablecheck.operators.ordering import with_sorted_position

    cols = list(cols or df.columns)
    rows = duplicate_rows(df, cols).drop("n_copies")
    return with_sorted_position(rows, [qcol(c).asc_nulls_last() for c in cols], name)
