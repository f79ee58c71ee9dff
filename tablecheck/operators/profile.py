"""Column profiles and value frequencies.

Exact distinct counts over many columns are computed by unpivoting the rows to
(column, value) pairs and grouping them, so each column's distinct values
are found by one map-side-combined shuffle instead of one pass per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.columns import is_float, missing, qcol


def _as_text(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    col = qcol(c)
    if is_float(dtype):
        col = col + F.lit(0.0)  # -0.0 and 0.0 are one value
    if isinstance(dtype, T.TimestampType):
        col = F.unix_micros(col)  # local text repeats in the hour when clocks are set back
    return col.cast("string")


def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: n_missing, n_distinct (exact, present values), min_len and max_len (text only)."""
    cols = list(cols or df.columns)
    text = {c for c in cols if isinstance(df.schema[c].dataType, T.StringType)}
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count_if(missing(df, c)).alias(f"__m{i}"))
        if c in text:
            aggs.append(F.min(F.char_length(qcol(c))).alias(f"__lo{i}"))
            aggs.append(F.max(F.char_length(qcol(c))).alias(f"__hi{i}"))
    stats = df.agg(*aggs)
    stat_rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__m{i}").cast("bigint").alias("n_missing"),
                (F.col(f"__lo{i}") if c in text else F.lit(None)).cast("int").alias("min_len"),
                (F.col(f"__hi{i}") if c in text else F.lit(None)).cast("int").alias("max_len"),
            )
            for i, c in enumerate(cols)
        ]
    )
    stats_long = stats.select(F.inline(stat_rows))

    pairs = F.array(
        *[
            F.when(~missing(df, c), F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")))
            for c in cols
        ]
    )
    values = df.select(F.inline(F.array_compact(pairs)))
    distinct = exact_distinct_counts(values, "column_name", "value")
    return (
        stats_long.join(distinct, "column_name", "left")
        .fillna({"n_distinct": 0})
        .select("column_name", "n_missing", "n_distinct", "min_len", "max_len")
    )


def exact_distinct_counts(values: DataFrame, key: str, value: str, name: str = "n_distinct") -> DataFrame:
    """Exact number of distinct ``value`` per ``key``, shuffling 96-bit fingerprints instead of values.

    A fingerprint seen once is one distinct value. Only values whose
    fingerprint repeats are grouped by their text, which both removes copies
    and tells apart different texts sharing a fingerprint.
    """
    fp = values.select(F.col(key), F.col(value), F.xxhash64(value).alias("__h1"), F.hash(value).alias("__h2"))
    prints = fp.groupBy(key, "__h1", "__h2").agg(F.count(F.lit(1)).alias("__n"))
    once = prints.where(F.col("__n") == 1).groupBy(key).agg(F.count(F.lit(1)).alias("__once"))
    cand = fp.join(prints.where(F.col("__n") > 1).drop("__n"), [key, "__h1", "__h2"], "left_semi")
    several = cand.select(key, value).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("__several"))
    return once.join(several, key, "full").select(
        key, (F.coalesce("__once", F.lit(0)) + F.coalesce("__several", F.lit(0))).cast("bigint").alias(name)
    )


def value_frequencies(df: DataFrame, allowed: dict[str, Sequence[str]]) -> DataFrame:
    """Rows per distinct value (NULL included) of each column in ``allowed``, flagged allowed or not."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), qcol(c).cast("string").alias("value")) for c in allowed]
    )
    counts = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    flag = None
    for c, vals in allowed.items():
        cond = (F.col("column_name") == c) & F.coalesce(F.col("value").isin(list(vals)), F.lit(False))
        flag = cond if flag is None else flag | cond
    return counts.withColumn("allowed", flag)
