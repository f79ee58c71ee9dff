"""Unwritten rules: plan columns whose value decides another column's within a plan."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.columns import comparable_expr
from tablecheck.operators.joins import join_null_safe
from tablecheck.plans.stories import PLAN_COLUMNS, stories
from tablecheck.sources.storage import reusable

PAIRS = list(combinations(PLAN_COLUMNS, 2))
#: Rows of plans that one task counts together.
TOGETHER = 20_000
#: Larger plans that are broadcast; where there are more, rows are shuffled to tell them apart.
LISTED = 100_000


def loaded_lines(st: DataFrame) -> DataFrame:
    """The latest edit of each line of a plan; of equally late ones the first by the plan columns. NaN hours are NULL."""
    order = [x for c in PLAN_COLUMNS for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    newest = F.min(F.struct(F.col("edited_at").isNull().alias("never"), (-F.unix_micros("edited_at")).alias("age"), *order))
    rows = st.groupBy("plan_id", "line_no").agg(newest.alias("s"))
    return rows.select("plan_id", "line_no", *(comparable_expr(F.col("s")[c], st.schema[c].dataType).alias(c) for c in PLAN_COLUMNS))


def _without_singles(cells: DataFrame) -> DataFrame:
    """``cells(plan_id, line_no, digests of the plan columns)`` with an empty digest for each value that one line of the plan has alone.

    Such a value groups no lines, so it needn't be told from others like it.
    """
    bits = {c: 1 << i for i, c in enumerate(PLAN_COLUMNS)}
    values = cells.select("plan_id", "line_no", F.inline(F.array(*(F.struct(F.lit(bit).alias("bit"), F.col(c).alias("value")) for c, bit in bits.items()))))
    single = values.where("value IS NOT NULL").groupBy("plan_id", "bit", "value").agg(F.count("*").alias("n"), F.min("line_no").alias("line_no")).where("n = 1")
    marked = cells.join(single.groupBy("plan_id", "line_no").agg(F.sum("bit").alias("single")), ["plan_id", "line_no"], "left")
    return marked.select("plan_id", *(F.when(F.col("single").bitwiseAND(bit) != 0, F.lit(b"")).otherwise(F.col(c)).alias(c) for c, bit in bits.items()))


def _value_groups(cells: DataFrame) -> DataFrame:
    """``cells(plan_id, digests of the plan columns)`` -> determinant, dependent, and for each group of lines its size and most frequent value's.

    An empty digest stands for any value that no other line of the plan has.
    """
    pairs = F.array(*(F.struct(F.lit(i).cast("byte").alias("pair"), F.col(a).alias("va"), F.col(b).alias("vb")) for i, (a, b) in enumerate(PAIRS)))
    shared = cells.select("plan_id", F.inline(pairs)).where("va IS NOT NULL AND vb IS NOT NULL AND (va != X'' OR vb != X'')")
    seen = shared.groupBy("plan_id", "pair", "va", "vb").agg(F.count("*").alias("n"))
    most = lambda other: F.when(F.col(other) == F.lit(b""), 1).otherwise(F.col("n")).alias("most")
    both = F.array(*(F.struct(F.lit(back).alias("back"), F.col(v).alias("value"), most(other)) for back, v, other in ((False, "va", "vb"), (True, "vb", "va"))))
    groups = seen.select("plan_id", "pair", "n", F.inline(both)).where("value != X''").groupBy("plan_id", "pair", "back", "value").agg(F.sum("n").alias("n"), F.max("most").alias("most"))
    return groups.where("n > 1").select("pair", "back", "n", "most")


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """How well each plan column decides each other one: lines that share a value, and those that break the pattern.

    The lines of a plan are brought together once, and all pairs of columns are
    counted there. Only plans of more than ``TOGETHER`` rows are counted across
    tasks. Values are compared by SHA-256 digests, cut to 128 bits.
    """
    rows = stories(spark, folder)
    sizes = reusable(rows.groupBy("plan_id").agg(F.count("*").alias("n")))
    is_large = F.col("plan_id").isNotNull() & (F.col("n") > TOGETHER)
    n_large, n_small = sizes.agg(F.count_if(is_large), F.coalesce(F.sum(F.when(~is_large, F.col("n"))), F.lit(0))).first()
    large = sizes.where(is_large).select("plan_id")
    if n_large <= LISTED:
        large = F.broadcast(large)
    small = join_null_safe(rows, large, ["plan_id"], "left_anti").repartition(1 + n_small // TOGETHER, "plan_id")
    digest = lambda c: F.substring(F.unhex(F.sha2(F.col(c).cast("string"), 256)), 1, 16).alias(c)
    cells = [loaded_lines(part).select("plan_id", "line_no", *(digest(c) for c in PLAN_COLUMNS)) for part in (small, rows.join(large, "plan_id", "left_semi"))]
    counts = _value_groups(cells[0]).unionByName(_value_groups(_without_singles(cells[1]))).groupBy("pair", "back").agg(F.sum("n").alias("n"), F.sum(F.col("n") - F.col("most")).alias("broken"))
    every = spark.createDataFrame([(i, back, *(pair[::-1] if back else pair)) for i, pair in enumerate(PAIRS) for back in (False, True)], "pair byte, back boolean, determinant string, dependent string")
    out = every.join(counts, ["pair", "back"], "left").select(
        "determinant", "dependent", F.coalesce("n", F.lit(0)).alias("n_rows"), F.coalesce("broken", F.lit(0)).alias("n_broken")
    )
    return out.withColumn("share_kept", F.when(F.col("n_rows") > 0, 1 - F.col("n_broken") / F.col("n_rows")))


def pattern_breaks(lines: DataFrame, determinant: str, dependent: str) -> DataFrame:
    """The rows of ``lines(plan_id, ...)`` whose ``dependent`` is not the most frequent one for their ``determinant``.

    Adds that value as ``expected``; of equally frequent values it is the largest.
    """
    counts = lines.dropna(subset=[determinant, dependent]).groupBy("plan_id", determinant, dependent).agg(F.count("*").alias("n"))
    usual = counts.groupBy("plan_id", determinant).agg(F.max(F.struct("n", F.col(dependent).alias("value"))).alias("usual"))
    return lines.join(usual.select("plan_id", determinant, F.col("usual.value").alias("expected")), ["plan_id", determinant]).where(F.col(dependent) != F.col("expected"))
