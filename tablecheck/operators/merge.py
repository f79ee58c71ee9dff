"""Keep the current version of each keyed row, and upsert batches into a current table.

The survivor of a key is the row with the latest version time (NULL older than
any time), then the largest tie-breaker. It is chosen with ``max`` over a
struct, a map-side-combinable aggregate, so a key with millions of versions
is reduced in parallel. Merging a batch replaces exactly the keys the batch
carries, which makes a rerun of the same batch a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.columns import qcol
from tablecheck.operators.joins import join_null_safe


def latest_versions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str],
    count_name: str = "n_versions",
) -> DataFrame:
    """One row per key (rows with a NULL key part are left out): the latest by ``order``.

    ``order`` columns compare in turn, larger wins, NULL loses to any value.
    Returns the keys, ``order`` and ``keep`` columns of the survivor and the
    number of rows with that key.
    """
    rows = df
    for k in keys:
        rows = rows.where(qcol(k).isNotNull())
    cols = list(order) + [c for c in keep if c not in order]
    pick = F.struct(*[qcol(c).alias(c) for c in cols])
    agg = rows.groupBy(*[qcol(k) for k in keys]).agg(F.max(pick).alias("__v"), F.count(F.lit(1)).alias(count_name))
    return agg.select(*[qcol(k) for k in keys], *[F.col("__v")[c].alias(c) for c in cols], F.col(count_name))


def merge_into(current: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: rows of ``batch`` replace the rows of ``current`` with the same key; other keys stay."""
    if current is None:
        return batch
    kept = join_null_safe(current, batch.select(*[qcol(k) for k in keys]), keys, "left_anti")
    return kept.unionByName(batch)
