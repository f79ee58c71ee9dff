"""Positional pairing of two tables: the i-th row of one with the i-th row of the other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.operators.ordering import with_sorted_position


def zip_tables(left: DataFrame, right: DataFrame, left_order: Sequence[str], right_order: Sequence[str]) -> DataFrame:
    """Number each side 0.. in its (unique) order and join on the position; stops at the shorter side.

    Positions come from a distributed sort (no single-task window), and the
    join is an equi-join on ``row_idx``, so both sides shuffle evenly.
    """
    lpos = with_sorted_position(left, [F.col(c).asc() for c in left_order], "row_idx")
    rpos = with_sorted_position(right, [F.col(c).asc() for c in right_order], "row_idx")
    return lpos.join(rpos, "row_idx", "inner")
