"""Jobs against DuckDB SQL stating the same results, at sf0.01."""

import pytest

from tablecheck.plans import  stories


def test_duplicate_key_counts_order(spark, sf001):
    rows = stories.duplicate_key_counts(spark, sf001).collect()
    keys = [(-r.n, r.plan_id, r.Story_ID.encode("utf-8")) for r in rows]
    assert keys == sorted(keys)
