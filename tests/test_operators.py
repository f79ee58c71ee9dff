"""Generic operators on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from tablecheck.operators.duplicates import sorted_duplicates
from tablecheck.operators.schema import check_types, missing_columns
from tablecheck.sources.row_index import with_row_index
from tests.stories_fixture import plain_spec

from tests.helpers import shuffled_joins


def test_schema_checks(spark):
    df = spark.createDataFrame([("x", 1, "y")], "phase string, Est_Hours bigint, Story_ID string")
    missing = {r.column_name for r in missing_columns(df, plain_spec()).collect()}
    assert "Phase" in missing and "Story_ID" not in missing
    t = {r.column_name: (r.actual, r.ok) for r in check_types(df, plain_spec()).collect()}
    assert t == {"Story_ID": ("string", True), "Est_Hours": ("bigint", False)}
    fam = {r.column_name: r.ok for r in check_types(df, {"Est_Hours": "numeric", "Story_ID": "numeric"}).collect()}
    assert fam == {"Est_Hours": True, "Story_ID": False}


def test_sorted_duplicates(spark):
    rows = [("b", 1.0), ("a", None), ("b", 1.0), ("a", None), ("a", 2.0), ("c", float("nan")), ("c", float("nan"))]
    df = spark.createDataFrame(rows, "k string, v double")
    got = [(r.sort_pos, r.k) for r in sorted_duplicates(df).orderBy("sort_pos").collect()]
    assert got == [(0, "a"), (1, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "c")]


def test_with_row_index(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(7)
    got = with_row_index(df, ["k"]).collect()
    assert sorted((r.row_idx, r.k) for r in got) == [(i, i) for i in range(1000)]


def _window_counts(df, keys):
    from pyspark.sql import Window

    return {tuple(r) for r in df.withColumn("n", F.count("*").over(Window.partitionBy(*keys))).collect()}


def test_group_counts_every_path(spark, monkeypatch):
    from tablecheck.functions import columns
    from tablecheck.operators import joins

    # A third of the rows share one (NULL) key, like a hot plan.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise((F.col("id") % 100).cast("string")).alias("k"), "id"
    )
    want = _window_counts(df, ["k"])
    got = {tuple(r) for r in joins.attach_group_counts(df, ["k"], "n").select("k", "id", "n").collect()}
    assert got == want
    with shuffled_joins(spark):
        got = {tuple(r) for r in joins.attach_group_counts(df, ["k"], "n").select("k", "id", "n").collect()}
    assert got == want
    # Every fingerprint colliding: exact groups still decide.
    monkeypatch.setattr(columns, "row_fingerprint", lambda d, c: (F.lit(1).cast("bigint"), F.lit(2)))
    got = {tuple(r) for r in joins.attach_group_counts(df, ["k"], "n", min_count=2).select("k", "id", "n").collect()}
    assert got == {r for r in want if r[2] >= 2}


def test_exact_distinct_counts_every_path(spark, monkeypatch):
    from tablecheck.operators import profile

    rows = [("a", str(i % 7)) for i in range(50)] + [("b", "x" * (i + 1)) for i in range(20)] + [("b", "y")] * 3
    df = spark.createDataFrame(rows, "k string, v string")
    want = {"a": 7, "b": 21}
    assert {r.k: r.n_distinct for r in profile.exact_distinct_counts(df, "k", "v").collect()} == want
    with shuffled_joins(spark):
        assert {r.k: r.n_distinct for r in profile.exact_distinct_counts(df, "k", "v").collect()} == want


def test_hot_group_is_split_between_tasks(spark):
    from tablecheck.operators.joins import attach_group_counts

    # A third of the rows share one key.
    df = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("k"), F.sha2(F.col("id").cast("string"), 512).alias("text"))
    small = {"skewJoin.skewedPartitionThresholdInBytes": "64k", "advisoryPartitionSizeInBytes": "64k", "skewJoin.skewedPartitionFactor": "1.5"}
    with shuffled_joins(spark, **small):
        counted = attach_group_counts(df, ["k"], "n")
        assert counted.where("k = -1").agg(F.min("n"), F.max("n"), F.count("*")).head() == (20_000, 20_000, 20_000)
        counted.collect()
        assert "skew=true" in counted._jdf.queryExecution().executedPlan().toString()


def test_profile_tells_repeated_hours_apart(spark):
    from tablecheck.operators.profile import column_profile

    # 05:30 and 06:30 UTC are both 01:30 in New York on the day clocks are set back.
    df = spark.sql("SELECT explode(array(timestamp_seconds(1762061400), timestamp_seconds(1762065000))) AS t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert column_profile(df).head().n_distinct == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_join_without_keys_is_an_error(spark):
    from tablecheck.operators.joins import join_null_safe

    with pytest.raises(ValueError):
        join_null_safe(spark.range(2), spark.range(2), [])


def test_rows_without_a_copy_are_not_shuffled_whole(spark):
    """Also where the repeated fingerprints are too many to broadcast."""
    from pyspark.sql import functions as F

    from tablecheck.operators.duplicates import dedupe
    from tests.helpers import shuffled_bytes

    text = F.concat(*(F.sha2(F.concat(F.lit(k), F.lit("-"), F.col("v")).cast("string"), 256) for k in range(8)))
    rows = spark.range(20_000).select("id", (F.col("id") % 19_900).alias("v")).withColumn("text", text)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = dedupe(rows, ["v", "text"], [F.col("id")], keep=["id"])
        assert {(r.id, r.n_copies) for r in kept.collect()} == {(i, 1 + (i < 100)) for i in range(19_900)}
        assert 0 < shuffled_bytes(kept) < 150 * 20_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_are_deduplicated_in_three_scans(spark, scratch, monkeypatch):
    """Fingerprints, rows without a copy and the others; rows that only share a fingerprint stay as they are."""
    from tablecheck.functions import columns
    from tablecheck.operators.duplicates import dedupe
    from tests.helpers import rows_read

    nan = float("nan")
    spark.createDataFrame([(0, "a", nan), (1, "a", None), (2, "b", nan), (3, None, None), (4, "c", 1.0), (5, "c", 1.0), (6, None, 2.0)], "id long, k string, h double").write.parquet(scratch + "/rows")
    rows = spark.read.parquet(scratch + "/rows")
    want = {(0, "a", "None", 2), (2, "b", "nan", 1), (3, "None", "None", 1), (4, "c", "1.0", 2), (6, "None", "2.0", 1)}
    for _ in range(2):
        kept = dedupe(rows, ["k", "h"], [F.col("id")], keep=["id"])
        assert {(r.id, str(r.k), str(r.h), r.n_copies) for r in kept.collect()} == want
        assert rows_read(kept) <= 3 * 7
        monkeypatch.setattr(columns, "row_fingerprint", lambda d, c: (F.lit(1).cast("bigint"), F.lit(2)))
