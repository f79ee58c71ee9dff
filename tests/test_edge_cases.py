"""Places where Spark's default answer differs from the validator's semantics."""

import math

import pytest
from pyspark.sql import functions as F

from tablecheck.operators.duplicates import duplicate_key_counts, duplicate_key_rows, duplicate_stats
from tablecheck.operators.findings import enum_violations, range_violations
from tablecheck.plans.quality import QualityReport
from tablecheck.plans.scoring import rating
from tablecheck.sources.csv_files import EmptyInputError, infer_types, read_csv
from tablecheck.spec import ColumnSpec, Rule, TableSpec
from tests.stories_fixture import plain_spec


def test_missing_tokens_and_quotes(spark, tmp_path):
    # A made-up file with missing-value tokens and an escaped quote.
    p = tmp_path / "t.csv"
    p.write_text('a,b,c,d,e\nNA,null,None,,"x ""q"", y"\n')
    r = read_csv(spark, str(p)).collect()[0]
    assert (r.a, r.b, r.c, r.d) == (None, None, None, None)
    assert r.e == 'x "q", y'


def test_missing_and_empty_inputs(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "nope.csv"))
    e = tmp_path / "empty.csv"
    e.write_text("")
    with pytest.raises(EmptyInputError):
        read_csv(spark, str(e))


def test_type_inference(spark):
    df = spark.createDataFrame(
        [("1", "1", None, "2024-01-01", "True"), ("2", None, None, "2024-01-02", "false")],
        "a string, b string, c string, d string, e string",
    )
    t = dict(infer_types(df).dtypes)
    assert t == {"a": "bigint", "b": "double", "c": "double", "d": "string", "e": "boolean"}


def test_schema_issues(spark):
    df = spark.createDataFrame([("x", "y")], "Phase string, extra string").withColumnRenamed("Phase", "phase")
    spec = TableSpec(9, (ColumnSpec("Phase", "string"),), (Rule(1, 0, "NULLs", "nulls", divisor=5.0, cap=20.0),))
    v = {r.step: r for r in QualityReport(df, [spec], ["phase", "extra"]).verdicts().collect()}
    assert (v[1].status, v[1].issue_count) == ("FAILED", 1)
    assert v[4].status == "SKIPPED" and v[4].issue_count is None


def test_nan_and_null_both_missing(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.0,)], "h double")
    spec = TableSpec(9, (), (Rule(1, 0, "NULLs", "nulls", divisor=5.0, cap=20.0),))
    r = QualityReport(df, [spec], ["h"]).rates().collect()[0]
    assert r.n_bad == 2


def test_copies_with_nulls(spark):
    df = spark.createDataFrame([("a", None)] * 3 + [("a", "b")], "x string, y string")
    s = duplicate_stats(df, ["x", "y"]).collect()[0]
    assert (s.n_involved, s.n_surplus) == (3, 2)
    swapped = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    assert duplicate_stats(swapped, ["x", "y"]).collect()[0].n_involved == 0
    nan_null = spark.createDataFrame([(float("nan"),), (None,)], "h double")
    assert duplicate_stats(nan_null, ["h"]).collect()[0].n_surplus == 1


def test_null_keys(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "k")], "id int, key string")
    assert duplicate_key_rows(df, ["key"]).count() == 2
    assert duplicate_key_counts(df, ["key"]).count() == 0
    lone = spark.createDataFrame([(1, None), (3, "k")], "id int, key string")
    assert duplicate_key_rows(lone, ["key"]).count() == 0


def test_range_and_allow_list(spark):
    hours = spark.createDataFrame([(v,) for v in [0.5, 100.0, None, float("nan"), 0.49, 100.01]], "h double")
    assert sorted(r.h for r in range_violations(hours, "h", 0.5, 100.0).collect()) == [0.49, 100.01]
    phases = spark.createDataFrame([(None,), ("foundation",), ("Foundation",)], "p string")
    bad = enum_violations(phases, "p", ["Foundation"]).collect()
    assert sorted(str(r.p) for r in bad) == ["None", "foundation"]


def test_absent_rule_column_is_skipped(spark):
    spec = plain_spec()
    df = spark.createDataFrame([("S1", 3.0)], "Story_ID string, Est_Hours double")
    cats = [r.category for r in QualityReport(df, [spec], ["Story_ID", "Est_Hours"]).rates().collect()]
    assert "Invalid Phase" not in cats and "Invalid Hours" in cats


def test_zero_rows_score_100(spark):
    df = spark.createDataFrame([], "Story_ID string, Est_Hours double, Phase string, Type string")
    s = QualityReport(df, [plain_spec()], ["Story_ID", "Est_Hours", "Phase", "Type"]).scores().collect()[0]
    assert s.score == 100.0 and s.rating == "EXCELLENT"


def test_caps_and_floor(spark):
    spec = TableSpec(
        4,
        (),
        (
            Rule(1, 0, "A", "one_of", "a", allowed=("ok",), divisor=1.0, cap=60.0),
            Rule(2, 1, "B", "one_of", "b", allowed=("ok",), divisor=1.0, cap=60.0),
        ),
    )
    df = spark.createDataFrame([("x", "y")] * 4, "a string, b string")
    r = QualityReport(df, [spec], ["a", "b"])
    assert [x.points for x in r.deductions().collect()] == [60.0, 60.0]
    s = r.scores().collect()[0]
    assert s.score == 0.0 and s.deductions == 120.0 and s.rating == "POOR (critical issues)"


def test_ratings(spark):
    df = spark.createDataFrame([(v,) for v in [90.0, 89.96, 70.0, 50.0, 49.99]], "s double")
    assert [r.r for r in df.select(rating(F.col("s")).alias("r")).collect()] == [
        "EXCELLENT", "GOOD", "GOOD", "FAIR (needs work)", "POOR (critical issues)"
    ]


def test_schema_failure_does_not_stop_later_steps(spark):
    df = spark.createDataFrame([("S1", "x")], "Story_ID string, Est_Hours string")
    v = QualityReport(df, [plain_spec()], ["Story_ID", "Est_Hours"]).verdicts().collect()
    assert [r.step for r in v] == [1, 2, 3, 4, 5, 6]
    assert v[0].status == "FAILED"
    assert v[4].issue_count >= 1  # text hours are outside the range
    assert not math.isnan(v[5].score)


def test_map_columns_compare_by_entries(spark):
    from tablecheck.operators.duplicates import duplicate_rows

    df = spark.createDataFrame([(1, {"a": 1, "b": 2}), (2, {"b": 2, "a": 1}), (3, {"a": 1})], "id int, m map<string,int>")
    assert sorted(r.id for r in duplicate_rows(df, ["m"]).collect()) == [1, 2]
    assert duplicate_stats(df, ["m"]).collect()[0].n_surplus == 1
