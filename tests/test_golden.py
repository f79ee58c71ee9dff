"""The seven-row dirty plan read from CSV: every step, row position and the score."""

import os

import pytest
from pyspark.sql import functions as F

from tablecheck.operators.duplicates import duplicate_key_counts, duplicate_rows, duplicate_stats
from tablecheck.operators.findings import null_profile, rule_findings
from tablecheck.plans.quality import QualityReport
from tablecheck.sources.csv_files import infer_types, read_csv
from tablecheck.sources.row_index import read_parquet_with_row_index
from tests.stories_fixture import GOLDEN_CSV, PLAN_COLUMNS, plain_spec


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    p = os.path.join(d, "plan.csv")
    with open(p, "w") as f:
        f.write(GOLDEN_CSV.lstrip("\n"))
    typed = infer_types(read_csv(spark, p))
    # Number the rows in file order through a Parquet copy (one file, stored order).
    out = os.path.join(d, "plan.parquet")
    typed.coalesce(1).write.parquet(out)
    return read_parquet_with_row_index(spark, out)


def test_shape_and_types(golden):
    assert golden.count() == 7
    assert dict(golden.dtypes)["Est_Hours"] == "double"
    assert dict(golden.dtypes)["Sprint"] == "string"


def test_verdicts_of_the_dirty_plan(golden):
    report = QualityReport(golden, [plain_spec()], PLAN_COLUMNS)
    v = {r.step: r for r in report.verdicts().collect()}
    assert v[1].status == "PASSED"
    assert (v[2].status, v[2].issue_count) == ("FAILED", 1)
    assert (v[3].status, v[3].issue_count) == ("FAILED", 2)
    assert (v[4].status, v[4].severity, v[4].issue_count) == ("FAILED", "ERROR", 2)
    assert (v[5].status, v[5].issue_count) == ("FAILED", 4)
    assert v[6].status == "CALCULATED" and v[6].rating == "EXCELLENT"
    assert v[6].score == pytest.approx(92.599544, abs=1e-6)
    assert round(v[6].score, 1) == 92.6


def test_deductions(golden):
    d = QualityReport(golden, [plain_spec()], PLAN_COLUMNS).deductions().orderBy("position").collect()
    assert [(r.category, round(r.points, 1)) for r in d] == [
        ("NULLs", 0.3), ("Duplicates", 2.1), ("Invalid Phase", 2.1), ("Invalid Hours", 2.9)
    ]


def test_detail_rows(golden):
    nulls = null_profile(golden, PLAN_COLUMNS).collect()
    assert [(r.column_name, r.null_count, round(r.null_pct, 1)) for r in nulls] == [("Sprint", 1, 14.3)]
    dups = duplicate_rows(golden, PLAN_COLUMNS).select("row_idx").orderBy("row_idx").collect()
    assert [r.row_idx for r in dups] == [0, 6]
    keys = duplicate_key_counts(golden, ["Story_ID"]).collect()
    assert [(r.Story_ID, r.n) for r in keys] == [("S1-1", 2)]
    f = rule_findings(golden, plain_spec().value_rules(), ["row_idx"]).collect()
    assert sorted((r.row_idx, r.rule_name) for r in f) == [
        (1, "Invalid Hours"), (2, "Invalid Phase"), (3, "Invalid Hours"), (5, "Invalid Type")
    ]
    s = duplicate_stats(golden, PLAN_COLUMNS).collect()[0]
    assert (s.n_rows, s.n_involved, s.n_surplus) == (7, 2, 1)


def test_row_positions_are_stable(golden):
    a = sorted((r.row_idx, r.Story_ID) for r in golden.select("row_idx", "Story_ID").collect())
    b = sorted((r.row_idx, r.Story_ID) for r in golden.select("row_idx", "Story_ID").collect())
    assert a == b and [i for i, _ in a] == list(range(7))
    assert a[2][1] == "S1-3"


def test_whole_number_hours_fail_the_schema_step(spark, tmp_path):
    rows = ["Sprint 1,A,Foundation,S{0},n,Study,d,t,{1},r,c".format(i, 2 + i % 8) for i in range(49)]
    p = tmp_path / "plan.csv"
    p.write_text("\n".join([GOLDEN_CSV.strip().splitlines()[0]] + rows) + "\n")
    df = infer_types(read_csv(spark, str(p)))
    assert dict(df.dtypes)["Est_Hours"] == "bigint"
    v = {r.step: r for r in QualityReport(df, [plain_spec()], PLAN_COLUMNS).verdicts().collect()}
    assert (v[1].status, v[1].issue_count) == ("FAILED", 1)
    assert v[6].score == pytest.approx(100.0)
    assert df.where(F.col("Est_Hours") > 0).count() == 49


def test_cli_validate_csv(spark, tmp_path, sf0001, capsys):
    from tablecheck.__main__ import validate_csv

    p = tmp_path / "plan.csv"
    p.write_text(GOLDEN_CSV.lstrip("\n"))
    assert validate_csv(spark, str(p), sf0001) == 0
    lines = capsys.readouterr().out.splitlines()
    assert lines[0].startswith("# verdicts: ")
    assert [line.split("\t")[1] for line in lines[1:7]] == [
        "schema", "nulls", "duplicate_rows", "duplicate_keys", "business_rules", "quality_score"
    ]
    assert lines[6].split("\t")[6] == "EXCELLENT"
    assert [line.split(":")[0] for line in lines if line.startswith("# ")] == ["# verdicts", "# deductions", "# failing_rows"]
    assert validate_csv(spark, str(tmp_path / "missing.csv"), sf0001) == 1


def test_cli_validate_csv_lists_failing_rows(spark, tmp_path, sf0001, capsys):
    from tablecheck.__main__ import validate_csv

    lines = GOLDEN_CSV.strip("\n").split("\n")
    p, out = tmp_path / "plan.csv", str(tmp_path / "report")
    p.write_text("\n".join([lines[0], lines[1], lines[1]]) + "\n")
    assert validate_csv(spark, str(p), sf0001, out) == 0
    printed = capsys.readouterr().out.splitlines()
    failing = printed[[line.split(":")[0] for line in printed].index("# failing_rows") + 1 :]
    assert len(failing) == 2 and all("duplicate_key" in line and "duplicate_row" in line for line in failing)
    assert spark.read.parquet(f"{out}/failing_rows").count() == 2
    assert spark.read.parquet(f"{out}/deductions").count() >= 1


def test_cli_publish_audit(spark, tmp_path, sf0001):
    from tablecheck.__main__ import publish_audit

    root = str(tmp_path / "audit")
    assert publish_audit(spark, sf0001, "r1", root) == 0
    assert publish_audit(spark, sf0001, "r1", root) == 0
    n = spark.read.parquet(root).count()
    assert n > 0 and n % 6 == 0
