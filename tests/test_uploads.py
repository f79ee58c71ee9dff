"""The uploaded-file reader and checks on made-up upload rows."""

import datetime as dt
import os

import pytest

from tablecheck.plans import uploads
from tests.helpers import write_parquet_tables
from tests.stories_fixture import PLAN_HEADER

HEADER = PLAN_HEADER
GOOD = "Sprint 1,A,Foundation,S1-1,n,Study,\"multi\nline, \"\"quoted\"\"\",t (2 hrs),2.0,r,c"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("uploads"))
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Upload contents made up for the test.
    files = [
        (1, 10, "a.csv", "u", ts, HEADER + "\n" + GOOD + "\n"),
        (2, None, "b.csv", "u", ts, None),
        (3, None, "c.csv", "u", ts, ""),
        (4, None, "d.csv", "u", ts, "\n\r\n"),
        (5, None, "e.csv", "u", ts, HEADER + "\r\n"),
        (6, None, "f.csv", "u", ts, HEADER + "\n" + GOOD + ",extra\n"),
        (7, None, "g.csv", "u", ts, HEADER.replace("Phase", "phase") + ",Owner_Notes\nS,A,x,S1,n,Study,d,t,3,r,c,NA\nS,A,x,S2,n,Study,d,t,4\n"),
        (8, None, "a.csv", "u", ts + dt.timedelta(days=1), HEADER + "\n" + GOOD),
    ]
    df = spark.createDataFrame(files, "file_id bigint, plan_id bigint, path string, owner string, uploaded_at timestamp, content string")
    write_parquet_tables(spark, d, {"plan_files": df})
    spec_cols = spark.createDataFrame(
        [(1, i, c, "double" if c == "Est_Hours" else "string", c == "Story_ID") for i, c in enumerate(HEADER.split(","))],
        "spec_id bigint, position int, column_name string, expected_type string, is_key boolean",
    )
    rules = spark.createDataFrame(
        [(101, 1, 0, "NULLs", "nulls", None, None, None, None, 5.0, 20.0),
         (102, 1, 1, "Duplicates", "duplicates", None, None, None, None, 6.67, 15.0),
         (104, 1, 2, "Invalid Hours", "range", "Est_Hours", 0.5, 100.0, None, 10.0, 10.0)],
        "rule_id bigint, spec_id bigint, position int, rule_name string, kind string, column_name string, lo double, hi double, allowed array<string>, divisor double, cap double",
    )
    write_parquet_tables(spark, d, {"spec_columns": spec_cols, "spec_rules": rules})
    return d


def test_status(spark, folder):
    got = {r.file_id: (r.status, r.n_records, r.n_short, r.n_long) for r in uploads.classify_plan_files(spark, folder).collect()}
    assert got[1] == ("ok", 1, 0, 0)
    assert got[2] == ("missing", 0, 0, 0)
    assert got[3][0] == "empty" and got[4][0] == "empty"
    assert got[5] == ("ok", 0, 0, 0)
    assert got[6] == ("malformed", 1, 0, 1)
    assert got[7] == ("ok", 2, 1, 0)


def test_records(spark, folder):
    r = {(x.file_id, x.record_no): x for x in uploads.read_plan_files(spark, folder).collect()}
    rec = r[(1, 0)]
    assert rec.n_fields == 11 and rec.values[6] == 'multi\nline, "quoted"'
    short = r[(7, 1)]
    assert short.n_fields == 9 and len(short.values) == 12 and short.values[-1] is None
    assert r[(7, 0)].values[11] is None  # the NA token
    assert len(r[(6, 0)].values) == 12


def test_types_and_columns(spark, folder):
    types = {(r.file_id, r.column_name): r.inferred_type for r in uploads.infer_file_types(spark, folder).collect()}
    assert types[(1, "Est_Hours")] == "double"
    assert types[(7, "Est_Hours")] == "bigint"
    assert types[(5, "Sprint")] == "double"
    missing = {(r.file_id, r.column_name) for r in uploads.missing_columns(spark, folder).collect()}
    assert missing == {(7, "Phase")}
    checks = {(r.file_id, r.column_name): r.ok for r in uploads.check_types(spark, folder).collect()}
    assert checks[(7, "Est_Hours")] is False and checks[(1, "Est_Hours")] is True
    z = {(r.file_id, r.position): r.same for r in uploads.zip_header_with_spec(spark, folder).collect()}
    assert z[(7, 2)] is False and z[(7, 0)] is True and (7, 11) not in z


def test_validate_and_load(spark, folder, tmp_path):
    v = uploads.validate_plan_files(spark, folder).collect()
    by = {}
    for r in v:
        by.setdefault(r.file_id, {})[r.step] = r
    assert set(by[2]) == {0} and by[2][0].status == "ERROR"
    assert by[7][1].issue_count == 2  # Phase absent, Est_Hours whole numbers
    assert by[1][6].rating == "EXCELLENT"
    loaded = uploads.load_plan_files(spark, folder, str(tmp_path / "loads"))
    keys = sorted((r.file_id, r.line_no) for r in loaded.collect())
    assert keys == [(1, 0), (5, 0)][:1] + [(7, 0), (8, 0)]
    latest = {r.path: (r.file_id, r.superseded_ids) for r in uploads.latest_upload_per_path(spark, folder).collect()}
    assert latest["a.csv"] == (8, [1])


def test_malformed_records(spark, folder):
    got = sorted((r.file_id, r.record_no, r.kind) for r in uploads.malformed_records(spark, folder).collect())
    assert got == [(6, 0, "long"), (7, 1, "short")]
    assert os.path.isdir(folder)


def test_cli_validate_files(spark, folder, capsys):
    from tablecheck.__main__ import validate_files

    assert validate_files(spark, folder, 1, None) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == 6 and all(line.startswith("1\t") for line in out)
    assert validate_files(spark, folder, 2, None) == 1  # no content: nothing could be read
    assert validate_files(spark, folder, None, None) == 0


def test_reload_replaces_a_files_rows(spark, folder, tmp_path):
    root = str(tmp_path / "loads")
    first = uploads.load_plan_files(spark, folder, root).count()
    again = uploads.load_plan_files(spark, folder, root).count()
    assert first == again == uploads.read_loads(spark, root, "stories").count() > 0
    q = uploads.read_loads(spark, root, "quarantine").collect()
    assert {(r.file_id, r.record_no, r.reason) for r in q} == {(7, 1, "short")}
    bad = {r.file_id: r.status for r in uploads.read_loads(spark, root, "files").where("status != 'ok'").collect()}
    assert bad == {2: "missing", 3: "empty", 4: "empty", 6: "malformed"}


def uploaded(spark, folder, contents):
    """A folder with these made-up uploads, file ids from 1, and the specs of ``folder``."""
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, 10, f"{i}.csv", "u", ts, c) for i, c in enumerate(contents, 1)], "file_id bigint, plan_id bigint, path string, owner string, uploaded_at timestamp, content string")
    out = f"{folder}-{abs(hash(tuple(contents)))}"
    write_parquet_tables(spark, out, {"plan_files": df} | {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("spec_columns", "spec_rules")})
    return out


def test_file_that_turns_unreadable_loses_its_rows(spark, folder, tmp_path):
    root = str(tmp_path / "loads")
    good, other = HEADER + "\n" + GOOD + "\n" + GOOD, HEADER + "\n" + GOOD
    rows = lambda contents: sorted((r.file_id, r.line_no) for r in uploads.load_plan_files(spark, uploaded(spark, folder, contents), root).collect())
    assert rows([good, other]) == [(1, 0), (1, 1), (2, 0)]
    assert rows([other + ",extra"]) == [(2, 0)]
    assert rows([other]) == [(1, 0), (2, 0)]
    assert uploads.load_plan_files(spark, uploaded(spark, folder, [None])).count() == 0


def test_rows_compare_by_type(spark, folder):
    line = "Sprint 1,A,Foundation,{},n,Study,d,t,{},r,c"
    hours = uploaded(spark, folder, [HEADER + "\n" + "\n".join(line.format(*x) for x in rows) for rows in (
        [("S1", "3"), ("S1", "3.0"), ("S2", "2.5")],  # equal as numbers
        [("S1", "3"), ("S1", "3.0"), ("S2", "four")],  # the column is text, where they differ
        [("1", "2.5"), ("01", "2.5"), ("2", "1.5")],  # equal keys in a column of integers
    )])
    issues = {(r.file_id, r.check_name): r.issue_count for r in uploads.validate_plan_files(spark, hours).collect()}
    assert [issues[i, "duplicate_rows"] for i in (1, 2, 3)] == [2, 0, 2]
    assert [issues[i, "duplicate_keys"] for i in (1, 2, 3)] == [2, 2, 2]


def test_splitter_matches_python_csv(spark):
    import csv
    import io
    import random

    from tablecheck.sources.csv_text import parse_documents

    # Random made-up documents over a small alphabet, plus a long quoted field.
    random.seed(11)
    alphabet = ["a", ",", '"', "\n", "\r\n", " ", "b", '""']
    docs = ['h\n"' + "q" * 20000 + '"\n', "a,b\n,x\n", "a\r\n\r\n\n1\r\n"]
    for _ in range(400):
        docs.append("".join(random.choice(alphabet) for _ in range(random.randint(0, 40))))
    strict_ok = {}
    for i, t in enumerate(docs):
        if "\r" in t.replace("\r\n", ""):
            continue
        try:
            strict_ok[i] = [r for r in csv.reader(io.StringIO(t, newline=""), strict=True) if r]
        except csv.Error:
            pass
    df = spark.createDataFrame([(i, docs[i]) for i in strict_ok], "id bigint, text string")
    got = {}
    for r in parse_documents(df, "id", "text").collect():
        got.setdefault(r.doc_id, []).append((r.record_no, list(r.fields)))
    for i, recs in strict_ok.items():
        assert sorted(got.get(i, [])) == [(j - 1, rec) for j, rec in enumerate(recs)], repr(docs[i])
    assert len(strict_ok) > 100


def test_unclosed_quote_is_unreadable(spark):
    from tablecheck.sources.csv_text import parse_documents

    df = spark.createDataFrame([(1, 'a,b\n"open,\n'), (2, 'a,b\nx"y,"z\n1,2\n')], "id bigint, text string")
    kinds = {}
    for r in parse_documents(df, "id", "text").collect():
        kinds.setdefault(r.doc_id, set()).add(r.kind)
    assert kinds == {1: {"error"}, 2: {"error"}}
