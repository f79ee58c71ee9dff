"""Jobs without an SQL statement, checked against plain-Python versions on the sf0.01 tables."""

import csv
import io
import math
import os
import re

import pytest

from tablecheck.plans import stories, uploads
from tablecheck.sources.csv_text import MISSING_TOKENS

PLAN_COLS = stories.PLAN_COLUMNS


@pytest.fixture(params=["sf0.01", "odd"])
def upl(request, data_dir):
    return os.path.join(data_dir, request.param)


def _files(spark, folder):
    return [(r.file_id, r.plan_id, r.content) for r in spark.read.parquet(folder + "/plan_files.parquet").collect()]


def _records(text):
    return [r for r in csv.reader(io.StringIO(text, newline=""), strict=False) if r]


def _status(text):
    if text is None:
        return "missing", []
    recs = _records(text)
    if not recs:
        return "empty", []
    width = len(recs[0])
    if any(len(r) > width for r in recs[1:]):
        return "malformed", recs
    return "ok", recs


def _null(v):
    return None if v in MISSING_TOKENS else v


def test_classify_and_read(spark, upl):
    want_status, want_records = {}, {}
    for fid, _, text in _files(spark, upl):
        st, recs = _status(text)
        body = recs[1:]
        width = len(recs[0]) if recs else 0
        want_status[fid] = (st, len(body), sum(len(r) < width for r in body), sum(len(r) > width for r in body))
        for i, r in enumerate(body):
            vals = [_null(v) for v in r] + [None] * max(0, width - len(r))
            want_records[(fid, i)] = (len(r), vals)
    got = {r.file_id: (r.status, r.n_records, r.n_short, r.n_long) for r in uploads.classify_plan_files(spark, upl).collect()}
    assert got == want_status
    rec = {(r.file_id, r.record_no): (r.n_fields, list(r.values)) for r in uploads.read_plan_files(spark, upl).collect()}
    assert rec == want_records


def _infer(values):
    present = [v for v in values if v is not None]
    if not present:
        return "double"
    ints = all(re.fullmatch(r"[+-]?[0-9]+", v) for v in present)
    if ints and len(present) == len(values) and all(-(2**63) <= int(v) < 2**63 for v in present):
        return "bigint"
    if ints:
        return "double"
    if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in present):
        return "double"
    if len(present) == len(values) and all(v in ("True", "False", "TRUE", "FALSE", "true", "false") for v in present):
        return "boolean"
    return "string"


def test_types_and_load(spark, upl):
    want_types, want_rows = {}, {}
    for fid, pid, text in _files(spark, upl):
        st, recs = _status(text)
        if st != "ok":
            continue
        header, body = recs[0], recs[1:]
        rows = [[_null(v) for v in r] + [None] * (len(header) - len(r)) for r in body]
        for pos, name in enumerate(header):
            want_types[(fid, pos)] = (name, _infer([row[pos] for row in rows]))
        for i, (raw, row) in enumerate(zip(body, rows)):
            by = {}
            for pos, name in enumerate(header):
                by.setdefault(name, row[pos])
            h = by.get("Est_Hours")
            if len(raw) != len(header):
                continue
            if h is not None and not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", h):
                continue
            want_rows[(fid, i)] = (pid, by.get("Story_ID"), by.get("Phase"), by.get("Type"), None if h is None else float(h), by.get("Resources"))
    got_types = {(r.file_id, r.position): (r.column_name, r.inferred_type) for r in uploads.infer_file_types(spark, upl).collect()}
    assert got_types == want_types
    loaded = {(r.file_id, r.line_no): (r.plan_id, r.Story_ID, r.Phase, r.Type, r.Est_Hours, r.Resources) for r in uploads.load_plan_files(spark, upl).collect()}
    assert loaded == want_rows


def test_finding_messages(spark, sf001):
    spec = stories.plain_spec(spark, sf001)
    rules = {r.name: r for r in spec.value_rules()}
    want = []
    for r in stories.stories(spark, sf001).collect():
        sid = "nan" if r.Story_ID is None else r.Story_ID
        h = r.Est_Hours
        if h is not None and not math.isnan(h) and not (rules["Invalid Hours"].lo <= h <= rules["Invalid Hours"].hi):
            want.append((r.plan_id, r.line_no, "Invalid Hours", f"Row {r.line_no}: Story_ID '{sid}' has Est_Hours = {h!r}"))
        for col, name in (("Phase", "Invalid Phase"), ("Type", "Invalid Type")):
            v = r[col]
            if v is None or v not in rules[name].allowed:
                shown = "nan" if v is None else v
                want.append((r.plan_id, r.line_no, name, f"Row {r.line_no}: Story_ID '{sid}' has {col} = '{shown}'"))
    got = [tuple(r) for r in stories.finding_messages(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _sort_key(r):
    def part(v):
        if v is None:
            return (3, 0)
        if isinstance(v, float):
            return (2, 0) if math.isnan(v) else (1, v)
        if isinstance(v, str):
            return (1, v.encode("utf-8"))
        return (1, v)

    return tuple(part(r[c]) for c in ["plan_id"] + PLAN_COLS + ["line_no", "edited_at"])


def test_sorted_duplicates_order(spark, sf001):
    rows = stories.sorted_duplicates(spark, sf001).collect()
    full = {(r.plan_id, r.line_no, str(r.edited_at)): r for r in stories.duplicate_rows(spark, sf001).collect()}
    ordered = [full[(r.plan_id, r.line_no, str(r.edited_at))] for r in sorted(rows, key=lambda x: x.sort_pos)]
    keys = [_sort_key(r) for r in ordered]
    assert keys == sorted(keys)
    assert sorted(r.sort_pos for r in rows) == list(range(len(rows)))
    assert len(rows) == stories.duplicate_stats(spark, sf001).collect()[0].n_involved


def _loose(s):
    s = re.sub("[​‌‍⁠﻿]", "", s)
    s = re.sub("[\\s ]+", " ", s)
    return s.strip(" ").lower()


def test_irregular_story_ids(spark, sf001):
    want = []
    for r in stories.stories(spark, sf001).where("Story_ID IS NOT NULL").select("plan_id", "line_no", "Story_ID").collect():
        visible = re.sub("[\u200b\u200c\u200d\u2060\ufeff]", "", r.Story_ID)
        trimmed = re.sub("^[\\s\u00a0]+|[\\s\u00a0]+$", "", visible)
        canonical = trimmed.upper()
        if canonical != r.Story_ID:
            kinds = [k for k, bad in (("case", trimmed != trimmed.upper()), ("invisible", visible != r.Story_ID), ("padding", trimmed != visible)) if bad]
            want.append((r.plan_id, r.line_no, r.Story_ID, canonical, kinds))
    got = [(r.plan_id, r.line_no, r.Story_ID, r.canonical, list(r.kinds)) for r in stories.irregular_story_ids(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert want


def _edit(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_allowed_value_suggestions(spark, sf001):
    spec = stories.plain_spec(spark, sf001)
    got = {(r.column_name, r.value): (r.suggestion, r.distance) for r in stories.allowed_value_suggestions(spark, sf001).collect()}
    assert got
    for (col, value), (suggestion, distance) in got.items():
        allowed = list(spec.rule("one_of", col).allowed)
        assert value not in allowed
        dists = [_edit(_loose(value), _loose(a)) for a in allowed]
        best = min(dists)
        assert distance == best and suggestion == allowed[dists.index(best)]


def test_late_story_rows(spark, sf001):
    from tablecheck.sources.row_index import read_parquet_with_row_index

    numbered = sorted(
        (r.row_idx, r.edited_at)
        for r in read_parquet_with_row_index(spark, sf001 + "/stories.parquet").select("row_idx", "edited_at").collect()
    )
    want, newest = {}, None
    for idx, ts in numbered:
        if ts is not None and newest is not None:
            lag = (newest - ts).total_seconds() / 3600
            if lag > 1.0:
                want[idx] = round(lag, 6)
        if ts is not None and (newest is None or ts > newest):
            newest = ts
    for block in (None, 97):
        got = {r.row_idx: round(r.lag_hours, 6) for r in stories.late_story_rows(spark, sf001, block_rows=block).collect()}
        assert got == want
    assert want


def test_header_checks(spark, upl):
    spec_cols = [
        (r.position, r.column_name, r.expected_type)
        for r in spark.read.parquet(upl + "/spec_columns.parquet").where("spec_id = 1").collect()
    ]
    spec_cols.sort()
    names = [n for _, n, _ in spec_cols]
    want_missing, want_zip, want_malformed, want_types = set(), {}, set(), {}
    types = {(r.file_id, r.position): r.inferred_type for r in uploads.infer_file_types(spark, upl).collect()}
    for fid, _, text in _files(spark, upl):
        st, recs = _status(text)
        if text is not None and recs:
            width = len(recs[0])
            for i, r in enumerate(recs[1:]):
                if len(r) != width:
                    want_malformed.add((fid, i, len(r), width, "short" if len(r) < width else "long"))
        if st != "ok":
            continue
        header = recs[0]
        want_missing |= {(fid, n) for n in names if n not in header}
        for i in range(min(len(header), len(names))):
            want_zip[(fid, i)] = (header[i], names[i], header[i] == names[i])
        for _, n, expected in spec_cols:
            if n in header:
                actual = types[(fid, header.index(n))]
                ok = expected == actual or (expected == "numeric" and actual in ("bigint", "double")) or (expected == "fractional" and actual == "double")
                want_types[(fid, n)] = (expected, actual, ok)
    assert {(r.file_id, r.column_name) for r in uploads.missing_columns(spark, upl).collect()} == want_missing
    assert {(r.file_id, r.position): (r.header_name, r.spec_name, r.same) for r in uploads.zip_header_with_spec(spark, upl).collect()} == want_zip
    assert {tuple(r) for r in uploads.malformed_records(spark, upl).collect()} == want_malformed
    assert {(r.file_id, r.column_name): (r.expected, r.actual, r.ok) for r in uploads.check_types(spark, upl).collect()} == want_types


def _rating(s):
    return "EXCELLENT" if s >= 90 else "GOOD" if s >= 70 else "FAIR (needs work)" if s >= 50 else "POOR (critical issues)"


def test_validate_plan_files(spark, upl):
    spec = stories.plain_spec(spark, upl)
    cols = sorted(spec.columns, key=lambda c: c.position)
    names = [c.name for c in cols]
    types = {(r.file_id, r.position): r.inferred_type for r in uploads.infer_file_types(spark, upl).collect()}
    dec = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    want = {}
    for fid, _, text in _files(spark, upl):
        st, recs = _status(text)
        if st != "ok":
            want[(fid, 0)] = ("load", "ERROR", "ERROR", None, None, None)
            continue
        header, body = recs[0], recs[1:]
        rows = [[_null(v) for v in r] + [None] * (len(header) - len(r)) for r in body]
        n = len(rows)
        first = {}
        for i, h in enumerate(header):
            first.setdefault(h, i)
        schema = 0
        for c in cols:
            if c.name not in first:
                schema += 1
            else:
                a = types[(fid, first[c.name])]
                ok = c.expected_type == a or (c.expected_type == "numeric" and a in ("bigint", "double")) or (c.expected_type == "fractional" and a == "double")
                schema += not ok
        null_cols = sum(1 for i in range(len(header)) if any(r[i] is None for r in rows))
        counts = {}
        for r in rows:
            counts[tuple(r)] = counts.get(tuple(r), 0) + 1
        involved = sum(v for v in counts.values() if v > 1)
        surplus = n - len(counts)
        key_skipped = "Story_ID" not in first
        if not key_skipped:
            kc = {}
            for r in rows:
                kc[r[first["Story_ID"]]] = kc.get(r[first["Story_ID"]], 0) + 1
            key_rows = sum(v for v in kc.values() if v > 1)
        bad = {}
        for rule in spec.value_rules():
            if rule.column not in first:
                continue
            k = 0
            for r in rows:
                v = r[first[rule.column]]
                if rule.kind == "range":
                    k += v is not None and (not dec.fullmatch(v) or not (rule.lo <= float(v) <= rule.hi))
                else:
                    k += v is None or v not in rule.allowed
            bad[rule.rule_id] = k
        spec_present = [first[c] for c in names if c in first]
        missing_spec = sum(1 for r in rows for i in spec_present if r[i] is None)
        points = 0.0
        for rule in spec.ordered_rules:
            if not rule.penalized:
                continue
            if rule.kind == "nulls":
                total = n * len(spec_present)
                pct = 0.0 if total == 0 else missing_spec / total * 100.0
            elif rule.kind == "duplicates":
                pct = 0.0 if n == 0 else surplus / n * 100.0
            elif rule.rule_id in bad:
                pct = 0.0 if n == 0 else bad[rule.rule_id] / n * 100.0
            else:
                continue
            points += min(rule.cap, pct / rule.divisor)
        score = max(0.0, 100.0 - points)

        def verdict(issues, fail):
            return ("PASSED", "INFO", issues) if issues == 0 else ("FAILED", fail, issues)

        want[(fid, 1)] = ("schema",) + verdict(schema, "WARNING") + (None, None)
        want[(fid, 2)] = ("nulls",) + verdict(null_cols, "WARNING") + (None, None)
        want[(fid, 3)] = ("duplicate_rows",) + verdict(involved, "WARNING") + (None, None)
        want[(fid, 4)] = ("duplicate_keys", "SKIPPED", "INFO", None, None, None) if key_skipped else ("duplicate_keys",) + verdict(key_rows, "ERROR") + (None, None)
        want[(fid, 5)] = ("business_rules",) + verdict(sum(bad.values()), "WARNING") + (None, None)
        want[(fid, 6)] = ("quality_score", "CALCULATED", "INFO", None, round(score, 9), _rating(score))
    got = {
        (r.file_id, r.step): (r.check_name, r.status, r.severity, r.issue_count, None if r.score is None else round(r.score, 9), r.rating)
        for r in uploads.validate_plan_files(spark, upl).collect()
    }
    assert got == want
