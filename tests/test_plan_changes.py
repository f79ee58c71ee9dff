"""Story history, hours left, monthly scores, file reports and returned files against plain Python replays."""

import csv
import datetime as dt
import io
import math
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tablecheck.plans import history, stories, uploads
from tablecheck.sources.csv_text import MISSING_TOKENS
from tests.helpers import bag, shuffled_bytes

COLUMNS = stories.PLAN_COLUMNS
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
EARLY = dt.datetime.min


def plain(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def newest_first(rows):
    """Latest edit, then largest line, then the first by the plan columns (missing last)."""
    order = lambda r: tuple((r[c] is None, "" if r[c] is None else r[c] if c == "Est_Hours" else r[c].encode()) for c in COLUMNS)
    rows = sorted(rows, key=order)
    return sorted(rows, key=lambda r: (r.edited_at or EARLY, r.line_no), reverse=True)


@pytest.fixture(scope="module")
def odd_stories(spark, sf001):
    """Stories of the small tables, with made-up edits: ties, a return to earlier content, missing times and hours."""
    rows = stories.stories(spark, sf001)
    base = rows.where("Story_ID IS NOT NULL AND edited_at IS NOT NULL").first().asDict()
    day = lambda n: dt.datetime(2027, 1, 1) + dt.timedelta(days=n)
    edit = lambda n, line=0, **new: base | {"plan_id": 77, "Story_ID": "É1", "edited_at": n and day(n), "line_no": line} | new
    made = [
        edit(1, Est_Hours=2.0), edit(1, 5, Est_Hours=3.0), edit(1, 5, Est_Hours=None), edit(2, Est_Hours=3.0), edit(3, Est_Hours=float("nan")), edit(4, Est_Hours=None),
        edit(5, Est_Hours=3.0), edit(None, Phase="Foundation"), edit(None, 1, Phase=None), edit(3, Story_ID="é1"), edit(2, Story_ID=None), edit(6, plan_id=78), edit(6, plan_id=78),
    ]
    return rows.unionByName(spark.createDataFrame(made, rows.schema))


def written(spark, folder, source, **tables):
    """A folder with these tables and the others of ``source``."""
    os.makedirs(folder)
    for name in ("stories", "plans", "progress_notes", "spec_columns", "spec_rules"):
        path = os.path.join(folder, f"{name}.parquet")
        if name in tables:
            tables[name].coalesce(2).write.parquet(path)
        else:
            os.symlink(os.path.join(source, f"{name}.parquet"), path)
    return folder


@pytest.fixture(scope="module")
def folder(spark, sf001, odd_stories, tmp_path_factory):
    return written(spark, str(tmp_path_factory.mktemp("changes") / "in"), sf001, stories=odd_stories)


def test_story_history_matches_a_replay(spark, folder, odd_stories, tmp_path):
    edits = defaultdict(lambda: defaultdict(list))
    for r in odd_stories.collect():
        if r.Story_ID is not None:
            edits[r.plan_id, r.Story_ID][r.edited_at].append(r)
    want = []
    for key, times in edits.items():
        versions = []
        for t in sorted(times, key=lambda t: t or EARLY):
            row = {c: plain(newest_first(times[t])[0][c]) for c in COLUMNS}
            if not versions or versions[-1][1] != row:
                changed = [c for c in COLUMNS if row[c] != versions[-1][1][c]] if versions else []
                versions.append((t, row, changed))
        for n, (t, row, changed) in enumerate(versions):
            end = versions[n + 1][0] if n + 1 < len(versions) else None
            want.append((*key, n + 1, t, end, row["Phase"], row["Type"], row["Est_Hours"], changed))
    out = str(tmp_path / "history")
    got = history.story_history(spark, folder, out)
    assert bag(got.collect()) == bag(want)
    assert len([w for w in want if w[:2] == (77, "É1")]) == 4
    assert set(COLUMNS) < set(spark.read.parquet(out).columns)
    last = {(r.plan_id, r.Story_ID): (r.Phase, r.Type, plain(r.Est_Hours)) for r in stories.merge_story_edits(spark, folder).collect() if r.plan_id != 77}
    assert {(r.plan_id, r.Story_ID): (r.Phase, r.Type, r.Est_Hours) for r in got.where("valid_to IS NULL AND plan_id != 77").collect()} == last


def week(t):
    day = t.date() - dt.timedelta(days=t.weekday())
    return dt.datetime(day.year, day.month, day.day)


def test_burndown_matches_a_replay(spark, folder, odd_stories):
    keys = defaultdict(list)
    for r in odd_stories.collect():
        if r.Story_ID is not None:
            keys[r.plan_id, r.Story_ID].append(r)
    current = {k: plain(newest_first(rows)[0].Est_Hours) for k, rows in keys.items()}
    estimates = {k: Decimal(repr(h)) for k, h in current.items() if h is not None and 0.5 <= h <= 100}
    logged, weeks = defaultdict(Counter), defaultdict(set)
    notes = {r.note_id: r for r in spark.read.parquet(f"{folder}/progress_notes.parquet").collect()}
    for r in notes.values():
        text = (r.hours_text or "").strip(" \t\n\r\x0b\f")
        if (r.plan_id, r.Story_ID) in estimates and re.fullmatch(r"[+-]?[0-9]+(_[0-9]+)*", text) and abs(int(text)) < 2**63:
            logged[r.plan_id, r.Story_ID][week(r.noted_at)] += int(text)
            weeks[r.plan_id].add(week(r.noted_at))
    plans = defaultdict(list)
    for k in estimates:
        plans[k[0]].append(k)
    want = []
    for plan, when in weeks.items():
        for w in when:
            left = [max(Decimal(0), estimates[k] - sum(h for t, h in logged[k].items() if t <= w)) for k in plans[plan]]
            want.append((plan, w, float(sum(estimates[k] for k in plans[plan])), float(sum(left)), sum(x > 0 for x in left)))
    assert any(w[3] < w[2] for w in want)
    assert bag(history.plan_burndown(spark, folder).collect()) == bag(want)


def test_burndown_shuffles_estimates_without_the_texts_of_stories(spark, folder, odd_stories):
    out = history.plan_burndown(spark, folder)
    out.collect()
    assert 0 < shuffled_bytes(out) < 200 * odd_stories.count()


def test_quality_trend_matches_scoring_each_month(spark, folder, odd_stories, tmp_path):
    root = str(tmp_path / "audit")
    got = history.table_quality_trend(spark, folder, root)
    rows = got.collect()
    runs = sorted({r.run_id for r in rows})
    assert runs == sorted({r.edited_at.strftime("%Y-%m") for r in odd_stories.select("edited_at").collect() if r.edited_at})
    scores = {(r.run_id, r.plan_id): r.score for r in rows}
    for n, run in ((2, runs[2]), (len(runs) - 1, runs[-1])):
        year, month = map(int, run.split("-"))
        end = dt.datetime(year + month // 12, month % 12 + 1, 1)
        seen = odd_stories.where(odd_stories.edited_at.isNull() | (odd_stories.edited_at < end))
        want = stories.plan_scores(spark, written(spark, str(tmp_path / run), folder, stories=seen)).collect()
        own = [r for r in rows if r.run_id == run]
        assert bag((r.plan_id, r.n_rows, r.score, r.rating) for r in own) == bag((r.plan_id, r.n_rows, r.score, r.rating) for r in want)
        for r in own:
            before = scores.get((runs[n - 1], r.plan_id))
            assert r.prev_score == before
            assert r.trend == ("new" if before is None else "better" if r.score > before + 1e-9 else "worse" if r.score < before - 1e-9 else "same")
    assert bag(history.table_quality_trend(spark, folder, root).collect()) == bag(rows)
    empty = history.table_quality_trend(spark, written(spark, str(tmp_path / "empty"), folder, stories=odd_stories.limit(0)))
    assert empty.count() == 0


def parsed(text):
    """Header and padded records of CSV text, missing-value texts as None; None if a record is too long or there is none."""
    rows = [r for r in csv.reader(io.StringIO(text or "", newline="")) if r]
    if not rows or any(len(r) > len(rows[0]) for r in rows):
        return None
    return rows[0], [[None if v in MISSING_TOKENS else v for v in r] + [None] * (len(rows[0]) - len(r)) for r in rows[1:]]


def typed(kind, v):
    return None if v is None else float(v) if kind == "double" else int(v) if kind == "bigint" else v.lower() if kind == "boolean" else v


def test_file_report_matches_python(spark, sf001):
    spec = stories.plain_spec(spark, sf001)
    kinds = {(r.file_id, r.position): r.inferred_type for r in uploads.infer_file_types(spark, sf001).collect()}
    status = {r.file_id: r.status for r in uploads.classify_plan_files(spark, sf001).collect()}
    want = []
    for f in uploads.plan_files(spark, sf001).collect():
        add = lambda step, no=None, item=None, value=None, n=None, points=None, i=f.file_id: want.append((i, step, no, item, value, n, points))
        if status[f.file_id] != "ok":
            add(0, item=status[f.file_id])
            continue
        header, rows = parsed(f.content)
        kind = [kinds[f.file_id, i] for i in range(len(header))]
        for c in spec.columns:
            actual = kind[header.index(c.name)] if c.name in header else None
            if actual != c.expected_type:
                add(1, item=c.name, value=actual)
        gaps = [sum(r[i] is None for r in rows) for i in range(len(header))]
        for name, n in zip(header, gaps, strict=True):
            if n:
                add(2, item=name, n=n)
        values = [tuple(map(typed, kind, r)) for r in rows]
        same = Counter(values)
        field = lambda r, c, header=header: r[header.index(c)]
        keys = Counter(field(v, "Story_ID") for v in values) if "Story_ID" in header else {}
        broken = Counter()
        for no, (r, v) in enumerate(zip(rows, values, strict=True)):
            if same[v] > 1:
                add(3, no)
            if keys and keys[field(v, "Story_ID")] > 1:
                add(4, no, field(r, "Story_ID"), n=keys[field(v, "Story_ID")])
            for rule in spec.value_rules():
                if rule.column not in header:
                    continue
                x = field(r, rule.column)
                bad = x not in rule.allowed if rule.kind == "one_of" else x is not None and not (re.fullmatch(NUMBER, x) and rule.lo <= float(x) <= rule.hi)
                if bad:
                    add(5, no, rule.name, x)
                    broken[rule.name] += 1
        for rule in spec.ordered_rules:
            if rule.penalized and rows:
                pct = {"nulls": sum(gaps) / len(header), "duplicates": len(rows) - len(same)}.get(rule.kind, broken[rule.name]) / len(rows) * 100
                if pct:
                    add(6, item=rule.name, points=min(rule.cap, pct / rule.divisor))
    assert {w[1] for w in want} == set(range(7))
    assert bag(uploads.plan_file_report(spark, sf001).collect()) == bag(want)


def test_file_report_from_the_command_line(spark, sf001, tmp_path, capsys):
    from tablecheck.__main__ import report_files

    status = {r.status: r.file_id for r in uploads.classify_plan_files(spark, sf001).collect()}
    out = str(tmp_path / "report")
    assert report_files(spark, sf001, None, out) == 0
    assert len(capsys.readouterr().out.split("\n5")) >= spark.read.parquet(out).count() > 100
    assert report_files(spark, sf001, status["malformed"], None) == 1
    assert capsys.readouterr().out.split() == [str(status["malformed"]), "0", "malformed"]


def test_returned_files_match_python(spark, sf001):
    lines = defaultdict(list)
    for r in stories.stories(spark, sf001).collect():
        lines[r.plan_id, r.line_no].append(r)
    want = []
    for f in spark.read.parquet(f"{sf001}/returned_files.parquet").collect():
        header, rows = parsed(f.content) or ([], [])
        for no, r in enumerate(rows):
            loaded = lines.get((f.plan_id, no))
            if not loaded:
                want.append((f.file_id, f.plan_id, no, "new", []))
                continue
            current, changed = newest_first(loaded)[0], []
            for c in COLUMNS:
                if c in header:
                    ours, theirs = plain(current[c]), r[header.index(c)]
                    ours = None if ours in MISSING_TOKENS else ours
                    if c == "Est_Hours" and theirs is not None:
                        theirs = float(theirs) if re.fullmatch(NUMBER, theirs) else "no number"
                    if ours != theirs:
                        changed.append(c)
            if changed:
                want.append((f.file_id, f.plan_id, no, "changed", changed))
    assert {w[3] for w in want} == {"new", "changed"}
    assert bag(uploads.upload_vs_loaded_diff(spark, sf001).collect()) == bag(want)
