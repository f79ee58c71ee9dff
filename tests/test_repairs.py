"""Repaired stories against a plain replay, and the lines that break a pattern between columns."""

import os
import re
from collections import Counter, defaultdict
from itertools import permutations

from tablecheck.plans import dependencies, repairs, stories
from tests.helpers import bag, rows_read, shuffled_bytes, shuffled_joins


def loose(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub("[ \t\n\r ]+", " ", text)).strip(" ")


def test_repaired_stories(spark, sf001, scratch):
    for name in ("plans", "spec_columns", "spec_rules"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    got = {r.plan_id: r for r in repairs.repair_stories(spark, sf001, os.path.join(scratch, "stories.parquet")).collect()}

    spec = stories.plain_spec(spark, sf001)
    rows, mended, fixed = stories.stories(spark, sf001).collect(), {}, Counter()
    for r in rows:
        cells = {c: None if r[c] != r[c] else r[c] for c in stories.PLAN_COLUMNS}
        for c in ("Phase", "Type"):
            allowed = spec.rule("one_of", c).allowed
            match = [a for a in allowed if cells[c] is not None and loose(a) == loose(cells[c])]
            if match and cells[c] not in allowed:
                cells[c] = match[0]
                fixed[r.plan_id] += 1
        mended.setdefault((r.plan_id, *cells.values()), []).append(r.line_no)
    n_rows, n_left = Counter(r.plan_id for r in rows), Counter(k[0] for k in mended)
    assert sum(fixed.values()) > 0
    assert {p: (r.n_rows, r.n_fixed, r.n_dropped) for p, r in got.items()} == {p: (n, fixed[p], n - n_left[p]) for p, n in n_rows.items()}

    written = stories.stories(spark, scratch)
    assert written.columns == stories.stories(spark, sf001).columns
    assert Counter((r.plan_id, r.line_no) for r in written.collect()) == Counter((k[0], min(v)) for k, v in mended.items())
    for folder, name in ((sf001, "score_before"), (scratch, "score_after")):
        scores = {r.plan_id: r.score for r in stories.plan_scores(spark, folder).collect()}
        assert all(abs(r[name] - scores[p]) < 1e-9 for p, r in got.items())
    again = repairs.repair_stories(spark, scratch).collect()
    assert all(r.n_fixed == r.n_dropped == 0 and r.score_before == r.score_after for r in again)


def test_repaired_stories_are_scored_in_few_scans(spark, sf001):
    """Each table, before and after, is read for its counts, for its fingerprints and for rows with a copy."""
    out = repairs.repair_stories(spark, sf001)
    out.collect()
    assert 0 < rows_read(out) < 6.5 * stories.stories(spark, sf001).count()


def test_pattern_breaks(spark):
    rows = [(1, 0, "a", "x"), (1, 1, "a", "x"), (1, 2, "a", "y"), (2, 0, "a", "y"), (1, 3, None, "z"), (1, 4, "a", None), (1, 5, "b", "z")]
    lines = spark.createDataFrame(rows, "plan_id long, line_no long, Sprint string, Sprint_Name string")
    got = dependencies.pattern_breaks(lines, "Sprint", "Sprint_Name").select("plan_id", "line_no", "expected")
    assert bag(got.collect()) == bag([(1, 2, "x")])


def test_dependencies_of_plans_counted_together_or_across_tasks(spark, scratch, monkeypatch):
    """Few bytes are shuffled for each line, and a plan too large for one task gives the same counts."""
    spark.range(6000).selectExpr(
        "IF(id < 3000, 0, id % 60) AS plan_id", "id AS line_no", "timestamp'2025-09-01' AS edited_at",
        *(f"CAST({'id % 7' if c == 'Sprint' else 'id % 14' if c == 'Phase' else 'hash(id, ' + str(i) + ')'} AS {'double' if c == 'Est_Hours' else 'string'}) AS {c}" for i, c in enumerate(stories.PLAN_COLUMNS)),
    ).write.parquet(scratch + "/stories.parquet")
    together = dependencies.column_dependencies(spark, scratch)
    got = {(r.determinant, r.dependent): (r.n_rows, r.n_broken) for r in together.collect()}
    assert got["Phase", "Sprint"][1] == 0 < got["Sprint", "Phase"][1]
    assert shuffled_bytes(together) < 1000 * 6000
    monkeypatch.setattr(dependencies, "TOGETHER", 1000)
    assert {(r.determinant, r.dependent): (r.n_rows, r.n_broken) for r in dependencies.column_dependencies(spark, scratch).collect()} == got


def test_values_of_a_large_plan_are_shuffled_only_where_lines_share_them(spark, scratch, monkeypatch):
    """A plan counted across tasks: rows move once, and missing values, repeated rows and rows without a plan count as elsewhere."""
    value = lambda i, c: f"CAST(IF(id % {i + 5} = 0, NULL, {'id % 9' if i < 3 else f'id DIV {i - 2}' if i < 6 else f'id * {i}'}) AS {'double' if c == 'Est_Hours' else 'string'}) AS {c}"
    rows = spark.range(4000).selectExpr(
        "IF(id < 3000, 0, IF(id < 3100, NULL, id % 20)) AS plan_id", "id AS line_no", "IF(id % 3 = 0, NULL, timestamp'2025-09-01') AS edited_at", *(value(i, c) for i, c in enumerate(stories.PLAN_COLUMNS))
    )
    rows.unionByName(rows.where("line_no % 4 = 0")).write.parquet(scratch + "/stories.parquet")
    want, lines = {}, rows.collect()
    for a, b in permutations(stories.PLAN_COLUMNS, 2):
        groups = defaultdict(Counter)
        for r in lines:
            if r[a] is not None and r[b] is not None:
                groups[r.plan_id, r[a]][r[b]] += 1
        counts = [(sum(g.values()), max(g.values())) for g in groups.values() if sum(g.values()) > 1]
        want[a, b] = sum(n for n, _ in counts), sum(n - most for n, most in counts)
    monkeypatch.setattr(dependencies, "TOGETHER", 1000)
    with shuffled_joins(spark):
        for listed in (0, dependencies.LISTED):
            monkeypatch.setattr(dependencies, "LISTED", listed)
            out = dependencies.column_dependencies(spark, scratch)
            assert {(r.determinant, r.dependent): (r.n_rows, r.n_broken) for r in out.collect()} == want
        assert shuffled_bytes(out) < 1000 * 4000
