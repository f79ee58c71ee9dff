"""Physical plan properties that keep the jobs scalable."""

import re

import pytest

from tablecheck.plans import stories, uploads

PYTHON_NODES = r"BatchEvalPython|ArrowEvalPython|MapInPandas|MapInArrow|FlatMapGroupsInPandas|PythonUDF"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        stories.validate_story_table,
        stories.validate_plans,
        stories.duplicate_rows,
        stories.duplicate_key_rows,
        stories.rule_findings_by_plan_spec,
        stories.column_profile,
        stories.finding_messages,
        stories.squared_hours,
        uploads.read_plan_files,
    ],
)
def test_no_python_in_tasks(spark, sf0001, job):
    assert not re.search(PYTHON_NODES, _plan(job(spark, sf0001)))


@pytest.mark.parametrize("job", [stories.validate_story_table, stories.validate_plans, stories.duplicate_rows, stories.duplicate_key_rows])
def test_no_window_over_rows(spark, sf0001, job):
    assert "Window" not in _plan(job(spark, sf0001))


def test_full_rows_shuffle_only_after_fingerprint_filter(spark, sf0001):
    plan = _plan(stories.validate_story_table(spark, sf0001))
    wide = [i for i, line in enumerate(plan.splitlines()) if "Exchange hashpartitioning" in line and "Description" in line]
    assert wide, "the exact grouping of candidate rows is expected"
    lines = plan.splitlines()
    for i in wide:
        below = "\n".join(lines[i:i + 12])
        assert "BroadcastHashJoin" in below and "LeftSemi" in below


def test_pushdown_and_pruning(spark, sf0001):
    plan = _plan(stories.hours_out_of_range(spark, sf0001))
    assert "PushedFilters: [IsNotNull(Est_Hours), Or(LessThan(Est_Hours,0.5),GreaterThan(Est_Hours,100.0))]" in plan
    assert "ReadSchema: struct<plan_id:bigint,line_no:bigint,Story_ID:string,Est_Hours:double>" in plan
