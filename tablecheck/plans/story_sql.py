"""DuckDB SQL stating what several jobs return, used to test the Spark jobs.

Each constant computes the same result as the job of the same name, over the
tables registered as views under their names.
"""

_MISSING_HOURS = "(Est_Hours IS NULL OR isnan(Est_Hours))"
_SPEC1 = "(SELECT * FROM spec_rules WHERE spec_id = 1)"
_PHASES = f"(SELECT allowed FROM {_SPEC1} WHERE kind = 'one_of' AND column_name = 'Phase')"
_TYPES = f"(SELECT allowed FROM {_SPEC1} WHERE kind = 'one_of' AND column_name = 'Type')"
_LO = f"(SELECT lo FROM {_SPEC1} WHERE kind = 'range' AND column_name = 'Est_Hours')"
_HI = f"(SELECT hi FROM {_SPEC1} WHERE kind = 'range' AND column_name = 'Est_Hours')"
_BAD_HOURS = f"(NOT {_MISSING_HOURS} AND (Est_Hours < {_LO} OR Est_Hours > {_HI}))"
_BAD_PHASE = f"(Phase IS NULL OR NOT list_contains({_PHASES}, Phase))"
_BAD_TYPE = f"(Type IS NULL OR NOT list_contains({_TYPES}, Type))"
_TEXT_COLS = ["Sprint", "Sprint_Name", "Phase", "Story_ID", "Story_Name", "Type", "Description", "Tasks", "Resources", "Acceptance_Criteria"]
_PLAN_COLS = ["Sprint", "Sprint_Name", "Phase", "Story_ID", "Story_Name", "Type", "Description", "Tasks", "Est_Hours", "Resources", "Acceptance_Criteria"]
_MISSING_CELLS = " + ".join(
    f"({_MISSING_HOURS})::INT" if c == "Est_Hours" else f"({c} IS NULL)::INT" for c in _PLAN_COLS
)
_FOLDED = ", ".join(
    "CASE WHEN isnan(Est_Hours) THEN NULL ELSE Est_Hours END AS Est_Hours" if c == "Est_Hours" else c for c in _PLAN_COLS
)

TABLE_SHAPE = "SELECT CAST(count(*) AS BIGINT) n_rows, 11 n_cols, CAST(count(*) * 11 AS BIGINT) n_cells FROM stories"

NULL_PROFILE = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' column_name, CAST(count(*) FILTER (WHERE {(_MISSING_HOURS if c == 'Est_Hours' else c + ' IS NULL')}) AS BIGINT) null_count, "
    f"count(*) FILTER (WHERE {(_MISSING_HOURS if c == 'Est_Hours' else c + ' IS NULL')}) / count(*) * 100.0 null_pct FROM stories"
    for c in _PLAN_COLS
) + ") WHERE null_count > 0"

NULL_CELLS = " UNION ALL ".join(
    f"SELECT plan_id, line_no, '{c}' column_name FROM stories WHERE {(_MISSING_HOURS if c == 'Est_Hours' else c + ' IS NULL')}"
    for c in _PLAN_COLS
)

DUPLICATE_STATS = f"""
WITH g AS (SELECT plan_id, {_FOLDED.replace(' AS Est_Hours', ' AS eh')}, count(*) n FROM stories GROUP BY ALL)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) n_rows,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) n_involved,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) n_surplus,
       CASE WHEN coalesce(sum(n), 0) = 0 THEN 0.0 ELSE sum(n - 1) / sum(n) * 100.0 END surplus_pct
FROM g
"""

DUPLICATE_KEY_COUNTS = """
SELECT plan_id, Story_ID, CAST(count(*) AS BIGINT) n FROM stories WHERE Story_ID IS NOT NULL
GROUP BY plan_id, Story_ID HAVING count(*) > 1
"""

DUPLICATE_ROWS = f"""
WITH s AS (SELECT *, CASE WHEN isnan(Est_Hours) THEN NULL ELSE Est_Hours END AS eh FROM stories),
g AS (SELECT plan_id, {", ".join(c if c != "Est_Hours" else "eh" for c in _PLAN_COLS)}, count(*) n FROM s GROUP BY ALL HAVING count(*) > 1)
SELECT s.plan_id, s.line_no, {", ".join("s." + c for c in _PLAN_COLS)}, s.edited_at FROM s JOIN g
ON s.plan_id = g.plan_id AND {" AND ".join(f"s.{c} IS NOT DISTINCT FROM g.{c}" for c in [c if c != "Est_Hours" else "eh" for c in _PLAN_COLS])}
"""

DUPLICATE_KEY_ROWS = """
SELECT s.plan_id, s.line_no, s.Story_ID, s.edited_at, CAST(k.n AS BIGINT) n_key FROM stories s
JOIN (SELECT plan_id, Story_ID, count(*) n FROM stories GROUP BY ALL HAVING count(*) > 1) k
ON s.plan_id = k.plan_id AND s.Story_ID IS NOT DISTINCT FROM k.Story_ID
"""

HOURS_OUT_OF_RANGE = f"SELECT plan_id, line_no, Story_ID, Est_Hours FROM stories WHERE {_BAD_HOURS}"
INVALID_PHASE = f"SELECT plan_id, line_no, Story_ID, Phase FROM stories WHERE {_BAD_PHASE}"
INVALID_TYPE = f"SELECT plan_id, line_no, Story_ID, Type FROM stories WHERE {_BAD_TYPE}"

RULE_FINDINGS = f"""
SELECT plan_id, line_no, 104::BIGINT rule_id, 'Invalid Hours' rule_name, 'Est_Hours' column_name, NULL::VARCHAR value, Est_Hours num_value
FROM stories WHERE {_BAD_HOURS}
UNION ALL SELECT plan_id, line_no, 103, 'Invalid Phase', 'Phase', Phase, NULL FROM stories WHERE {_BAD_PHASE}
UNION ALL SELECT plan_id, line_no, 105, 'Invalid Type', 'Type', Type, NULL FROM stories WHERE {_BAD_TYPE}
"""

_COUNTS = f"""
counts AS (
  SELECT count(*) n,
         sum({_MISSING_CELLS}) nulls,
         count(*) FILTER (WHERE {_BAD_PHASE}) bad_phase,
         count(*) FILTER (WHERE {_BAD_HOURS}) bad_hours,
         count(*) FILTER (WHERE {_BAD_TYPE}) bad_type,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT plan_id, {_FOLDED} FROM stories)) surplus
  FROM stories),
rates AS (
  SELECT 0 position, 'NULLs' category, nulls n_bad, n * 11 n_total, 5.0 divisor, 20.0 cap FROM counts
  UNION ALL SELECT 1, 'Duplicates', surplus, n, 6.67, 15.0 FROM counts
  UNION ALL SELECT 2, 'Invalid Phase', bad_phase, n, 6.67, 15.0 FROM counts
  UNION ALL SELECT 3, 'Invalid Hours', bad_hours, n, 10.0, 10.0 FROM counts
  UNION ALL SELECT 4, 'Invalid Type', bad_type, n, NULL, NULL FROM counts),
pts AS (
  SELECT *, CASE WHEN n_total = 0 THEN 0.0 ELSE CAST(n_bad AS DOUBLE) / n_total * 100.0 END pct FROM rates)
"""

DEFECT_RATES = f"WITH {_COUNTS} SELECT position::INT position, category, CAST(n_bad AS BIGINT) n_bad, CAST(n_total AS BIGINT) n_total, pct FROM pts"

SCORE_DEDUCTIONS = f"""WITH {_COUNTS}
SELECT position::INT position, category, pct, least(cap, pct / divisor) points FROM pts
WHERE divisor IS NOT NULL AND least(cap, pct / divisor) > 0"""

QUALITY_SCORE = f"""WITH {_COUNTS},
s AS (SELECT greatest(0.0, 100.0 - sum(least(cap, pct / divisor))) score FROM pts WHERE divisor IS NOT NULL)
SELECT score, CASE WHEN score >= 90 THEN 'EXCELLENT' WHEN score >= 70 THEN 'GOOD'
                   WHEN score >= 50 THEN 'FAIR (needs work)' ELSE 'POOR (critical issues)' END rating FROM s"""

VALUE_FREQUENCIES = f"""
SELECT 'Phase' column_name, Phase value, CAST(count(*) AS BIGINT) n, coalesce(list_contains({_PHASES}, Phase), false) allowed FROM stories GROUP BY Phase
UNION ALL
SELECT 'Type', Type, CAST(count(*) AS BIGINT), coalesce(list_contains({_TYPES}, Type), false) FROM stories GROUP BY Type
"""

SPRINT_QUALITY = f"""
SELECT plan_id, Sprint, CAST(count(*) AS BIGINT) n_rows, CAST(sum({_MISSING_CELLS}) AS BIGINT) n_missing_cells,
       CAST(count(*) FILTER (WHERE {_BAD_HOURS}) AS BIGINT) n_bad_hours,
       CAST(count(*) FILTER (WHERE {_BAD_PHASE}) AS BIGINT) n_bad_phase,
       CAST(count(*) FILTER (WHERE {_BAD_TYPE}) AS BIGINT) n_bad_type
FROM stories GROUP BY plan_id, Sprint
"""

_VALID_HOURS = f"(NOT {_MISSING_HOURS} AND Est_Hours BETWEEN {_LO} AND {_HI})"

SPRINT_HOURS_SUMMARY = f"""
SELECT plan_id, Sprint, CAST(count(*) AS BIGINT) n_rows, CAST(count(*) FILTER (WHERE {_VALID_HOURS}) AS BIGINT) n_valid,
       coalesce(sum(Est_Hours) FILTER (WHERE {_VALID_HOURS}), 0.0) total_hours,
       max(Est_Hours) FILTER (WHERE {_VALID_HOURS}) max_hours
FROM stories GROUP BY plan_id, Sprint
"""

HOURS_ABOVE_THRESHOLD = "SELECT plan_id, line_no, Est_Hours FROM stories WHERE NOT isnan(Est_Hours) AND Est_Hours > 75"
SHORT_STORY_IDS = "SELECT plan_id, line_no, Story_ID FROM stories WHERE Story_ID IS NOT NULL AND length(Story_ID) <= 7"

MERGE_STORY_EDITS = """
SELECT plan_id, Story_ID, line_no, edited_at, Phase, Type, Est_Hours, n_versions FROM (
  SELECT *, count(*) OVER (PARTITION BY plan_id, Story_ID) n_versions,
         row_number() OVER (PARTITION BY plan_id, Story_ID ORDER BY edited_at DESC NULLS LAST, line_no DESC) rn
  FROM stories WHERE Story_ID IS NOT NULL) WHERE rn = 1
"""

COPIED_STORIES_ACROSS_PLANS = """
SELECT Story_Name, Description, CAST(count(DISTINCT plan_id) AS BIGINT) n_plans, CAST(count(*) AS BIGINT) n_rows
FROM stories WHERE Story_Name IS NOT NULL AND Description IS NOT NULL
GROUP BY Story_Name, Description HAVING count(DISTINCT plan_id) >= 2
"""

LINEITEM_DUPLICATE_KEYS = """
SELECT l_orderkey, l_linenumber, CAST(count(*) AS BIGINT) n FROM lineitem
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

EVENTS_VALUE_CHECKS = """
SELECT event_id, value, value > 100 above FROM events
WHERE value IS NOT NULL AND NOT isnan(value) AND (value < 0.5 OR value > 100)
"""

PARSE_LOGGED_HOURS = r"""
WITH t AS (SELECT note_id, hours_text, regexp_replace(hours_text, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') s FROM progress_notes),
p AS (SELECT *, regexp_full_match(s, '[+-]?[0-9]+(_[0-9]+)*') wf, TRY_CAST(replace(s, '_', '') AS BIGINT) v FROM t)
SELECT note_id, hours_text,
       CASE WHEN hours_text IS NOT NULL AND wf AND v IS NOT NULL THEN v END parsed,
       CASE WHEN hours_text IS NULL THEN 'missing' WHEN NOT wf THEN 'invalid' WHEN v IS NULL THEN 'overflow' ELSE 'ok' END status
FROM p
"""


ORACLE = {
    "table_shape": TABLE_SHAPE,
    "null_profile": NULL_PROFILE,
    "null_cells": NULL_CELLS,
    "duplicate_stats": DUPLICATE_STATS,
    "duplicate_key_counts": DUPLICATE_KEY_COUNTS,
    "duplicate_rows": DUPLICATE_ROWS,
    "duplicate_key_rows": DUPLICATE_KEY_ROWS,
    "hours_out_of_range": HOURS_OUT_OF_RANGE,
    "invalid_phase": INVALID_PHASE,
    "invalid_type": INVALID_TYPE,
    "rule_findings": RULE_FINDINGS,
    "defect_rates": DEFECT_RATES,
    "score_deductions": SCORE_DEDUCTIONS,
    "quality_score": QUALITY_SCORE,
    "value_frequencies": VALUE_FREQUENCIES,
    "sprint_quality": SPRINT_QUALITY,
    "sprint_hours_summary": SPRINT_HOURS_SUMMARY,
    "hours_above_threshold": HOURS_ABOVE_THRESHOLD,
    "short_story_ids": SHORT_STORY_IDS,
    "merge_story_edits": MERGE_STORY_EDITS,
    "copied_stories_across_plans": COPIED_STORIES_ACROSS_PLANS,
    "lineitem_duplicate_keys": LINEITEM_DUPLICATE_KEYS,
    "events_value_checks": EVENTS_VALUE_CHECKS,
}

NULL_PROFILE_BY_PLAN = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT plan_id, '{c}' column_name, CAST(count(*) FILTER (WHERE {(_MISSING_HOURS if c == 'Est_Hours' else c + ' IS NULL')}) AS BIGINT) null_count, "
    f"count(*) FILTER (WHERE {(_MISSING_HOURS if c == 'Est_Hours' else c + ' IS NULL')}) / count(*) * 100.0 null_pct FROM stories GROUP BY plan_id"
    for c in _PLAN_COLS
) + ") WHERE null_count > 0"

_ALL_COLS = ["plan_id", "line_no"] + _PLAN_COLS + ["edited_at"]
_TEXT = set(_TEXT_COLS)

COLUMN_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' column_name, "
    f"CAST(count(*) FILTER (WHERE {(_MISSING_HOURS if c == 'Est_Hours' else c + ' IS NULL')}) AS BIGINT) n_missing, "
    f"CAST(count(DISTINCT {c}) FILTER (WHERE {('NOT ' + _MISSING_HOURS) if c == 'Est_Hours' else c + ' IS NOT NULL'}) AS BIGINT) n_distinct, "
    + (f"min(length({c}))::INT min_len, max(length({c}))::INT max_len" if c in _TEXT else "NULL::INT min_len, NULL::INT max_len")
    + " FROM stories"
    for c in _ALL_COLS
)

_WITH_SPEC = "WITH s AS (SELECT st.*, coalesce(p.spec_id, 1) AS spec_id FROM stories st LEFT JOIN plans p USING (plan_id))"

RULE_FINDINGS_BY_PLAN_SPEC = _WITH_SPEC + """
SELECT s.plan_id, s.line_no, s.spec_id, r.rule_id,
       CASE WHEN r.kind = 'one_of' THEN CASE r.column_name WHEN 'Phase' THEN s.Phase WHEN 'Type' THEN s.Type END END AS value,
       CASE WHEN r.kind = 'range' THEN s.Est_Hours END AS num_value
FROM s JOIN spec_rules r ON r.spec_id = s.spec_id
WHERE r.column_name IN ('Phase', 'Type', 'Est_Hours') AND (
  (r.kind = 'range' AND NOT (s.Est_Hours IS NULL OR isnan(s.Est_Hours)) AND (s.Est_Hours < r.lo OR s.Est_Hours > r.hi))
  OR (r.kind = 'one_of' AND r.column_name = 'Phase' AND (s.Phase IS NULL OR NOT list_contains(r.allowed, s.Phase)))
  OR (r.kind = 'one_of' AND r.column_name = 'Type' AND (s.Type IS NULL OR NOT list_contains(r.allowed, s.Type))))
"""

_PLAN_RATES = _WITH_SPEC + f""",
per_plan AS (
  SELECT plan_id, any_value(spec_id) spec_id, count(*) n, sum({_MISSING_CELLS}) nulls FROM s GROUP BY plan_id),
distinct_rows AS (
  SELECT plan_id, count(*) d FROM (SELECT DISTINCT plan_id, {_FOLDED} FROM stories) GROUP BY plan_id),
rule_bad AS (
  SELECT s.plan_id, r.rule_id, count(*) FILTER (WHERE
      (r.kind = 'range' AND NOT (s.Est_Hours IS NULL OR isnan(s.Est_Hours)) AND (s.Est_Hours < r.lo OR s.Est_Hours > r.hi))
      OR (r.kind = 'one_of' AND r.column_name = 'Phase' AND (s.Phase IS NULL OR NOT list_contains(r.allowed, s.Phase)))
      OR (r.kind = 'one_of' AND r.column_name = 'Type' AND (s.Type IS NULL OR NOT list_contains(r.allowed, s.Type)))) bad
  FROM s JOIN spec_rules r ON r.spec_id = s.spec_id
  WHERE r.kind IN ('range', 'one_of') AND r.column_name IN ('Phase', 'Type', 'Est_Hours')
  GROUP BY s.plan_id, r.rule_id),
rates AS (
  SELECT p.plan_id, r.position, r.rule_name category, r.divisor, r.cap,
         CASE r.kind WHEN 'nulls' THEN p.nulls WHEN 'duplicates' THEN p.n - d.d ELSE b.bad END n_bad,
         CASE r.kind WHEN 'nulls' THEN p.n * 11 ELSE p.n END n_total
  FROM per_plan p JOIN distinct_rows d USING (plan_id) JOIN spec_rules r ON r.spec_id = p.spec_id
  LEFT JOIN rule_bad b ON b.plan_id = p.plan_id AND b.rule_id = r.rule_id
  WHERE r.kind IN ('nulls', 'duplicates') OR r.column_name IN ('Phase', 'Type', 'Est_Hours')),
pts AS (SELECT *, CASE WHEN n_total = 0 THEN 0.0 ELSE CAST(n_bad AS DOUBLE) / n_total * 100.0 END pct FROM rates)
"""

DEFECT_RATES_BY_PLAN = _PLAN_RATES + """
SELECT plan_id, position::INT position, category, CAST(n_bad AS BIGINT) n_bad, CAST(n_total AS BIGINT) n_total, pct FROM pts"""

SCORE_DEDUCTIONS_BY_PLAN = _PLAN_RATES + """
SELECT plan_id, position::INT position, category, pct, least(cap, pct / divisor) points FROM pts
WHERE divisor IS NOT NULL AND least(cap, pct / divisor) > 0"""

PLAN_SCORES = _PLAN_RATES + """,
d AS (SELECT plan_id, coalesce(sum(least(cap, pct / divisor)) FILTER (WHERE divisor IS NOT NULL), 0.0) deductions FROM pts GROUP BY plan_id)
SELECT p.plan_id, p.spec_id, CAST(p.n AS BIGINT) n_rows, d.deductions, greatest(0.0, 100.0 - d.deductions) score,
       CASE WHEN 100.0 - d.deductions >= 90 THEN 'EXCELLENT' WHEN 100.0 - d.deductions >= 70 THEN 'GOOD'
            WHEN 100.0 - d.deductions >= 50 THEN 'FAIR (needs work)' ELSE 'POOR (critical issues)' END rating
FROM per_plan p JOIN d USING (plan_id)"""

SKIPPED_RULES = """
SELECT spec_id, rule_id, rule_name, column_name FROM spec_rules
WHERE kind IN ('range', 'one_of') AND column_name NOT IN (SELECT column_name FROM (DESCRIBE stories))
"""

_NOTES = "(SELECT note_id, any_value(plan_id) plan_id, any_value(Story_ID) Story_ID, any_value(noted_at) noted_at, any_value(hours_text) hours_text, count(*) n_deliveries FROM progress_notes GROUP BY note_id)"
_PARSE = r"""
SELECT *, CASE WHEN hours_text IS NOT NULL AND wf AND v IS NOT NULL THEN v END parsed,
       CASE WHEN hours_text IS NULL THEN 'missing' WHEN NOT wf THEN 'invalid' WHEN v IS NULL THEN 'overflow' ELSE 'ok' END status
FROM (SELECT *, regexp_full_match(s, '[+-]?[0-9]+(_[0-9]+)*') wf, TRY_CAST(replace(s, '_', '') AS BIGINT) v
      FROM (SELECT *, regexp_replace(hours_text, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') s FROM {src}))
"""

DEDUPE_PROGRESS_NOTES = f"SELECT note_id, plan_id, Story_ID, noted_at, hours_text, CAST(n_deliveries AS BIGINT) FROM {_NOTES}"

NOTE_PARSE_STATUS_COUNTS = "SELECT plan_id, status, CAST(count(*) AS BIGINT) n_notes FROM (" + _PARSE.format(src=_NOTES) + ") GROUP BY ALL"

ODD_LOGGED_HOURS = "SELECT note_id, parsed, parsed % 2 <> 0 is_odd FROM (" + _PARSE.format(src="progress_notes") + ") WHERE status = 'ok'"

HOURS_LOGGED_PER_STORY = f"""
WITH n AS ({_PARSE.format(src=_NOTES + " WHERE Story_ID IS NOT NULL")}),
l AS (SELECT plan_id, Story_ID, CAST(count(*) AS BIGINT) n_notes, CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) n_ok,
             CAST(coalesce(sum(parsed), 0) AS BIGINT) logged_hours FROM n GROUP BY ALL),
cur AS ({MERGE_STORY_EDITS})
SELECT l.*, CASE WHEN NOT (c.Est_Hours IS NULL OR isnan(c.Est_Hours)) THEN c.Est_Hours END est_hours,
       CASE WHEN NOT (c.Est_Hours IS NULL OR isnan(c.Est_Hours)) THEN c.Est_Hours END - l.logged_hours remaining
FROM l LEFT JOIN cur c USING (plan_id, Story_ID)
"""

OVERRUN_STORIES = f"""
SELECT plan_id, Story_ID, logged_hours, est_hours, logged_hours - est_hours overrun FROM ({HOURS_LOGGED_PER_STORY})
WHERE est_hours IS NOT NULL AND logged_hours > est_hours
"""

WEEKLY_LOGGED_HOURS = f"""
SELECT p.owner, date_trunc('week', n.noted_at AT TIME ZONE 'UTC') week_start, CAST(count(*) AS BIGINT) n_notes, CAST(sum(parsed) AS BIGINT) AS "hours"
FROM ({_PARSE.format(src=_NOTES)}) n LEFT JOIN plans p USING (plan_id)
WHERE n.status = 'ok' GROUP BY ALL
"""

LATEST_UPLOAD_PER_PATH = """
SELECT path, arg_max(file_id, (uploaded_at, file_id)) file_id, max(uploaded_at) uploaded_at, CAST(count(*) AS BIGINT) n_uploads,
       list_sort(list_filter(list(file_id), lambda x: x <> arg_max(file_id, (uploaded_at, file_id)))) superseded_ids
FROM plan_files GROUP BY path
"""

PHASE_HOURS_TOTALS = f"""
SELECT Phase, CAST(count(*) AS BIGINT) n_stories, CAST(count(*) FILTER (WHERE {_VALID_HOURS}) AS BIGINT) n_valid,
       coalesce(sum(Est_Hours) FILTER (WHERE {_VALID_HOURS}), 0.0) total_hours,
       sum(Est_Hours) FILTER (WHERE {_VALID_HOURS}) / nullif(count(*) FILTER (WHERE {_VALID_HOURS}), 0) avg_hours
FROM ({MERGE_STORY_EDITS}) WHERE list_contains({_PHASES}, Phase) GROUP BY Phase
"""

ORACLE.update(
    {
        "null_profile_by_plan": NULL_PROFILE_BY_PLAN,
        "column_profile": COLUMN_PROFILE,
        "rule_findings_by_plan_spec": RULE_FINDINGS_BY_PLAN_SPEC,
        "defect_rates_by_plan": DEFECT_RATES_BY_PLAN,
        "score_deductions_by_plan": SCORE_DEDUCTIONS_BY_PLAN,
        "plan_scores": PLAN_SCORES,
        "skipped_rules": SKIPPED_RULES,
        "latest_upload_per_path": LATEST_UPLOAD_PER_PATH,
        "phase_hours_totals": PHASE_HOURS_TOTALS,
    }
)

_ROW_KEY = "plan_id, " + ", ".join(_PLAN_COLS)

VALIDATE_STORY_TABLE = f"""WITH {_COUNTS},
score AS (SELECT greatest(0.0, 100.0 - sum(least(cap, pct / divisor))) s FROM pts WHERE divisor IS NOT NULL),
null_cols AS (SELECT {" + ".join(f"(count(*) FILTER (WHERE {(_MISSING_HOURS if c == 'Est_Hours' else c + ' IS NULL')}) > 0)::INT" for c in _PLAN_COLS)} k FROM stories),
dup AS (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) k FROM (SELECT count(*) n FROM (SELECT plan_id, {_FOLDED} FROM stories) GROUP BY {_ROW_KEY})),
keys AS (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) k FROM (SELECT count(*) n FROM stories GROUP BY plan_id, Story_ID)),
steps AS (
  SELECT 1 step, 'schema' check_name, 0 issues FROM counts
  UNION ALL SELECT 2, 'nulls', k FROM null_cols
  UNION ALL SELECT 3, 'duplicate_rows', k FROM dup
  UNION ALL SELECT 4, 'duplicate_keys', k FROM keys
  UNION ALL SELECT 5, 'business_rules', bad_phase + bad_hours + bad_type FROM counts)
SELECT step::INT, check_name, CASE WHEN issues = 0 THEN 'PASSED' ELSE 'FAILED' END status,
       CASE WHEN issues = 0 THEN 'INFO' WHEN step = 4 THEN 'ERROR' ELSE 'WARNING' END severity,
       CAST(issues AS BIGINT) issue_count, NULL::DOUBLE score, NULL::VARCHAR rating FROM steps
UNION ALL
SELECT 6, 'quality_score', 'CALCULATED', 'INFO', NULL, s,
       CASE WHEN s >= 90 THEN 'EXCELLENT' WHEN s >= 70 THEN 'GOOD' WHEN s >= 50 THEN 'FAIR (needs work)' ELSE 'POOR (critical issues)' END
FROM score
"""

ORACLE["validate_story_table"] = VALIDATE_STORY_TABLE

WORST_PLANS = f"""
WITH sc AS ({PLAN_SCORES})
SELECT CAST(row_number() OVER (ORDER BY score, plan_id) AS INT) rank, sc.plan_id, p.owner, score, rating
FROM sc LEFT JOIN plans p USING (plan_id) ORDER BY score, plan_id LIMIT 100
"""

OWNER_QUALITY_SUMMARY = f"""
WITH sc AS ({PLAN_SCORES})
SELECT p.owner, CAST(count(*) AS BIGINT) n_plans, avg(score) avg_score, min(score) min_score,
       CAST(count(*) FILTER (WHERE rating = 'EXCELLENT') AS BIGINT) n_excellent,
       CAST(count(*) FILTER (WHERE rating = 'GOOD') AS BIGINT) n_good,
       CAST(count(*) FILTER (WHERE rating = 'FAIR (needs work)') AS BIGINT) n_fair,
       CAST(count(*) FILTER (WHERE rating = 'POOR (critical issues)') AS BIGINT) n_poor
FROM sc LEFT JOIN plans p USING (plan_id) GROUP BY p.owner
"""

RATING_DISTRIBUTION = f"""
WITH sc AS ({PLAN_SCORES})
SELECT rating, CAST(count(*) AS BIGINT) n_plans, count(*) * 100.0 / (SELECT count(*) FROM sc) pct_plans, CAST(sum(n_rows) AS BIGINT) n_rows
FROM sc GROUP BY rating
"""

ORACLE.update(
    {
        "worst_plans": WORST_PLANS,
        "owner_quality_summary": OWNER_QUALITY_SUMMARY,
        "rating_distribution": RATING_DISTRIBUTION,
    }
)

BROKEN_REFERENCES = " UNION ALL ".join(
    f"SELECT '{t}' source, 'plans' target, plan_id, NULL Story_ID, count(*) n_rows FROM {t} WHERE plan_id NOT IN (SELECT plan_id FROM plans) GROUP BY plan_id"
    for t in ("stories", "plan_files", "returned_files", "progress_notes")
) + """
UNION ALL SELECT 'progress_notes', 'stories', plan_id, Story_ID, count(*) FROM progress_notes n
WHERE Story_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stories s WHERE s.plan_id = n.plan_id AND s.Story_ID = n.Story_ID) GROUP BY plan_id, Story_ID
"""
ORACLE["broken_references"] = BROKEN_REFERENCES

ESTIMATES_VS_TASK_HOURS = r"""
WITH t AS (SELECT plan_id, line_no, Story_ID, Est_Hours, string_split(Tasks, ' | ') tasks FROM stories WHERE Tasks <> '' AND Est_Hours IS NOT NULL AND NOT isnan(Est_Hours)),
h AS (SELECT *, list_transform(tasks, lambda x: regexp_extract(x, '\(([0-9]{1,4}) hrs?\)$', 1)) AS hours FROM t),
s AS (SELECT *, CAST(list_sum(list_transform(hours, lambda x: TRY_CAST(x AS BIGINT))) AS BIGINT) task_hours FROM h WHERE NOT list_contains(hours, ''))
SELECT plan_id, line_no, Story_ID, CAST(len(tasks) AS INT) n_tasks, task_hours, Est_Hours FROM s WHERE Est_Hours <> task_hours
"""

_COLUMNS = ("Sprint", "Sprint_Name", "Phase", "Story_ID", "Story_Name", "Type", "Description", "Tasks", "Est_Hours", "Resources", "Acceptance_Criteria")
COLUMN_DEPENDENCIES = f"""
WITH lines AS (SELECT * FROM stories QUALIFY row_number() OVER (PARTITION BY plan_id, line_no ORDER BY edited_at DESC NULLS LAST, {", ".join(f"{c} NULLS LAST" for c in _COLUMNS)}) = 1),
cells AS ({" UNION ALL ".join(f"SELECT plan_id, line_no, '{c}' c, CAST({c} AS VARCHAR) v FROM lines" for c in _COLUMNS)}),
full_cells AS (SELECT * FROM cells WHERE v IS NOT NULL AND NOT (c = 'Est_Hours' AND v = 'nan')),
seen AS (SELECT plan_id, a.c determinant, b.c dependent, a.v, b.v w, count(*) n FROM full_cells a JOIN full_cells b USING (plan_id, line_no) WHERE a.c <> b.c GROUP BY ALL),
groups AS (SELECT plan_id, determinant, dependent, v, sum(n) n, max(n) most FROM seen GROUP BY ALL HAVING sum(n) > 1),
counts AS (SELECT determinant, dependent, sum(n) n, sum(n - most) broken FROM groups GROUP BY ALL),
names AS (SELECT DISTINCT c FROM cells)
SELECT a.c determinant, b.c dependent, CAST(coalesce(n, 0) AS BIGINT) n_rows, CAST(coalesce(broken, 0) AS BIGINT) n_broken, 1 - broken / n share_kept
FROM names a JOIN names b ON a.c <> b.c LEFT JOIN counts ON determinant = a.c AND dependent = b.c
"""
ORACLE.update({"estimates_vs_task_hours": ESTIMATES_VS_TASK_HOURS, "column_dependencies": COLUMN_DEPENDENCIES})
