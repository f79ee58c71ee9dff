"""Jobs on uploaded plan files: raw CSV text in ``plan_files.content``, one file per row.

Files are parsed in parallel with Spark's regular-expression functions (see
:mod:`tablecheck.sources.csv_text`); every later step is a Spark expression
over the records. A file's records are a
bounded group (a file is at most a few hundred kB), so per-file joins on
``file_id`` never meet a hot key.

Status of a file: ``missing`` (no content), ``empty`` (no non-empty line),
``malformed`` (a record longer than the header, or text that cannot be split)
or ``ok`` (header-only files included).
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.plans import scoring
from tablecheck.plans.stories import PLAIN_SPEC, PLAN_COLUMNS, plain_spec
from tablecheck.sources.csv_text import MISSING_TOKENS, padded_values, parse_documents
from tablecheck.sources.tables import load_table
from tablecheck.spec import DECIMAL_PATTERN, TableSpec, broken

INTEGER_TEXT = r"^[+-]?[0-9]+$"
BOOLEAN_TEXTS = ["True", "False", "TRUE", "FALSE", "true", "false"]


def plan_files(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "plan_files")


def parsed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Header, record and error rows of every file with content, keyed by file_id."""
    return parse_documents(plan_files(spark, folder), "file_id", "content").withColumnRenamed("doc_id", "file_id")


def _records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "record").select(
        "file_id",
        "record_no",
        "n_fields",
        "n_header",
        padded_values(F.col("fields"), F.col("n_fields"), F.col("n_header")).alias("values"),
    )


def _headers(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "header").select("file_id", F.col("fields").alias("header"), "n_header")


def read_plan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data records of every file: record_no from 0, n_fields before padding, values padded to the header width."""
    return _records(parsed_files(spark, folder)).select("file_id", "record_no", "n_fields", "values")


def _file_status(files: DataFrame, parsed: DataFrame) -> DataFrame:
    per_file = parsed.groupBy("file_id").agg(
        F.count_if(F.col("kind") == "record").alias("n_records"),
        F.count_if((F.col("kind") == "record") & (F.col("n_fields") < F.col("n_header"))).alias("n_short"),
        F.count_if((F.col("kind") == "record") & (F.col("n_fields") > F.col("n_header"))).alias("n_long"),
        F.count_if(F.col("kind") == "header").alias("__has_header"),
        F.count_if(F.col("kind") == "error").alias("__errors"),
    )
    j = files.select("file_id", "plan_id", F.col("content").isNull().alias("__gone")).join(per_file, "file_id", "left")
    status = (
        F.when(F.col("__gone"), F.lit("missing"))
        .when(F.coalesce(F.col("__errors"), F.lit(0)) > 0, F.lit("malformed"))
        .when(F.coalesce(F.col("__has_header"), F.lit(0)) == 0, F.lit("empty"))
        .when(F.col("n_long") > 0, F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "file_id",
        "plan_id",
        status.alias("status"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_records", "n_short", "n_long")],
    )


def classify_plan_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per upload: status, data records, short and long records."""
    st = _file_status(plan_files(spark, folder), parsed_files(spark, folder))
    return st.select("file_id", "status", "n_records", "n_short", "n_long")


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose field count differs from the header's, in every file with content."""
    r = _records(parsed_files(spark, folder))
    return r.where(F.col("n_fields") != F.col("n_header")).select(
        "file_id",
        "record_no",
        "n_fields",
        "n_header",
        F.when(F.col("n_fields") < F.col("n_header"), F.lit("short")).otherwise(F.lit("long")).alias("kind"),
    )


class ParsedFiles:
    """Parse once, share the pieces: status, headers, records of ok files."""

    def __init__(self, spark: SparkSession, folder: str, file_id: int | None = None, table: str = "plan_files"):
        from tablecheck.sources.storage import reusable

        files = load_table(spark, folder, table)
        if file_id is not None:
            files = files.where(F.col("file_id") == file_id)
        # Parse once and let every branch read the materialised records.
        parsed = parse_documents(files, "file_id", "content").withColumnRenamed("doc_id", "file_id")
        self.parsed = reusable(parsed)
        self.status = _file_status(files, self.parsed)
        ok = self.status.where(F.col("status") == "ok").select("file_id", "plan_id")
        self.headers = _headers(self.parsed).join(ok, "file_id")
        self.records = _records(self.parsed).join(ok.select("file_id"), "file_id")


def _header_positions(headers: DataFrame) -> DataFrame:
    return headers.select("file_id", F.posexplode("header").alias("position", "column_name")).withColumn(
        "position", F.col("position").cast("int")
    )


def _infer(p: ParsedFiles) -> DataFrame:
    cells = p.records.select("file_id", F.posexplode("values").alias("position", "v"), "n_header").where(
        F.col("position") < F.col("n_header")
    )
    v = F.col("v")
    is_int = v.rlike(INTEGER_TEXT)
    agg = cells.groupBy("file_id", F.col("position").cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(v.isNull()).alias("n_missing"),
        F.count_if(v.isNotNull() & ~is_int).alias("__not_int"),
        F.count_if(v.isNotNull() & is_int & v.try_cast("bigint").isNull()).alias("__too_big"),
        F.count_if(v.isNotNull() & ~v.rlike(DECIMAL_PATTERN)).alias("__not_dec"),
        F.count_if(v.isNotNull() & ~v.isin(BOOLEAN_TEXTS)).alias("__not_bool"),
    )
    pos = _header_positions(p.headers)
    j = pos.join(agg, ["file_id", "position"], "left").fillna(0, ["__n", "n_missing", "__not_int", "__too_big", "__not_dec", "__not_bool"])
    all_null = F.col("n_missing") == F.col("__n")
    t = (
        F.when(all_null, F.lit("double"))
        .when((F.col("n_missing") == 0) & (F.col("__not_int") == 0) & (F.col("__too_big") == 0), F.lit("bigint"))
        .when(F.col("__not_int") == 0, F.lit("double"))
        .when(F.col("__not_dec") == 0, F.lit("double"))
        .when((F.col("n_missing") == 0) & (F.col("__not_bool") == 0), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return j.select("file_id", "position", "column_name", t.alias("inferred_type"), F.col("n_missing").cast("bigint"))


def typed_records(p: ParsedFiles, types: DataFrame) -> DataFrame:
    """Records with their ``header`` and ``typed``: each field in one spelling for its column's type in ``types``.

    So 3 equals 3.0 in a column of decimals, and 007 equals 7 in one of integers.
    """
    ordered = F.array_sort(F.collect_list(F.struct("position", "inferred_type")))
    per_file = types.groupBy("file_id").agg(F.transform(ordered, lambda t: t["inferred_type"]).alias("types"))

    def spelled(v, position):
        t = F.get("types", position)
        decimal = (v.try_cast("double") + F.lit(0.0)).cast("string")  # -0.0 becomes 0.0
        return F.when(t == "double", decimal).when(t == "bigint", v.try_cast("bigint").cast("string")).when(t == "boolean", F.lower(v)).otherwise(v)

    records = p.records.join(p.headers.select("file_id", "header"), "file_id").join(per_file, "file_id")
    return records.withColumn("typed", F.transform("values", spelled)).drop("types")


def infer_file_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per ok file and header position: integer (bigint), float (double), boolean or text (string)."""
    return _infer(ParsedFiles(spark, folder))


def _spec_columns(spark: SparkSession, folder: str, spec_id: int = PLAIN_SPEC) -> DataFrame:
    # The spec table is fixed configuration (tens of rows): safe to broadcast.
    return F.broadcast(
        load_table(spark, folder, "spec_columns")
        .where(F.col("spec_id") == spec_id)
        .select(F.col("position").alias("spec_position"), F.col("column_name").alias("spec_name"), "expected_type")
        .distinct()
    )


def _first_positions(p: ParsedFiles) -> DataFrame:
    """Header names with the position of their first occurrence."""
    return _header_positions(p.headers).groupBy("file_id", "column_name").agg(F.min("position").alias("position"))


def missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per ok file, spec-1 columns its header lacks (exact, case-sensitive)."""
    p = ParsedFiles(spark, folder)
    wanted = p.headers.select("file_id").crossJoin(_spec_columns(spark, folder).select("spec_name"))
    have = _first_positions(p).select("file_id", F.col("column_name").alias("spec_name"))
    return wanted.join(have, ["file_id", "spec_name"], "left_anti").select("file_id", F.col("spec_name").alias("column_name"))


def _fits(expected, actual):
    """Whether an inferred type is the expected one or of its family."""
    return (expected == actual) | ((expected == "numeric") & actual.isin("bigint", "double")) | ((expected == "fractional") & (actual == "double"))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per ok file and present spec-1 column: expected type, inferred type, ok."""
    p = ParsedFiles(spark, folder)
    spec = _spec_columns(spark, folder)
    types = _infer(p)
    first = _first_positions(p)
    j = first.join(spec, F.col("column_name") == F.col("spec_name")).join(
        types.select("file_id", "position", "inferred_type"), ["file_id", "position"]
    )
    e, a = F.col("expected_type"), F.col("inferred_type")
    ok = _fits(e, a)
    return j.select("file_id", "column_name", e.alias("expected"), a.alias("actual"), ok.alias("ok"))


def zip_header_with_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Header names paired position by position with spec 1's column order, up to the shorter side."""
    p = ParsedFiles(spark, folder)
    spec = _spec_columns(spark, folder)
    pos = _header_positions(p.headers)
    return pos.join(spec, F.col("position") == F.col("spec_position")).select(
        "file_id",
        "position",
        F.col("column_name").alias("header_name"),
        "spec_name",
        (F.col("column_name") == F.col("spec_name")).alias("same"),
    )


def _by_name(header, values, name: str):
    idx = F.array_position(header, F.lit(name))
    return F.when(idx > 0, F.element_at(values, idx.cast("int")))


def story_shaped(p: ParsedFiles) -> DataFrame:
    """Records of ok files with the plan columns taken by header name (first occurrence; NULL when absent)."""
    j = p.records.join(p.headers.select("file_id", "header", "plan_id"), "file_id")
    cols = [_by_name(F.col("header"), F.col("values"), c).alias(c) for c in PLAN_COLUMNS]
    return j.select("file_id", "plan_id", F.col("record_no").alias("line_no"), "n_fields", "n_header", *cols)


_LOAD_TABLES = {
    "stories": "file_id long, plan_id long, line_no long, " + ", ".join(f"{c} {'double' if c == 'Est_Hours' else 'string'}" for c in PLAN_COLUMNS),
    "quarantine": "file_id long, record_no long, reason string",
    "files": "file_id long, status string",
}


def read_loads(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``stories``, ``quarantine`` or ``files`` of the loads under ``root``: for each file, the rows of its newest load."""
    table = lambda n: spark.read.schema(f"{_LOAD_TABLES[n]}, load long").parquet(f"{root}/{n}")
    newest = table("files").groupBy("file_id").agg(F.max("load").alias("load"))
    return table(name).join(newest, ["file_id", "load"], "left_semi").drop("load")


def load_plan_files(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Load ok files into story-shaped rows; returns the loaded rows of all files under ``out_root``.

    Each load adds a partition to three tables: ``stories``, ``quarantine``
    (records left out, with the reason) and ``files`` (every file's status,
    written last, so that a stopped load doesn't count). :func:`read_loads`
    takes each file's newest load, so a reloaded file replaces its earlier rows
    even if nothing in it can be read any more.
    """
    from tablecheck.sources.storage import new_output_dir

    p = ParsedFiles(spark, folder)
    hours = F.col("Est_Hours")
    reason = (
        F.when(F.col("n_fields") < F.col("n_header"), F.lit("short"))
        .when(F.col("n_fields") > F.col("n_header"), F.lit("long"))
        .when(hours.isNotNull() & ~hours.rlike(DECIMAL_PATTERN), F.lit("bad_hours"))
    )
    tagged = story_shaped(p).withColumn("reason", reason)
    tables = {
        "stories": tagged.where("reason IS NULL").withColumn("Est_Hours", hours.cast("double")).select("file_id", "plan_id", "line_no", *PLAN_COLUMNS),
        "quarantine": tagged.where("reason IS NOT NULL").select("file_id", F.col("line_no").alias("record_no"), "reason"),
        "files": p.status.select("file_id", "status"),
    }
    root, load = out_root or new_output_dir(spark, "plan_file_loads"), time.time_ns()
    for name, rows in tables.items():
        rows.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load").parquet(f"{root}/{name}")
    return read_loads(spark, root, "stories").select("file_id", "plan_id", "line_no", "Story_ID", "Phase", "Type", "Est_Hours", "Resources")


def latest_upload_per_path(spark: SparkSession, folder: str) -> DataFrame:
    """The current upload of each path (latest uploaded_at, then largest file_id) and the ids it supersedes."""
    f = plan_files(spark, folder)
    g = f.groupBy("path").agg(
        F.max(F.struct("uploaded_at", "file_id")).alias("__cur"),
        F.count(F.lit(1)).alias("n_uploads"),
        F.sort_array(F.collect_list("file_id")).alias("__ids"),
    )
    cur = F.col("__cur.file_id")
    return g.select(
        "path",
        cur.alias("file_id"),
        F.col("__cur.uploaded_at").alias("uploaded_at"),
        "n_uploads",
        F.filter("__ids", lambda x: x != cur).alias("superseded_ids"),
    )


# ---------------------------------------------------------------------------
# Validation of uploaded files


def validate_plan_files(spark: SparkSession, folder: str, file_id: int | None = None) -> DataFrame:
    """Six verdicts per ok file under the plain spec; one ``load`` ERROR row per other file.

    Per file: plan columns are the header's spec columns; the schema step uses
    the inferred types; the nulls step counts every header column; rows are
    compared on every header column, each field as its column's type; keys compare
    within the file. With
    ``file_id``, only that upload is read and validated.
    """
    spec = plain_spec(spark, folder)
    p = ParsedFiles(spark, folder, file_id)
    verdicts = _file_verdicts(spark, folder, p, spec)
    bad = p.status.where(F.col("status") != "ok").select(
        "file_id",
        F.lit(0).cast("int").alias("step"),
        F.lit("load").alias("check_name"),
        F.lit("ERROR").alias("status"),
        F.lit("ERROR").alias("severity"),
        F.lit(None).cast("bigint").alias("issue_count"),
        F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("string").alias("rating"),
    )
    return verdicts.unionByName(bad)


def _file_verdicts(spark: SparkSession, folder: str, p: ParsedFiles, spec: TableSpec) -> DataFrame:
    spec_names = [c.name for c in spec.columns]
    inferred = _infer(p)
    recs = typed_records(p, inferred)
    v = F.col("values")

    def col(name):
        return _by_name(F.col("header"), v, name)

    # Per-record checks: one pass over the records.
    value_rules = spec.value_rules()
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for r in value_rules:
        aggs.append(F.count_if(F.coalesce(broken(r, col(r.column), T.StringType()), F.lit(False)) & _has(r.column)).alias(f"b{r.rule_id}"))
    per_file = recs.groupBy("file_id").agg(*aggs)

    # Missing cells per header position.
    cells = recs.select("file_id", "header", F.posexplode("values").alias("pos", "x")).where(F.col("pos") < F.size("header"))
    name_at = F.element_at(F.col("header"), (F.col("pos") + 1).cast("int"))
    first_at = F.array_position(F.col("header"), name_at) == F.col("pos") + 1
    is_spec = F.array_contains(F.array(*[F.lit(n) for n in spec_names]), name_at) & first_at
    per_pos = cells.groupBy("file_id", "pos").agg(F.count_if(F.col("x").isNull()).alias("m"), F.first(is_spec).alias("is_spec"))
    nulls = per_pos.groupBy("file_id").agg(
        F.count_if(F.col("m") > 0).alias("null_cols"),
        F.coalesce(F.sum(F.when(F.col("is_spec"), F.col("m"))), F.lit(0)).alias("spec_missing"),
    )

    # Duplicate rows over every header column.
    groups = recs.groupBy("file_id", "typed").agg(F.count(F.lit(1)).alias("n"))
    dups = groups.groupBy("file_id").agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("n_involved"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("n_surplus"),
    )

    # Repeated keys within the file.
    key = list(spec.key)
    if key:
        kexpr = F.array(*[_by_name(F.col("header"), F.col("typed"), k) for k in key])
        per_key = recs.groupBy("file_id", kexpr.alias("k")).agg(F.count(F.lit(1)).alias("n"))
        keys = per_key.groupBy("file_id").agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("key_rows"))
    # Schema issues: absent spec columns plus present ones of another inferred type.
    first = _first_positions(p)
    types = inferred.select("file_id", "position", "inferred_type")
    spec_df = _spec_columns(spark, folder)
    present = first.join(spec_df, F.col("column_name") == F.col("spec_name")).join(types, ["file_id", "position"])
    e, a = F.col("expected_type"), F.col("inferred_type")
    ok = _fits(e, a)
    schema = present.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_present"), F.count_if(~ok).alias("n_mistyped")
    )

    base = p.headers.select("file_id", "header")
    m = (
        base.join(per_file, "file_id", "left")
        .join(nulls, "file_id", "left")
        .join(dups, "file_id", "left")
        .join(schema, "file_id", "left")
    )
    if key:
        m = m.join(keys, "file_id", "left")
    m = m.fillna(0)
    n = F.col("n_rows")
    n_spec_present = F.size(F.array_distinct(F.filter("header", lambda h: F.array_contains(F.array(*[F.lit(x) for x in spec_names]), h))))
    schema_issues = (F.lit(len(spec_names)) - F.col("n_present")) + F.col("n_mistyped")
    total_points = F.lit(0.0)
    present_cols = F.col("header")
    for r in spec.ordered_rules:
        if r.kind == "nulls":
            pct = scoring.percent(F.col("spec_missing"), n * n_spec_present)
        elif r.kind == "duplicates":
            pct = scoring.percent(F.col("n_surplus"), n)
        else:
            pct = F.when(F.array_contains(present_cols, F.lit(r.column)), scoring.percent(F.col(f"b{r.rule_id}"), n))
        if r.penalized:
            total_points = total_points + F.coalesce(scoring.points(r, pct), F.lit(0.0))
    score = scoring.score_from_deductions(total_points)
    business = F.lit(0).cast("bigint")
    for r in value_rules:
        business = business + F.col(f"b{r.rule_id}")

    def verdict(step, issues, fail, skipped=None):
        status = F.when(issues == 0, F.lit("PASSED")).otherwise(F.lit("FAILED"))
        sev = F.when(issues == 0, F.lit("INFO")).otherwise(F.lit(fail))
        cnt = issues.cast("bigint")
        if skipped is not None:
            status = F.when(skipped, F.lit("SKIPPED")).otherwise(status)
            sev = F.when(skipped, F.lit("INFO")).otherwise(sev)
            cnt = F.when(skipped, F.lit(None).cast("bigint")).otherwise(cnt)
        return F.struct(
            F.lit(step).cast("int").alias("step"),
            F.lit(scoring.CHECKS[step - 1]).alias("check_name"),
            status.alias("status"),
            sev.alias("severity"),
            cnt.alias("issue_count"),
            F.lit(None).cast("double").alias("score"),
            F.lit(None).cast("string").alias("rating"),
        )

    key_absent = F.lit(True) if not key else ~F.forall(F.array(*[F.lit(k) for k in key]), lambda k: F.array_contains(present_cols, k))
    key_issues = F.col("key_rows") if key else F.lit(0)
    final = F.struct(
        F.lit(6).cast("int").alias("step"),
        F.lit("quality_score").alias("check_name"),
        F.lit("CALCULATED").alias("status"),
        F.lit("INFO").alias("severity"),
        F.lit(None).cast("bigint").alias("issue_count"),
        score.alias("score"),
        scoring.rating(score).alias("rating"),
    )
    arr = F.array(
        verdict(1, schema_issues, "WARNING"),
        verdict(2, F.col("null_cols"), "WARNING"),
        verdict(3, F.col("n_involved"), "WARNING"),
        verdict(4, key_issues, "ERROR", skipped=key_absent),
        verdict(5, business, "WARNING"),
        final,
    )
    return m.select("file_id", F.inline(arr))


def _has(name: str):
    return F.array_contains(F.col("header"), F.lit(name))


# ---------------------------------------------------------------------------
# Everything found in uploaded files


def plan_file_report(spark: SparkSession, folder: str, file_id: int | None = None) -> DataFrame:
    """Every issue behind the verdicts of :func:`validate_plan_files`, a row each: file_id, step, record_no, item, value, n, points.

    Step 0: a file that can't be read (item: its status). 1: an absent or
    mistyped column (value: the inferred type). 2: a column with missing values
    (n). 3: a record equal to another. 4: a record whose key occurs again (item:
    the key, n: its occurrences). 5: a record that breaks a rule (item: the
    rule, value: the field). 6: points taken off (item: the category); missing
    cells and copies count over every column of the file.
    """
    from tablecheck.sources.storage import reusable

    spec = plain_spec(spark, folder)
    p = ParsedFiles(spark, folder, file_id)
    inferred = reusable(_infer(p))
    records = reusable(typed_records(p, inferred))

    def issues(rows: DataFrame, step: int, **fields) -> DataFrame:
        types = {"record_no": "bigint", "item": "string", "value": "string", "n": "bigint", "points": "double"}
        return rows.select("file_id", F.lit(step).alias("step"), *[fields.get(k, F.lit(None)).cast(t).alias(k) for k, t in types.items()])

    # 1, 2: columns
    spec_columns = _spec_columns(spark, folder)
    first = _first_positions(p).join(inferred.select("file_id", "position", "inferred_type"), ["file_id", "position"])
    wanted = p.headers.select("file_id").crossJoin(spec_columns)
    actual = wanted.join(first, (wanted.file_id == first.file_id) & (F.col("spec_name") == F.col("column_name")), "left").select(wanted.file_id, "spec_name", "expected_type", "inferred_type")
    columns = actual.where(~F.coalesce(_fits(F.col("expected_type"), F.col("inferred_type")), F.lit(False)))

    # 3, 4: copies. A file is a bounded group, and so are the copies within it.
    key = [_by_name(F.col("header"), F.col("typed"), k) for k in spec.key]
    named = F.concat(*[c for k in spec.key for c in (F.lit(", "), _by_name(F.col("header"), F.col("values"), k))][1:]) if key else F.lit(None)
    numbers = F.collect_list("record_no").alias("numbers")
    copies = records.groupBy("file_id", "typed").agg(numbers).where(F.size("numbers") > 1)
    again = records.where(F.forall(F.lit(list(spec.key)).cast("array<string>"), lambda k: F.array_contains("header", k)) & F.lit(bool(key)))
    again = again.groupBy("file_id", F.array(*key).alias("key")).agg(F.collect_list(F.struct("record_no", named.cast("string").alias("item"))).alias("rows")).where(F.size("rows") > 1)
    again = again.select("file_id", F.size("rows").alias("occurrences"), F.inline("rows"))

    # 5: rules
    found = []
    breaks = {}
    for r in spec.value_rules():
        field = _by_name(F.col("header"), F.col("values"), r.column)
        breaks[r.rule_id] = broken(r, field, T.StringType()) & _has(r.column)
        found.append(F.when(breaks[r.rule_id], F.struct(F.lit(r.name).alias("item"), field.alias("field"))))
    rules = records.select("file_id", "record_no", F.inline(F.array_compact(F.array(*found)))) if found else None

    # 6: points
    per_file = records.groupBy("file_id", "header").agg(F.count("*").alias("n_rows"), *[F.count_if(b).alias(f"b{i}") for i, b in breaks.items()])
    missing = inferred.groupBy("file_id").agg(F.sum("n_missing").alias("n_missing"))
    surplus = copies.groupBy("file_id").agg(F.sum(F.size("numbers") - 1).alias("n_surplus"))
    per_file = per_file.join(missing, "file_id").join(surplus, "file_id", "left").fillna(0, ["n_surplus"])
    n, taken = F.col("n_rows"), []
    for r in (r for r in spec.ordered_rules if r.penalized):
        bad, total = {"nulls": (F.col("n_missing"), n * F.size("header")), "duplicates": (F.col("n_surplus"), n)}.get(r.kind) or (F.col(f"b{r.rule_id}"), n)
        taken.append(F.struct(F.lit(r.name).alias("item"), scoring.points(r, scoring.percent(bad, total)).alias("taken")))
    points = per_file.select("file_id", F.inline(F.array(*taken))).where("taken > 0") if taken else None

    parts = [
        issues(p.status.where("status != 'ok'"), 0, item=F.col("status")),
        issues(columns, 1, item=F.col("spec_name"), value=F.col("inferred_type")),
        issues(inferred.where("n_missing > 0"), 2, item=F.col("column_name"), n=F.col("n_missing")),
        issues(copies.select("file_id", F.explode("numbers").alias("no")), 3, record_no=F.col("no")),
        issues(again, 4, record_no=F.col("record_no"), item=F.col("item"), n=F.col("occurrences")),
        rules is not None and issues(rules, 5, record_no=F.col("record_no"), item=F.col("item"), value=F.col("field")),
        points is not None and issues(points, 6, item=F.col("item"), points=F.col("taken")),
    ]
    return reduce(DataFrame.unionByName, [x for x in parts if x])


# ---------------------------------------------------------------------------
# Files that came back


def upload_vs_loaded_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Records of returned plan files that differ from the loaded line of the same plan and position.

    The loaded line is the latest edit. Only columns that the file's header
    names are compared; missing-value texts count as missing on both sides, and
    hours compare as numbers. ``change`` is ``new`` where no line is loaded.
    """
    p = ParsedFiles(spark, folder, table="returned_files")
    records = p.records.join(p.headers.select("file_id", "plan_id", "header"), "file_id").withColumnRenamed("record_no", "line_no")
    lines = ["plan_id", "line_no"]
    st = load_table(spark, folder, "stories").join(records.select(*lines).distinct(), lines, "left_semi")
    order = [x for c in PLAN_COLUMNS for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    newest = st.groupBy(*lines).agg(F.min(F.struct(F.col("edited_at").isNull().alias("never"), (-F.unix_micros("edited_at")).alias("age"), *order)).alias("loaded"))
    tokens = list(MISSING_TOKENS)

    def differs(c: str):
        ours, theirs = F.col("loaded")[c], _by_name(F.col("header"), F.col("values"), c)
        if c == "Est_Hours":
            ours, number = F.nanvl(ours, F.lit(None).cast("double")), F.when(theirs.rlike(DECIMAL_PATTERN), theirs.try_cast("double"))
            same = F.when(theirs.isNull(), ours.isNull()).otherwise(F.coalesce(number == ours, F.lit(False)))
        else:
            same = theirs.eqNullSafe(F.when(~ours.isin(tokens), ours))
        return F.when(_has(c) & ~same, F.lit(c))

    new = F.col("loaded").isNull()
    changed = F.when(new, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*[differs(c) for c in PLAN_COLUMNS])))
    compared = records.join(newest, lines, "left").select("file_id", *lines, F.when(new, "new").otherwise("changed").alias("change"), changed.alias("changed_columns"))
    return compared.where("change = 'new' OR size(changed_columns) > 0")
