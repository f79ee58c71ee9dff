"""Laws linking the jobs: counts agree across detail and summary, batch and stream, order and partitioning."""

import pytest
from pyspark.sql import functions as F

from tablecheck.plans import stories
from tablecheck.plans.quality import QualityReport
from tests.helpers import bag, shuffled_joins
from tests.stories_fixture import PLAN_COLUMNS


def test_duplicate_laws(spark, sf001):
    s = stories.duplicate_stats(spark, sf001).collect()[0]
    assert stories.duplicate_rows(spark, sf001).count() == s.n_involved
    assert stories.dedupe_stories(spark, sf001).count() == s.n_rows - s.n_surplus
    groups = stories.dedupe_stories_frame(stories.stories(spark, sf001)).where(F.col("n_copies") > 1).count()
    assert s.n_involved - s.n_surplus == groups


def test_sorted_duplicates_positions(spark, sf001):
    rows = stories.sorted_duplicates(spark, sf001).orderBy("sort_pos").collect()
    assert [r.sort_pos for r in rows] == list(range(len(rows)))
    keys = [(r.plan_id,) for r in rows]
    assert keys == sorted(keys)


def test_score_ignores_order_and_partitioning(spark, sf001):
    st = stories.stories(spark, sf001)
    spec = stories.plain_spec(spark, sf001)
    a = QualityReport(st, [spec], PLAN_COLUMNS, scope_cols=["plan_id"]).scores().collect()[0].score
    shuffled = st.repartition(13, F.rand(7)).orderBy(F.rand(3))
    b = QualityReport(shuffled, [spec], PLAN_COLUMNS, scope_cols=["plan_id"]).scores().collect()[0].score
    assert a == pytest.approx(b, abs=1e-9)


def test_deductions_add_up(spark, sf001):
    score = stories.quality_score(spark, sf001).collect()[0].score
    points = sum(r.points for r in stories.score_deductions(spark, sf001).collect())
    assert 100 - points == pytest.approx(score, abs=1e-9)


def test_plan_verdicts_cover_every_plan(spark, sf001):
    v = stories.validate_plans(spark, sf001)
    n_plans = stories.stories(spark, sf001).select("plan_id").distinct().count()
    assert v.count() == 6 * n_plans
    scores = {r.plan_id: r.score for r in stories.plan_scores(spark, sf001).collect()}
    six = {r.plan_id: r.score for r in v.where("step = 6").collect()}
    assert scores.keys() == six.keys()
    assert all(scores[k] == pytest.approx(six[k]) for k in scores)


def test_quarantine_partitions_the_input(spark, sf001, scratch):
    q = stories.quarantine_stories(spark, sf001, scratch + "/q")
    acc = stories.accepted_stories(spark, scratch + "/q")
    assert q.count() + acc.count() == stories.stories(spark, sf001).count()
    assert q.where(F.size("reasons") == 0).count() == 0


def test_row_numbers(spark, sf001):
    r = stories.number_story_rows(spark, sf001)
    n = r.count()
    assert r.agg(F.min("row_idx"), F.max("row_idx"), F.count_distinct("row_idx")).collect()[0] == (0, n - 1, n)
    a = {x.row_idx: (x.plan_id, x.line_no) for x in r.collect()}
    b = {x.row_idx: (x.plan_id, x.line_no) for x in stories.number_story_rows(spark, sf001).collect()}
    assert a == b


def test_stream_matches_batch(spark, sf0001, scratch):
    batch = {r.plan_id: (r.spec_id, r.n_rows, r.rating) for r in stories.plan_scores(spark, sf0001).collect()}
    streamed = stories.stream_validate_plans(spark, sf0001, scratch + "/plans")
    got = {r.plan_id: (r.spec_id, r.n_rows, r.rating) for r in streamed.collect()}
    assert got == batch
    # A restart over the same checkpoint finds nothing new and changes nothing.
    again = {r.plan_id: (r.spec_id, r.n_rows, r.rating) for r in stories.stream_validate_plans(spark, sf0001, scratch + "/plans").collect()}
    assert again == batch


def test_stream_daily_defects_matches_batch(spark, sf0001, scratch):
    got = {r.day: tuple(r)[1:] for r in stories.stream_daily_defects(spark, sf0001, scratch + "/d").collect()}
    st = stories.stories(spark, sf0001)
    day = F.to_date(F.col("edited_at"))
    batch = stories._defect_counts(spark, sf0001, st.withColumn("day", day), ["day"]).collect()
    assert got == {r.day: tuple(r)[1:] for r in batch}


def test_merge_is_idempotent(spark, sf0001, scratch):
    root = scratch + "/current"
    a = stories.merge_story_edits(spark, sf0001, root)
    b = stories.merge_story_edits(spark, sf0001, root)
    assert bag(a.collect()) == bag(b.collect())


def test_audit_reruns(spark, sf0001, scratch):
    root = scratch + "/audit"
    r1 = stories.publish_audit_report(spark, sf0001, "run-1", root).count()
    stories.publish_audit_report(spark, sf0001, "run-2", root)
    stories.publish_audit_report(spark, sf0001, "run-1", root)
    all_rows = spark.read.parquet(root)
    assert all_rows.where("run_id = 'run-1'").count() == r1
    assert all_rows.where("run_id = 'run-2'").count() == r1
    assert all_rows.where("run_id = 'run-1'").select("run_ts").distinct().count() == 1


def test_predictions_beat_type_median(spark, sf001):
    p = stories.predict_missing_hours(spark, sf001)
    st = stories.stories(spark, sf001)
    held = p.where("held_out").join(st.select("plan_id", "line_no", "Type", "Est_Hours"), ["plan_id", "line_no"])
    assert p.where((F.col("predicted") < 0.5) | (F.col("predicted") > 100)).count() == 0
    valid = st.where(~F.isnan("Est_Hours") & F.col("Est_Hours").between(0.5, 100))
    train = valid.where(F.pmod("line_no", F.lit(5)) != 0)
    med = {r.Type: r.m for r in train.groupBy("Type").agg(F.median("Est_Hours").alias("m")).collect()}
    overall = train.agg(F.median("Est_Hours")).collect()[0][0]
    rows = held.collect()
    ours = sum(abs(r.predicted - r.Est_Hours) for r in rows)
    base = sum(abs((med[r.Type] if r.Type in med else overall) - r.Est_Hours) for r in rows)
    assert ours <= base


def test_plan_families_cover_all_plans(spark, sf001):
    f = stories.plan_families(spark, sf001)
    n = stories.stories(spark, sf001).select("plan_id").distinct().count()
    assert f.count() == n
    assert f.where(F.col("family_id") > F.col("plan_id")).count() == 0


def test_documents_round_trip(spark, sf001, scratch):
    from tablecheck.plans import shared
    from tablecheck.sources.csv_text import MISSING_TOKENS

    back = {r.doc_id: (r.text, r.lang, r.source) for r in shared.documents_csv_round_trip(spark, sf001, scratch + "/csv").collect()}
    orig = spark.read.parquet(sf001 + "/documents.parquet").collect()
    assert len(back) == len(orig)

    def expect(v):
        return None if v is None or v in MISSING_TOKENS else v

    for r in orig:
        assert back[r.doc_id] == (expect(r.text), expect(r.lang), expect(r.source)), r.doc_id


def test_quarantine_flags_match_window_counts(spark, data_dir):
    import os

    from pyspark.sql import Window

    odd = os.path.join(data_dir, "odd")
    folder = odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.01")
    st = stories.stories(spark, folder)
    got = stories.quarantine_flags(st, stories.plain_spec(spark, folder))
    eh = F.when(F.isnan("Est_Hours"), None).otherwise(F.col("Est_Hours"))
    # A window is fine on a small table; it states the counts independently.
    w_row = Window.partitionBy("plan_id", *[c if c != "Est_Hours" else "__eh" for c in PLAN_COLUMNS])
    w_key = Window.partitionBy("plan_id", "Story_ID")
    want = st.withColumn("__eh", eh).withColumn("a", F.count("*").over(w_row)).withColumn("b", F.count("*").over(w_key))
    assert got.where(F.array_contains("reasons", "duplicate_row")).count() == want.where("a > 1").count()
    assert got.where(F.array_contains("reasons", "duplicate_key")).count() == want.where("b > 1").count()
    assert got.count() == st.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_families_match_union_find(spark, data_dir, scale):
    import os

    sf001 = os.path.join(data_dir, scale)
    st = stories.stories(spark, sf001)
    pairs = st.where("Story_Name IS NOT NULL AND Description IS NOT NULL").select("Story_Name", "Description", "plan_id").distinct().collect()
    parent = {r.plan_id: r.plan_id for r in st.select("plan_id").distinct().collect()}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_text = {}
    for r in pairs:
        by_text.setdefault((r.Story_Name, r.Description), []).append(r.plan_id)
    for ids in by_text.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    want = {p: (min(m), len(m)) for m in members.values() for p in m}
    got = {r.plan_id: (r.family_id, r.family_size) for r in stories.plan_families(spark, sf001).collect()}
    assert got == want


def test_sketches_close_to_exact(spark, sf001):
    st = stories.stories(spark, sf001)
    exact = {r.plan_id: r.d for r in st.groupBy("plan_id").agg(F.count_distinct("Story_ID").alias("d")).collect()}
    est = stories.approx_distinct_story_ids(spark, sf001).collect()
    within = sum(1 for r in est if abs(r.est_distinct - exact[r.plan_id]) <= 0.05 * exact[r.plan_id])
    assert within >= 0.99 * len(est)
    assert all(0 <= r.est_distinct <= r.n_rows for r in est)
    q = {r.Phase: r for r in stories.approx_hours_quantiles(spark, sf001).collect()}
    for phase, r in q.items():
        vals = sorted(x.Est_Hours for x in st.where(F.col("Phase") == phase).where(~F.isnan("Est_Hours")).select("Est_Hours").collect() if x.Est_Hours is not None)
        assert r.n == len(vals)
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - qq * len(vals)) <= 0.01 * len(vals) + 1 for k in ranks)


def test_rounding_jobs_match_python(spark, sf001):
    for r in stories.squared_hours(spark, sf001).collect():
        h = r.Est_Hours
        want = None if h is None or h != h else round(h * h, 3)
        assert r.squared == want
    want = []
    for r in stories.stories(spark, sf001).select("plan_id", "line_no", "Est_Hours").collect():
        h, d = r.Est_Hours, min(r.line_no + 1, 15)
        want.append((r.plan_id, r.line_no, d, None if h is None or h != h else round(h, d)))
    got = [tuple(r) for r in stories.round_hours_by_position(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_product_by_plan_matches_fractions(spark, sf001):
    from fractions import Fraction

    vals = {}
    for r in stories.stories(spark, sf001).select("plan_id", "Est_Hours").collect():
        if r.Est_Hours is not None and r.Est_Hours == r.Est_Hours:
            vals.setdefault(r.plan_id, []).append(r.Est_Hours)
    for r in stories.hours_product_by_plan(spark, sf001).collect():
        xs = vals.get(r.plan_id, [])
        assert r.n_values == len(xs)
        exact = Fraction(1)
        for x in xs:
            exact *= Fraction(x)
        try:
            want = float(exact)
        except OverflowError:
            want = float("inf") if exact > 0 else float("-inf")
        assert r.product == want


def test_many_small_files_arrive_in_few_batches(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from tablecheck.streaming.sink import keep_totals, read_table_stream

    spark.range(120).repartition(12).write.parquet(scratch + "/rows")
    totals = read_table_stream(spark, scratch + "/rows").groupBy((F.col("id") % 3).alias("k")).agg(F.count("*").alias("n"))
    assert {r.k: r.n for r in keep_totals(totals, scratch + "/state", ["k"]).collect()} == {0: 40, 1: 40, 2: 40}
    assert len([x for x in os.listdir(scratch + "/state/table") if x.startswith("batch_id=")]) == 4


@pytest.mark.parametrize("job", ["stream_validate_plans", "stream_daily_defects"])
def test_many_story_files_arrive_in_few_batches(spark, sf0001, scratch, job):
    import os

    for name in ("plans", "spec_columns", "spec_rules"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    stories.stories(spark, sf0001).repartition(8).write.parquet(os.path.join(scratch, "stories.parquet"))
    assert sum(r.n_rows for r in getattr(stories, job)(spark, scratch, scratch + "/state").collect()) == stories.stories(spark, sf0001).count()
    assert len([x for x in os.listdir(scratch + "/state/table") if x.startswith("batch_id=")]) == 4


@pytest.mark.parametrize("job", [stories.stream_validate_plans, stories.stream_daily_defects])
def test_small_streams_keep_little_state_apart(spark, sf0001, scratch, job):
    """A small table's state has a partition for each core, not as many as the session shuffles into."""
    import os

    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert int(before) > spark.sparkContext.defaultParallelism
    job(spark, sf0001, scratch + "/state")
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    parts = [x for x in os.listdir(scratch + "/state/checkpoint/state/0") if x.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism


def test_streamed_scores_are_right_after_every_batch(spark, sf0001, scratch):
    """Each arriving file is one batch, and the scores then equal those of a batch job over all rows so far."""
    import os

    for name in ("plans", "spec_columns", "spec_rules"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    arrived = os.path.join(scratch, "stories.parquet")
    rows = spark.read.parquet(os.path.join(sf0001, "stories.parquet"))
    # The last file delivers all rows again, so every row of it is a copy.
    for n, part in enumerate([rows.where("line_no % 2 = 0"), rows.where("line_no % 2 = 1"), rows], 1):
        part.coalesce(1).write.mode("append").parquet(arrived)
        got = stories.stream_validate_plans(spark, scratch, scratch + "/state")
        exact = lambda df: sorted((r.plan_id, r.spec_id, r.n_rows, round(r.deductions, 9), round(r.score, 9), r.rating) for r in df.collect())
        assert exact(got) == exact(stories.plan_scores(spark, scratch))
        assert len([x for x in os.listdir(scratch + "/state/table") if x.startswith("batch_id=")]) == n


def test_rows_of_a_batch_are_not_brought_into_one_task(spark, scratch):
    from tablecheck.sources.batches import write_batch
    from tests.helpers import shuffled_bytes, shuffled_joins

    with shuffled_joins(spark):
        table = write_batch(spark.range(20000), scratch + "/batches", "first")
        assert len(table.collect()) == 20000
        assert shuffled_bytes(table) < 5000


def test_later_batch_replaces_only_its_keys(spark):
    from tablecheck.operators.merge import merge_into

    current = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (2, "a", 3.0)], "plan_id bigint, Story_ID string, h double")
    batch = spark.createDataFrame([(1, "b", 9.0), (3, "z", 4.0)], "plan_id bigint, Story_ID string, h double")
    merged = {(r.plan_id, r.Story_ID): r.h for r in merge_into(current, batch, ["plan_id", "Story_ID"]).collect()}
    assert merged == {(1, "a"): 1.0, (1, "b"): 9.0, (2, "a"): 3.0, (3, "z"): 4.0}
    again = {(r.plan_id, r.Story_ID): r.h for r in merge_into(merge_into(current, batch, ["plan_id", "Story_ID"]), batch, ["plan_id", "Story_ID"]).collect()}
    assert again == merged


def test_duplicate_paths_agree(spark, sf001):
    narrow = [tuple(r) for r in stories.validate_plans(spark, sf001).collect()]
    with shuffled_joins(spark):
        full = [tuple(r) for r in stories.validate_plans(spark, sf001).collect()]
    assert bag(narrow) == bag(full)


def test_fingerprint_ignores_nan_null_and_signed_zero(spark):
    from tablecheck.functions.columns import row_fingerprint

    df = spark.createDataFrame([(float("nan"), -0.0, "a"), (None, 0.0, "a"), (None, 0.0, None)], "x double, z double, s string")
    h1, h2 = row_fingerprint(df, ["x", "z", "s"])
    rows = df.select(h1.alias("a"), h2.alias("b")).collect()
    assert rows[0] == rows[1] and rows[1] != rows[2]


def test_dedupe_paths_agree(spark, sf001):
    st = stories.stories(spark, sf001)
    narrow = stories.dedupe_stories_frame(st).collect()
    with shuffled_joins(spark):
        full = stories.dedupe_stories_frame(st).collect()
    assert bag(narrow) == bag(full)


def test_latest_edit_wins_in_any_order_of_batches(spark, sf0001, tmp_path):
    st = stories.stories(spark, sf0001)
    middle = st.agg(F.expr("median(unix_micros(edited_at))").cast("long")).head()[0]
    old = F.coalesce(F.unix_micros("edited_at") < middle, F.lit(True))
    for name, part in (("old", st.where(old)), ("new", st.where(~old))):
        part.write.parquet(str(tmp_path / name / "stories.parquet"))
    want = bag([tuple(r) for r in stories.current_story_versions(st).collect()])
    for names in (["new", "old", "old"], ["old", "new"]):
        root = str(tmp_path / "-".join(names))
        for name in names:
            merged = stories.merge_story_edits(spark, str(tmp_path / name), root)
        assert bag([tuple(r) for r in merged.collect()]) == want
