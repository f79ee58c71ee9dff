"""Audit run ids stay text, and results that hold no row of a kind can be read."""

import datetime as dt
import os

from tablecheck.plans import stories
from tablecheck.sources.audit import publish, read_run
from tablecheck.sources.storage import lasting_root
from tests.helpers import bag


def test_run_ids_are_text(spark, scratch):
    root = os.path.join(scratch, "audit")
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    for n, run in enumerate(("7", "007", "2026-01-05")):
        publish(spark, spark.createDataFrame([(n,)], "plan_id long"), root, run, start)
    for n, run in enumerate(("7", "007", "2026-01-05")):
        assert [(r.run_id, r.plan_id) for r in read_run(spark, root, run).collect()] == [(run, n)]


def test_quarantine_of_clean_stories(spark, sf0001, scratch):
    out = os.path.join(scratch, "quarantine")
    bad = stories.quarantine_stories(spark, sf0001, out)
    good = stories.accepted_stories(spark, out)
    clean = os.path.join(scratch, "clean")
    good.limit(1).withColumn("reasons", good.reasons).drop("reasons").write.parquet(os.path.join(clean, "stories.parquet"))
    for table in ("spec_columns", "spec_rules", "plans"):
        spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).write.parquet(os.path.join(clean, f"{table}.parquet"))
    assert bad.count() > 0 and stories.quarantine_stories(spark, clean).count() == 0


def test_two_sessions_share_the_audit_table(spark, sf0001, scratch):
    """Each session has a checkpoint folder of its own below the one it was given."""
    sc = spark.sparkContext
    before = sc.getCheckpointDir()
    try:
        for run in ("monday", "tuesday"):
            sc.setCheckpointDir(scratch)
            written = stories.publish_audit_report(spark, sf0001, run).count()
        root = lasting_root(spark) + "/audit"
        assert written > 0 and [read_run(spark, root, run).count() for run in ("monday", "tuesday")] == [written] * 2
    finally:
        sc.setCheckpointDir(before.rsplit("/", 1)[0])


def test_new_edits_in_the_same_folder_are_a_new_batch(spark, sf0001, scratch):
    """Plans arrive in two batches written to one folder; a rerun, also with another spelling of the folder, changes nothing."""
    root, folder = os.path.join(scratch, "table"), os.path.join(scratch, "in")
    rows = stories.stories(spark, sf0001)
    want = bag(stories.merge_story_edits(spark, sf0001).collect())
    for part in ("plan_id % 2 = 0", "plan_id % 2 = 1"):
        rows.where(part).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "stories.parquet"))
        stories.merge_story_edits(spark, folder, root)
        merged = stories.merge_story_edits(spark, folder + "/", root)
    assert bag(merged.collect()) == want
