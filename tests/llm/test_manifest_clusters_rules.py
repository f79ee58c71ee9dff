"""Merkle manifest, centroid clusters and boosted quality rules against brute-force versions. All texts are made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from tablecheck.llm import jobs
from tablecheck.llm.centroids import LIMIT, centroid_clusters
from tablecheck.llm.merkle import folded, inclusion_proofs, merkle_manifest, proof_digest, row_digest
from tablecheck.llm.quality_rules import COUNTS, FEATURES, fit_trees, judged_texts, text_statistics, train_rules


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(digests):
    out = [digests]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i : i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def proofs(rows):
    """(row, subroot, root, proof digest) of every (group, key) row, from trees held in memory."""
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([leaf(r) for r in sorted(groups[g], key=lambda r: (r[1] is not None, r[1] or 0))]) for g in order}
    top = levels([trees[g][-1][0] for g in order])

    def siblings(tree, at):
        for level in tree[:-1]:
            low = at // 16 * 16
            yield from level[low:at] + level[at + 1 : low + 16]
            at //= 16

    for k, g in enumerate(order):
        for at, r in enumerate(sorted(groups[g], key=lambda r: (r[1] is not None, r[1] or 0))):
            yield *r, trees[g][-1][0], top[-1][0], sha(*siblings(trees[g], at), *siblings(top, k))


@pytest.mark.parametrize("sizes", [(1,), (16,), (17, 1, 2), (300, 1) + (1,) * 17])
def test_proofs_match_trees_in_memory(spark, sizes):
    rows = [(f"é{k}", i) for k, n in enumerate(sizes) for i in range(n)]
    if len(sizes) > 1:
        rows += [(None, None), (None, 7), ("", 5), ("é0", 3), ("é0", 3)]
    # "digest", "at" and "tree" are names that the operator uses itself.
    df = spark.createDataFrame([(*r, 1, "x", None) for r in rows], "g string, k long, tree int, at string, digest string")
    df = df.withColumn("leaf", row_digest([F.col("g"), F.col("k")]))
    got = inclusion_proofs(merkle_manifest(df, "g", ["k"], "leaf"))
    got = got.select("row.g", "row.k", "subroot", "root", proof_digest(F.col("siblings")), folded(F.col("row.leaf"), F.col("siblings")).alias("again")).collect()
    assert all(r.again == r.root for r in got)
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(proofs(rows), key=repr)


def test_proofs_of_some_rows_and_of_none(spark):
    df = spark.range(700).select(F.when(F.col("id") % 3 == 0, "a").otherwise(F.col("id").cast("string")).alias("g"), "id", F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    manifest = merkle_manifest(df, "g", ["id"], "leaf")
    everyone = {r.row.id: r.siblings for r in inclusion_proofs(manifest).collect()}
    some = {r.row.id: r.siblings for r in inclusion_proofs(manifest, F.col("row.id") % 50 == 0).collect()}
    assert len(everyone) == 700 and some == {i: everyone[i] for i in range(0, 700, 50)}
    assert inclusion_proofs(merkle_manifest(df.limit(0), "g", ["id"], "leaf")).count() == 0


def test_siblings_are_never_broadcast(spark):
    """On the way down each row gathers siblings, which for many leaves are too much for the driver."""
    df = spark.range(5000).select("id", F.lit("a").alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    plan = inclusion_proofs(merkle_manifest(df, "g", ["id"], "leaf"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [digest" in plan and "BroadcastHashJoin [digest" not in plan


def test_changed_documents_fail_their_proof(spark, sf001):
    rows = jobs.document_proofs(spark, sf001).select("doc_id", "verified", "leaf").collect()
    texts = {r.doc_id: r for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    changed = {i for i, r in texts.items() if zlib.crc32(str(i).encode()) % 5 == 0 and re.search("[A-Z]", r.text or "")}
    assert changed and {r.doc_id for r in rows if not r.verified} == changed
    assert all(r.leaf == leaf([texts[r.doc_id][c] for c in ("doc_id", "source", "lang", "n_chars", "text")]) for r in rows)


def clusters(rows, length, k, rounds):
    kept = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v in rows if v is not None and len(v) == length and all(x is not None and abs(x) < LIMIT / 256 for x in v)]
    first = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)[:k]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        of = [nearest(v)[1] for _, v in kept]
        for n in set(of):
            own = [v for (_, v), m in zip(kept, of, strict=True) if m == n]
            centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = Counter()
    for _, n, d in found:
        total[n] += d
    return [(i, n, d, total[n], sum(total.values()), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, n, d in found]


def test_clusters_match_python(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.float32(rng.normal(i % 5, 0.4, 4))]) for i in range(120)]
    rows += [(3, rows[3][1]), (None, rows[4][1]), (500, None), (501, [1.0]), (502, [1.0, None, 0.0, 0.0]), (503, [float("nan")] * 4), (504, [float("-inf")] * 4), (505, [1e9] * 4), (506, [0.0] * 4), (507, [-0.001] * 4)]
    # "v" and "cluster" are names that the operator uses itself.
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<float>, v string, cluster string")
    got = centroid_clusters(df, "vec_id", "embedding", length=4, clusters=7, rounds=3).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(clusters(rows, 4, 7, 3), key=repr)
    few = centroid_clusters(df.limit(2), "vec_id", "embedding", length=4, clusters=7, rounds=2).collect()
    assert sorted(r.distance for r in few) == [0, 0]
    assert centroid_clusters(df.limit(0), "vec_id", "embedding", length=4).count() == 0


TEXTS = [
    None, "", " \n\t\n", "one", "a\na\n\na\n b\n b\r\n b", "x " * 8 + "x", "é ü " * 20, "A b c d e f g h\na b c d e f g h\na b c d e f g h",
    " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i % 25}" for i in range(60)), "#tag | 100% <b> & $5 * 3\n" * 4, "long" * 600_000 + " b\n" + "long" * 600_000 + " b",
]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    n = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_statistics_match_python():
    assert text_statistics(pa.array(TEXTS))[0].tolist() == [counted(t) for t in TEXTS]


def test_quality_falls_with_symbols_and_repeats():
    rng = np.random.default_rng(0)
    x = rng.random((2000, len(FEATURES)))
    directions = np.array(list(FEATURES.values()))
    # More symbols go with label 1 here, which the constraint must not learn.
    labels = (x[:, 2] + x[:, 0] - x[:, 4] + rng.normal(0, 0.2, 2000) > 0.5).astype(int)
    trees = fit_trees(x, labels, directions)
    assert ((trees.scores(x) >= 0.5) == labels).mean() > 0.7
    for k in np.flatnonzero(directions):
        probe = x[:200].copy()
        before = np.ones(len(probe))
        for value in np.linspace(-0.1, 1.1, 60):
            probe[:, k] = value
            now = trees.scores(probe)
            assert (now <= before + 1e-12).all()
            before = now


def test_judged_texts_of_odd_tables(spark):
    labelled = spark.createDataFrame([(t, k % 2 if k else None) for k, t in enumerate(TEXTS)], "text string, label int")
    docs = spark.createDataFrame([(k, t, 5, "x") for k, t in enumerate(TEXTS * 2)], "doc_id long, text string, n_words int, kept string")
    for sample in (labelled, labelled.limit(0), labelled.where("label = 1")):
        rows = judged_texts(docs, train_rules(sample)).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS) * 2))
        for r in rows:
            n = counted(r.text)
            assert [r[c] for c in COUNTS] == n
            assert r.base_failed == (n[0] < 20 or 100 * n[4] > 30 * n[0]) and not (r.base_failed and r.kept)
    assert judged_texts(docs.limit(0), train_rules(labelled)).count() == 0


def test_trees_tell_held_out_documents_apart(data_dir):
    import duckdb

    folder = os.path.join(data_dir, "sf0.1")
    rows = duckdb.sql(f"SELECT text, quality FROM '{folder}/documents.parquet' JOIN '{folder}/labels.parquet' USING (doc_id) ORDER BY doc_id").to_arrow_table()
    x, labels = text_statistics(rows.column("text").combine_chunks())[1], rows.column("quality").to_numpy()
    held = np.arange(len(labels)) % 4 == 0
    right = (fit_trees(x[~held], labels[~held], np.array(list(FEATURES.values()))).scores(x[held]) >= 0.5) == labels[held]
    assert right[labels[held] == 1].mean() > 0.98 and right[labels[held] == 0].mean() > 0.95
