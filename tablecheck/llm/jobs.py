"""The operators applied to whole tables: each job takes (spark, folder) and reads ``folder/<table>.parquet``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.decontamination import benchmark_leaks
from tablecheck.llm.centroids import centroid_clusters
from tablecheck.llm.katz import katz_scores
from tablecheck.llm.merkle import folded, inclusion_proofs, merkle_manifest, proof_digest, row_digest
from tablecheck.llm.ngram_join import near_duplicates
from tablecheck.llm.packing import pack_documents
from tablecheck.llm.pseudonyms import pseudonymise_documents
from tablecheck.llm.quality import ROWS as QUALITY_ROWS
from tablecheck.llm.quality import quality_scores, train_quality
from tablecheck.llm.quality_rules import COUNTS, judged_texts, train_rules
from tablecheck.llm.quality_rules import ROWS as RULE_ROWS
from tablecheck.llm.toxicity import ROWS as TOXICITY_ROWS
from tablecheck.llm.toxicity import ToxicityModel, toxicity_scores, train_toxicity
from tablecheck.llm.url_rules import UrlRule, judge_urls
from tablecheck.llm.vector_links import linked_vectors
from tablecheck.llm.warc import archive_pages, read_archives
from tablecheck.sources.storage import stored
from tablecheck.sources.tables import load_table

URL_RULES = [
    UrlRule(True, "org", "/"),
    UrlRule(False, "example.org", "/es/"),
    UrlRule(False, "example.org", "/en/1"),
    UrlRule(True, "com", "/fr/"),
    UrlRule(False, "com", "/de/"),
]


def _held_out(parts: int, rest: int) -> Column:
    """Rows that no classifier learns from: a fixed share by the checksum of the doc_id, and rows without one."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == rest, F.lit(True))


def labelled_sample(spark: SparkSession, folder: str, docs: DataFrame, label: str, held_out: Column, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, chosen by a hash of the doc_id; held-out rows are left out.

    A document with several labels takes the largest.
    """
    labels = load_table(spark, folder, "labels").where(F.col(label).isNotNull() & ~held_out).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> ToxicityModel:
    return train_toxicity(labelled_sample(spark, folder, docs, "toxic", _held_out(5, 0), TOXICITY_ROWS))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document: doc_id, held_out (not learnt from), score, predicted (1 from 0.5)."""
    docs = load_table(spark, folder, "documents")
    scores = toxicity_scores(docs.select("doc_id", "text"), toxicity_model(spark, folder, docs))
    return scores.select("doc_id", _held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule; pages under no rule are allowed."""
    return judge_urls(load_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors with equal labels: vec_id, n_links, component_id, kept (one of each component)."""
    found = linked_vectors(load_table(spark, folder, "embeddings"), cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2,048 ids; the tokenizer is in the folder TOKENIZER_DIR."""
    return pack_documents(load_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out (not learnt from), score, predicted (1 from 0.7)."""
    docs = load_table(spark, folder, "documents")
    model = train_quality(labelled_sample(spark, folder, docs, "quality", _held_out(4, 2), QUALITY_ROWS))
    scores = quality_scores(docs.select("doc_id", "text"), model)
    return scores.select("doc_id", _held_out(4, 2).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.7).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files and list what the archives hold, a row for each page."""
    records = read_archives(spark, archive_pages(load_table(spark, folder, "pages")))
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    return records.select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def pseudonym_key(spark: SparkSession) -> str:
    """The setting ``spark.tablecheck.pseudonymKey``; without it a new secret, which links values within one run only."""
    return spark.conf.get("spark.tablecheck.pseudonymKey", None) or secrets.token_hex(32)


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms: doc_id, text, pii_kinds."""
    return pseudonymise_documents(load_table(spark, folder, "documents").select("doc_id", "text"), pseudonym_key(spark))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a shingle similarity of 0.8 or more: doc_id, n_shingles, component_id."""
    return near_duplicates(load_table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, first_word, n_words, similarity."""
    return benchmark_leaks(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a backoff model learnt from nine tenths of them."""
    learnt = "pmod(crc32(cast(doc_id as string)), 10) != 0"
    scores = katz_scores(load_table(spark, folder, "documents"), learnt)
    return scores.select("doc_id", F.coalesce(~F.expr(learnt), F.lit(True)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proof that each document is part of the corpus, and whether it still holds for a changed copy.

    Every fifth document (by the checksum of its doc_id) is changed: its A-Z
    are lower-cased. ``folded_root`` follows from the changed or original leaf
    and the original siblings; ``verified`` says if it is the corpus's root.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, row_digest([*fields, lower]))
    docs = load_table(spark, folder, "documents")
    leaves = stored(docs.select("doc_id", "source", row_digest([*fields, F.col("text")]).alias("leaf"), changed.alias("changed")))
    proofs = inclusion_proofs(merkle_manifest(leaves, "source", ["doc_id"], "leaf"))
    return proofs.select(
        "row.doc_id", "row.leaf", "subroot", "root", proof_digest(F.col("siblings")).alias("proof_sha256"),
        folded(F.coalesce("row.changed", "row.leaf"), F.col("siblings")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of 64 components after five rounds: vec_id, cluster, distance, inertias and centroid digest."""
    return centroid_clusters(load_table(spark, folder, "embeddings"), "vec_id", "embedding").withColumnRenamed("id", "vec_id")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether it is kept: doc_id, counts, base_failed, kept, quality."""
    docs = load_table(spark, folder, "documents")
    trees = train_rules(labelled_sample(spark, folder, docs, "quality", F.lit(False), RULE_ROWS))
    return judged_texts(docs.select("doc_id", "text"), trees).select("doc_id", *COUNTS, "base_failed", "kept", "quality")
