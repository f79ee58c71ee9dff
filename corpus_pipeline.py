"""From raw documents to packed training sequences.

Stages, in order: drop toxic documents, keep one of each group of near
duplicates, drop documents that hold benchmark items, replace personal data by
pseudonyms, pack the rest. Each stage's result is written as Parquet under the
session's shared folder and read by the next, so a lost executor costs a task
of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.decontamination import without_leaks
from tablecheck.llm.jobs import pseudonym_key, toxicity_model
from tablecheck.llm.ngram_join import near_duplicates
from tablecheck.llm.packing import pack_documents
from tablecheck.llm.pseudonyms import pseudonymise_documents
from tablecheck.llm.toxicity import toxicity_scores
from tablecheck.sources.storage import new_output_dir, write_and_read
from tablecheck.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    return toxicity_scores(docs, toxicity_model(spark, sf_dir, docs)).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Of rows that share a doc_id one stays; rows without a doc_id all stay.
    """
    groups = near_duplicates(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n"))
    groups = write_and_read(groups.where("component_id != doc_id OR n > 1"), new_output_dir(spark, "duplicate-ids"))
    rest = docs.join(groups.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("component_id = doc_id").select("doc_id")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, load_table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data; n_chars follows the text where it changed."""
    new = pseudonymise_documents(docs, pseudonym_key(spark))
    return new.withColumn("n_chars", F.when(F.size("pii_kinds") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all tokens in sequences of 2,048 ids; the tokenizer is in the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``sf_dir/documents.parquet``; returns the packed pieces."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), new_output_dir(spark, f"corpus-{name}"))
    return docs
