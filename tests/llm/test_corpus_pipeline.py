"""The whole way from documents to packed sequences, with documents made up for the test among the given ones."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tablecheck.llm.decontamination import benchmark_leaks
from tablecheck.llm.ngram_join import near_duplicates


def test_every_stage_takes_effect_and_clean_documents_stay(spark, sf0001, scratch):
    docs, labels, benchmark = (spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in ("documents", "labels", "benchmark"))
    item = benchmark.where("size(split(text, ' ')) >= 8").orderBy("item_id").first().text
    first, second = docs.join(labels.where("toxic = 0"), "doc_id", "left_semi").where("n_chars > 500").orderBy("doc_id").select("doc_id", "text").head(2)
    made_up = [(10**9, first.text), (10**9 + 1, second.text.replace(" ", "\n", 1)), (10**9 + 2, f"{second.text[:200]} {item} {first.text[:200]}")]
    extra = spark.createDataFrame(made_up, "doc_id long, text string").withColumn("n_chars", F.length("text"))
    all_docs = docs.unionByName(extra, allowMissingColumns=True).select(*(F.col(c).cast(t) for c, t in docs.dtypes))
    for name, table in (("documents", all_docs), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(os.path.join(scratch, f"{name}.parquet"))

    pieces = corpus_pipeline.run(spark, scratch)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert not kept & {i for i, _ in made_up}
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    assert len(kept & toxic) <= 0.05 * len(toxic)

    copies = {r.doc_id for r in near_duplicates(all_docs).where("component_id != doc_id").collect()}
    leaks = {r.doc_id for r in benchmark_leaks(all_docs, benchmark).collect()}
    clean = {r.doc_id for r in labels.where("toxic = 0").join(docs, "doc_id", "left_semi").collect()} - copies - leaks
    assert len(clean - kept) <= 0.02 * len(clean)

    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).where("n != all")
    assert whole.isEmpty()
    full = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert full.where("n > 2048").isEmpty() and full.agg(F.avg("n")).first()[0] > 0.9 * 2048
