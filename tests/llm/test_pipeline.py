"""The stages of the corpus pipeline, each on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from stumpwise.llm import decontamination, near_copies, personal_data, quality
from stumpwise.llm.rows import cut_lineage


def test_every_stage_takes_effect(spark, corpus, scratch_dir):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").withColumn("spans", F.lit("kept as it is"))
    columns, sizes, left = docs.columns, [docs.count()], {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus).write.parquet(f"{scratch_dir}/{name}")
        docs = left[name] = spark.read.parquet(f"{scratch_dir}/{name}")
        if name != "packing":
            assert docs.columns == columns
            sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.6 * sizes[0]
    assert cut_lineage(quality.measured(left["quality rules"])).where(quality.base_failed()).count() == 0
    groups = near_copies.near_copy_groups(left["near copies"])
    assert groups.select("component_id").distinct().count() == groups.count()
    benchmark = spark.read.parquet(f"{corpus}/benchmark.parquet")
    clean = decontamination.find_benchmark_text(left["benchmark decontamination"], benchmark)
    assert clean.where("n_hit > 0").count() == 0
    found = left["personal data"].select(F.size(personal_data.typed_spans(F.coalesce("text", F.lit("")))).alias("n"))
    assert found.agg(F.sum("n")).first()[0] == 0
    assert left["personal data"].where("spans != 'kept as it is'").count() == 0
    pieces = left["packing"].groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert pieces.count() == left["personal data"].select("doc_id").distinct().count()
