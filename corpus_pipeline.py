"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the session, the documents that the stage before it left, and the folder
of the stored tables. ``run`` writes every stage's result as Parquet to the session's
shared folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpwise.llm import decontamination, near_copies, packing, personal_data, quality
from stumpwise.llm.rows import keep_rows, read
from stumpwise.sources.storage import job_folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_rows(docs, quality.judge(docs, read(spark, tables_dir, "labels")).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    kept = keep_rows(docs, near_copies.one_of_each_group(docs, near_copies.near_copy_groups(docs)))
    return kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the test items."""
    found = decontamination.find_benchmark_text(docs, read(spark, tables_dir, "benchmark"))
    return keep_rows(docs, found.where("n_hit = 0"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced in their texts."""
    return personal_data.sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; the packed pieces."""
    folder = job_folder(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
