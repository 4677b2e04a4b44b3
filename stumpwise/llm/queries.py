"""The corpus operators over the stored tables, with the settings used in production.

Every job takes the session and the folder of the tables, works on a whole table and
returns one row per document, page, conversation or piece, with digests in place of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpwise.llm import (addresses, chat, decontamination, language, language_model, near_copies, packing,
                           page_text, personal_data, quality, repeats, search, shared_shingles)
from stumpwise.llm.rows import read

#: Which parts of the crawl are wanted: a host with the start of a path, and the decision.
CRAWL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _held_out(folds: int) -> Column:
    """Fold 1 of ``folds`` by a checksum of the document's id: never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages to use: host, path, deciding rule and verdict per page."""
    return addresses.judge_pages(read(spark, tables_dir, "pages"), CRAWL_RULES)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats test items, and which ones."""
    found = decontamination.find_benchmark_text(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    found = page_text.extract_pages(read(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what its training examples say and teach, as digests."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chat.read_back(chat.reply_examples(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("taught").cast("long").alias("loss_chars"), F.sha2("taught", 256).alias("loss_sha256"), "formatted_chars")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    model = language.learn(docs.where(~_held_out(3)))
    found = language.identify(docs, model)
    return found.select("doc_id", _held_out(3).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into pieces of training sequences, with a checksum of each piece's tokens."""
    return (packing.pack(read(spark, tables_dir, "documents"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                    "offset", "context_size", "step"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under word counts alone and under the pair model."""
    docs = read(spark, tables_dir, "documents")
    model = language_model.learn(docs.where(~_held_out(5)))
    return language_model.score(docs, model).select(
        "doc_id", _held_out(5).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document that its near copies reach."""
    return near_copies.near_copy_groups(read(spark, tables_dir, "documents")).drop("text_hash")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality.judge(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")).drop("text_hash")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = personal_data.find_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = list(personal_data.PATTERNS)
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *chosen: F.filter("spans", lambda s: s["kind"].isin(*chosen))
    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
                        F.sha2(as_text(of(*kinds)), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: its looping passages, the longest one, and what is left without the repeats."""
    found = repeats.find_repeats(docs, least_words=12)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"), "longest.length",
        "longest.period", F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def documents_sharing_shingles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shingles every document has, and the smallest document that similar ones reach."""
    docs = read(spark, tables_dir, "documents")
    return shared_shingles.similar_groups(docs, shingle_words=4, percent=85).drop("text_hash")


def documents_for_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each test item in its words."""
    return search.rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), most=10)
