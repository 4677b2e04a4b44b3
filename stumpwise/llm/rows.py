"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpwise.sources.storage import shared_root
from stumpwise.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table with all the columns it has."""
    return spark.read.parquet(table_path(tables_dir, name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write the rows to the session's shared checkpoint folder and go on from there.

    Later steps then read files that survive the loss of any executor, and a loop's plan
    does not grow with its rounds.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint()


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays."""
    return F.translate(text, UPPER, UPPER.lower())


def text_hash(text: Column) -> Column:
    """With the document's id, names a row whatever its other columns hold."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and text hash are in ``kept`` (doc_id, text_hash)."""
    ids = kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_hash"))
    same = (docs["doc_id"].eqNullSafe(ids["_kept_id"])
            & (text_hash(docs["text"]) == ids["_kept_hash"]))
    return docs.join(ids, same, "left_semi")
