"""Readers for the statistics site's CSV exports.

Innings come as one CSV file per player and discipline (``<Player>_batting.csv``)
in a folder. The whole folder is one scan under a fixed all-text schema: no
schema inference, every file's header is checked against the expected export
header, and each row is tagged with its file's name and modification time (the
time the delivery landed, used as ``loaded_at``). The result has the same columns
as the stored innings tables, so every job accepts either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stumpwise.functions.cells import trimmed
from stumpwise.functions.names import decoded_file_name
from stumpwise.sources.tables import MATCH_RESULTS, TEAM_RANKING, TEAM_SUMMARY

# Export headers of the innings files, in file order, and the column each becomes.
BATTING_HEADER = (
    ("", "seq"), ("Runs", "runs"), ("Mins", "mins"), ("BF", "bf"), ("4s", "fours"),
    ("6s", "sixes"), ("SR", "sr"), ("Pos", "pos"), ("Dismissal", "dismissal"),
    ("Inns", "inns"), ("Unnamed: 9", "unnamed_9"), ("Opposition", "opposition"),
    ("Ground", "ground"), ("Start Date", "start_date"), ("Unnamed: 13", "match_ref"),
)
BOWLING_HEADER = (
    ("", "seq"), ("Overs", "overs"), ("Mdns", "mdns"), ("Runs", "runs"), ("Wkts", "wkts"),
    ("Econ", "econ"), ("Pos", "pos"), ("Inns", "inns"), ("Unnamed: 7", "unnamed_7"),
    ("Opposition", "opposition"), ("Ground", "ground"), ("Start Date", "start_date"),
    ("Unnamed: 11", "match_ref"),
)


def _header_schema(header) -> T.StructType:
    return T.StructType([T.StructField(raw, T.StringType()) for raw, _ in header])


def read_innings_csv(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Every ``*.csv`` innings file of a folder as one DataFrame, checked and tagged.

    A file whose header differs from the export header fails the read (Spark
    compares each file's header with the declared schema). ``loaded_at`` is the
    file's modification time. Quotes and line breaks inside quoted cells survive.
    """
    header = BATTING_HEADER if kind == "batting" else BOWLING_HEADER
    raw = (spark.read.schema(_header_schema(header))
           .option("header", "true")
           .option("enforceSchema", "false")
           .option("pathGlobFilter", "*.csv")
           .option("multiLine", "true")
           .option("escape", '"')
           .option("mode", "FAILFAST")
           .csv(folder))
    cols = [F.col(f"`{raw.columns[i]}`").alias(name) for i, (_, name) in enumerate(header)]
    out = raw.select(decoded_file_name(F.col("_metadata.file_name")).alias("file_name"), *cols,
                     F.col("_metadata.file_modification_time").alias("loaded_at"))
    names = ["file_name", "seq"] + [n for _, n in header[1:]] + ["loaded_at"]
    return out.withColumn("seq", F.col("seq").try_cast("int")).select(*names)


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Match results with every column as text (no inference); extra columns are kept.

    Columns are found by name in any order and letter case. The date column may be called
    ``Date``, and the match reference may be missing (it is then NULL). Any further
    columns follow unchanged. Line breaks inside quoted cells survive.
    """
    raw = (spark.read.option("header", "true").option("inferSchema", "false").option("multiLine", "true")
           .option("escape", '"').csv(path))
    by_lower = {c.lower(): c for c in raw.columns}
    names = {f.name: by_lower.get(f.name) for f in MATCH_RESULTS.fields}
    names["match_date"] = names["match_date"] or by_lower.get("date")
    missing = [name for name, column in names.items() if column is None and name != "match_ref"]
    if missing:
        raise ValueError(f"{path}: missing result columns {missing}")
    known = [(F.col(f"`{column}`") if column else F.lit(None).cast("string")).alias(name)
             for name, column in names.items()]
    extra = [F.col(f"`{c}`") for c in raw.columns if c not in names.values()]
    return raw.select(*known, *extra)


def with_match_reference(results: DataFrame) -> DataFrame:
    """Results whose missing match references are digests of the line's other declared cells.

    White space around cells makes no difference, so lines that repeat a match agree.
    """
    cells = [F.nullif(trimmed(c), F.lit("")).alias(c) for c in MATCH_RESULTS.names if c != "match_ref"]
    digest = F.sha2(F.to_json(F.struct(*cells), {"ignoreNullFields": "false"}), 256)
    return results.withColumn("match_ref", F.coalesce("match_ref", digest))


def _read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", "true").option("enforceSchema", "false")
            .option("mode", "FAILFAST").csv(path))


def read_team_ranking_csv(spark: SparkSession, path: str) -> DataFrame:
    """Team ranking file under its declared schema (header names checked)."""
    return _read_declared(spark, path, TEAM_RANKING)


def read_team_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Team summary file under its declared schema (header names checked)."""
    return _read_declared(spark, path, TEAM_SUMMARY)
