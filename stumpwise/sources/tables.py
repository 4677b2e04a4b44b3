"""Declared schemas of the project's tables and readers for them.

Every table is read with a fixed schema, never inferred: innings cells stay text
exactly as exported and jobs convert them explicitly. Reading by name through
these helpers keeps column pruning and filter push-down into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

BATTING_INNINGS = T.StructType([
    T.StructField("file_name", S), T.StructField("seq", T.IntegerType()),
    T.StructField("runs", S), T.StructField("mins", S), T.StructField("bf", S),
    T.StructField("fours", S), T.StructField("sixes", S), T.StructField("sr", S),
    T.StructField("pos", S), T.StructField("dismissal", S), T.StructField("inns", S),
    T.StructField("unnamed_9", S), T.StructField("opposition", S), T.StructField("ground", S),
    T.StructField("start_date", S), T.StructField("match_ref", S),
    T.StructField("loaded_at", T.TimestampType()),
])

BOWLING_INNINGS = T.StructType([
    T.StructField("file_name", S), T.StructField("seq", T.IntegerType()),
    T.StructField("overs", S), T.StructField("mdns", S), T.StructField("runs", S),
    T.StructField("wkts", S), T.StructField("econ", S), T.StructField("pos", S),
    T.StructField("inns", S), T.StructField("unnamed_7", S), T.StructField("opposition", S),
    T.StructField("ground", S), T.StructField("start_date", S), T.StructField("match_ref", S),
    T.StructField("loaded_at", T.TimestampType()),
])

MATCH_RESULTS = T.StructType([
    T.StructField("team_1", S), T.StructField("team_2", S), T.StructField("winner", S),
    T.StructField("margin", S), T.StructField("ground", S), T.StructField("match_date", S),
    T.StructField("match_ref", S),
])

TEAM_RANKING = T.StructType([
    T.StructField("team_ranking", T.IntegerType()), T.StructField("team_name", S),
    T.StructField("rating", T.IntegerType()),
])

RANKING_HISTORY = T.StructType([
    T.StructField("published_at", T.TimestampType()), T.StructField("team_name", S),
    T.StructField("position", T.IntegerType()), T.StructField("rating", T.IntegerType()),
])

TEAM_SUMMARY = T.StructType([
    T.StructField("team_name", S), T.StructField("team_ranking", T.IntegerType()),
    T.StructField("titles", T.IntegerType()), T.StructField("win_percentage_odi", T.DoubleType()),
    T.StructField("wc_matches", T.IntegerType()), T.StructField("wc_match_won", T.IntegerType()),
    T.StructField("win_percent_wc", T.DoubleType()), T.StructField("wc_match_loss", T.IntegerType()),
    T.StructField("loss_percent_wc", T.DoubleType()), T.StructField("tied", T.IntegerType()),
    T.StructField("no_result", T.IntegerType()), T.StructField("world_cup_winner", S),
    T.StructField("recent_points", T.IntegerType()), T.StructField("rating", T.IntegerType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", S),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
    T.StructField("html", S),
])

SCHEMAS = {
    "batting_innings": BATTING_INNINGS,
    "bowling_innings": BOWLING_INNINGS,
    "match_results": MATCH_RESULTS,
    "team_ranking": TEAM_RANKING,
    "team_summary": TEAM_SUMMARY,
    "ranking_history": RANKING_HISTORY,
    "squad_pages": PAGES,
    "innings_pages": PAGES,
}


class SchemaMismatch(ValueError):
    """A stored table's columns differ from the declared layout."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_stored_table(spark: SparkSession, tables_dir: str, name: str, check: bool = False,
                      keep_extra: bool = False) -> DataFrame:
    """Read one stored table under its declared schema.

    With ``check`` the column names of all its files are compared with the declaration
    first (a read of footers only), so a re-exported file with moved or renamed columns
    fails loudly instead of giving NULLs. ``keep_extra`` allows further columns and
    returns them after the declared ones.
    """
    schema = SCHEMAS[name]
    path = table_path(tables_dir, name)
    if check or keep_extra:
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
        extra = [f for f in found.fields if f.name not in schema.names] if keep_extra else []
        check_columns(T.StructType([f for f in found.fields if f not in extra]), schema, path)
        schema = T.StructType([*schema.fields, *extra])
    return spark.read.schema(schema).parquet(path)


def check_columns(found: T.StructType, declared: T.StructType, where: str) -> None:
    if found.names != declared.names:
        raise SchemaMismatch(f"{where}: columns {found.names} differ from the declared {declared.names}")
