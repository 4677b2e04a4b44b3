"""A job's input tables, from Parquet or straight from the statistics site's CSV exports.

A folder of tables holds ``<name>.parquet``. A folder of exports holds the same tables as
they were downloaded: ``batting_innings`` and ``bowling_innings`` are folders with one CSV
file per player, ``match_results``, ``team_ranking`` and ``team_summary`` are CSV files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stumpwise.sources.exports import (read_innings_csv, read_results_csv, read_team_ranking_csv,
                                       read_team_summary_csv, with_match_reference)
from stumpwise.sources.storage import path_exists
from stumpwise.sources.tables import SCHEMAS, read_stored_table, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str, check: bool = False,
               keep_extra: bool = False) -> DataFrame:
    """One table under its declared columns: the Parquet table if there is one, else the exports.

    ``check`` and ``keep_extra`` are those of ``tables.read_stored_table``; the headers of
    exports are always checked. Results without a match reference get one from their cells.
    """
    folder, file = os.path.join(tables_dir, name), os.path.join(tables_dir, f"{name}.csv")
    exported = {"batting_innings": folder, "bowling_innings": folder, "match_results": file,
                "team_ranking": file, "team_summary": file}.get(name)
    if exported is None or path_exists(spark, table_path(tables_dir, name)) or not path_exists(spark, exported):
        return read_stored_table(spark, tables_dir, name, check, keep_extra)
    if name == "match_results":
        results = with_match_reference(read_results_csv(spark, file))
        return results if keep_extra else results.select(*SCHEMAS[name].names)
    if name == "team_ranking":
        return read_team_ranking_csv(spark, file)
    if name == "team_summary":
        return read_team_summary_csv(spark, file)
    return read_innings_csv(spark, folder, name.removesuffix("_innings"))
