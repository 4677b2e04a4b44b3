"""Batch upserts: merge arriving innings lines into a target keyed by file and match.

The target holds, per ``(file_name, match_ref)``, the delivery with the greatest
``loaded_at``, every column as delivered. Batches may come in any split and any
order and may be rerun; see ``stumpwise.operators.merge`` for how they are kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stumpwise.operators.latest import INNINGS_KEY
from stumpwise.operators.merge import read_latest, write_batch
from stumpwise.sources.tables import BATTING_INNINGS, BOWLING_INNINGS

# Column order of the upsert targets: key first, then the rest as delivered.
BATTING_TARGET_COLUMNS = ("file_name", "match_ref", "seq", "runs", "mins", "bf", "fours", "sixes",
                          "sr", "pos", "dismissal", "inns", "unnamed_9", "opposition", "ground",
                          "start_date", "loaded_at")
BOWLING_TARGET_COLUMNS = ("file_name", "match_ref", "seq", "overs", "mdns", "runs", "wkts", "econ",
                          "pos", "inns", "unnamed_7", "opposition", "ground", "start_date",
                          "loaded_at")


def _layout(kind: str):
    if kind == "batting":
        return BATTING_INNINGS, BATTING_TARGET_COLUMNS
    return BOWLING_INNINGS, BOWLING_TARGET_COLUMNS


def upsert_innings(spark: SparkSession, target: str, batches: Iterable[tuple[str, DataFrame]],
                   kind: str = "batting") -> None:
    """Merge ``(batch_id, rows)`` batches into the target; a batch that an earlier run completed is skipped."""
    schema, _ = _layout(kind)
    for batch_id, rows in batches:
        write_batch(target, rows.select(*schema.names), batch_id, INNINGS_KEY, "loaded_at")


def read_innings_target(spark: SparkSession, target: str, kind: str = "batting") -> DataFrame:
    """The target's current rows in the upsert column order."""
    schema, columns = _layout(kind)
    return read_latest(spark, target, schema, INNINGS_KEY, "loaded_at").select(*columns)
