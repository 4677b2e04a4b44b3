"""Keep only the latest delivery of each keyed record.

Innings lines are delivered more than once: identical repeats, and later
corrections with a later ``loaded_at``. Every job that reads innings first reduces
them to one row per ``(file_name, match_ref)``.

Two forms are offered:

* ``latest_values`` keeps only the listed (cleaned, fixed-width) values of the
  latest delivery. It is a plain hash aggregate with ``max_by``, so Spark combines
  map-side before the shuffle and never sorts. Use it for aggregating jobs.
* ``latest_rows`` keeps whole rows. It ranks deliveries within each key with a
  window and keeps the first; Spark limits each key's group before the shuffle.

Keys are fine-grained (one match of one file), so neither form concentrates a hot
player or file in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INNINGS_KEY = ("file_name", "match_ref")


def latest_values(df: DataFrame, keys: Sequence[str], order: str,
                  values: Mapping[str, Column]) -> DataFrame:
    """One row per key with each value taken from the row of greatest ``order``.

    Rows that tie on ``order`` must be copies of each other (the innings tables
    promise this), so any of them gives the same values.
    """
    aggs = [F.max_by(expr, F.col(order)).alias(name) for name, expr in values.items()]
    return df.groupBy(*keys).agg(F.max(order).alias(order), *aggs)


def latest_rows(df: DataFrame, keys: Sequence[str], order: str,
                tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Whole rows: the row with the greatest ``order`` per key (then greatest tie breakers)."""
    w = Window.partitionBy(*keys).orderBy(
        F.col(order).desc(), *[F.col(c).desc() for c in tie_breakers])
    return (df.withColumn("__rank", F.row_number().over(w))
              .where(F.col("__rank") == 1)
              .drop("__rank"))
