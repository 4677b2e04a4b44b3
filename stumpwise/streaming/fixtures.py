"""Settle scheduled matches with their results while both arrive as streams.

Fixtures and results are joined on the match day and the two teams. The day is the event
time: once both streams are past it, Spark drops a fixture from the join's state and
reports it as overdue if no result came. What the join reports goes to a keyed target
(``stumpwise.operators.merge``), where every fixture is entered as soon as it is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stumpwise.functions.cells import trimmed
from stumpwise.functions.dates import export_date
from stumpwise.operators.merge import read_all, write_micro_batch
from stumpwise.streaming.sources import run_to_end

SETTLED = T.StructType([
    T.StructField("fixture_id", T.LongType()), T.StructField("match_date", T.DateType()),
    T.StructField("match_ref", T.StringType()), T.StructField("outcome", T.StringType()),
    T.StructField("winner", T.StringType()), T.StructField("state", T.StringType()),
])


def _pair(one: Column, other: Column) -> Column:
    """Both teams in one order, however they are listed and written; null if either is missing."""
    return F.when(one.isNotNull() & other.isNotNull(),
                  F.array_sort(F.array(F.lower(trimmed(one)), F.lower(trimmed(other)))))


def settled_fixtures(fixtures: DataFrame, results: DataFrame, patience: str = "1 day") -> DataFrame:
    """What becomes of each fixture, as a stream: rows in the states scheduled, settled and overdue.

    ``fixtures`` has fixture_id, match_date (text), team_1 and team_2, ``results`` are typed
    results. Each stream brings its rows roughly in order of the match day; one that comes
    more than ``patience`` after a later day may be too late to be matched.
    """
    day = export_date(trimmed("match_date"))
    known = fixtures.select("fixture_id", day.alias("match_date"), _pair(F.col("team_1"), F.col("team_2")).alias("teams"))
    waiting = (known.where("match_date is not null and teams is not null")
               .withColumn("day", F.col("match_date").cast("timestamp")).withWatermark("day", patience))
    played = (results.where("match_date is not null")
              .select(F.col("match_date").cast("timestamp").alias("day_played"),
                      _pair(F.col("team_1"), F.col("team_2")).alias("teams_played"), "match_ref", "outcome", "winner")
              .withWatermark("day_played", patience))
    joined = waiting.join(played, F.expr("day = day_played and teams = teams_played"), "left_outer")
    state = F.when(F.col("match_ref").isNull(), "overdue").otherwise("settled")
    entered = known.select("fixture_id", "match_date", *(F.lit(None).cast("string").alias(c) for c in SETTLED.names[2:5]),
                           F.lit("scheduled").alias("state"))
    return joined.select(*SETTLED.names[:5], state.alias("state")).union(entered)


def start_settling(fixtures: DataFrame, results: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start the query that keeps ``target`` current; its state survives restarts in ``checkpoint``."""
    def store(batch: DataFrame, epoch: int) -> None:
        write_micro_batch(target, batch, epoch)

    writer = (settled_fixtures(fixtures, results).writeStream.outputMode("append").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_settled(spark: SparkSession, target: str) -> DataFrame:
    """Every fixture once, with the result that belongs to it and its state so far.

    Of several results the one whose match reference comes first counts. The result's
    columns are null while a fixture is scheduled or overdue.
    """
    result = F.min(F.when(F.col("match_ref").isNotNull(), F.struct("match_ref", "outcome", "winner"))).alias("result")
    state = (F.when(F.max(F.col("state") == "settled"), "settled").when(F.max(F.col("state") == "overdue"), "overdue")
             .otherwise("scheduled"))
    return (read_all(spark, target, SETTLED).groupBy("fixture_id")
            .agg(F.max("match_date").alias("match_date"), result, state.alias("state"))
            .select("fixture_id", "match_date", "result.*", "state"))


def settle_fixtures(spark: SparkSession, fixtures: DataFrame, results: DataFrame, target: str,
                    checkpoint: str) -> DataFrame:
    """Settle what both streams have now and return every fixture seen so far."""
    run_to_end(start_settling(fixtures, results, target, checkpoint))
    return read_settled(spark, target)
