"""Players who stay away from matches for long, watched while innings lines arrive.

A result table (``stumpwise.streaming.summaries``) holds each player's latest match day and
absences between match days. Whether a player is absent right now depends on how far the others have
played on, so that is decided when the table is read: an absence shows as soon as any line of a later
match has arrived, and closes, shrinks or splits when a line of the player's own comes in.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stumpwise.functions.dates import export_date
from stumpwise.functions.names import player_from_file_name
from stumpwise.streaming.sources import run_to_end
from stumpwise.streaming.summaries import read_summaries, start_summaries

PRESENCE = T.StructType([
    T.StructField("player", T.StringType()), T.StructField("last_day", T.DateType()),
    T.StructField("absences", T.ArrayType(T.StructType([
        T.StructField("last_played", T.DateType()), T.StructField("returned_on", T.DateType())]))),
])


def played_spans(innings: DataFrame, threshold: int) -> DataFrame:
    """First and last match day of each player in every stretch of ``threshold + 1`` calendar days.

    Days of one stretch are never more than ``threshold`` apart, so the days between its first and last
    tell nothing about absences. Lines without a player or a readable date are left out.
    """
    days = innings.select(player_from_file_name("file_name").alias("player"), export_date("start_date").alias("day"))
    stretch = F.floor(F.unix_date("day") / F.lit(threshold + 1))
    return (days.groupBy("player", stretch.alias("stretch"))
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .where("player is not null and first_day is not null").drop("stretch"))


def presence(spans: DataFrame, threshold: int) -> DataFrame:
    """Per player, the latest match day and the gaps of more than ``threshold`` days before it.

    Spans may overlap or repeat, as late lines and repeated deliveries make them do.
    """
    earlier = Window.partitionBy("player").orderBy("first_day").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.when(F.date_diff("first_day", "before") > threshold,
                 F.struct(F.col("before").alias("last_played"), F.col("first_day").alias("returned_on")))
    return (spans.withColumn("before", F.max("last_day").over(earlier)).groupBy("player")
            .agg(F.max("last_day").alias("last_day"), F.collect_list(gap).alias("absences")))


def start_absences(stream: DataFrame, target: str, checkpoint: str, threshold: int = 365, available_now: bool = True):
    """Start watching a stream of innings lines; the result table is kept under ``target``."""
    return start_summaries(stream.select("file_name", "start_date"), "player", partial(presence, threshold=threshold),
                           target, checkpoint, available_now, condense=partial(played_spans, threshold=threshold))


def read_absences(spark: SparkSession, target: str, threshold: int = 365) -> DataFrame:
    """Every absence so far; ``returned_on`` is null while the player is still away.

    ``days_out`` of an open absence runs to the latest match day of all players. ``threshold``
    must be the one that the stream was started with.
    """
    players = read_summaries(spark, target, PRESENCE, "player")
    today = players.agg(F.max("last_day")).first()[0]
    still_out = F.array(F.struct(F.col("last_day").alias("last_played"), F.lit(None).cast("date").alias("returned_on")))
    everything = F.when(F.date_diff(F.lit(today).cast("date"), "last_day") > threshold,
                        F.concat("absences", still_out)).otherwise(F.col("absences"))
    rows = players.select("player", F.explode(everything).alias("absence")).select("player", "absence.*")
    until = F.coalesce("returned_on", F.lit(today).cast("date"))
    return rows.withColumn("days_out", F.date_diff(until, "last_played"))


def stream_absences(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str,
                    threshold: int = 365) -> DataFrame:
    """Take in everything the stream has now and return the absences."""
    run_to_end(start_absences(stream, target, checkpoint, threshold))
    return read_absences(spark, target, threshold)
