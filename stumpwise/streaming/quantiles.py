"""Quantiles of innings strike rates over any period, from stored sketches of single match days.

A result table (``stumpwise.streaming.summaries``) holds one quantile sketch for each match day.
A micro-batch renews the sketches of the days it has news about; a corrected date renews both the
old day and the new one. Asking for a period merges the sketches of its days and reads no innings,
so the periods need not be known beforehand and may overlap.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stumpwise.functions.cells import decimal_or_null, trimmed
from stumpwise.functions.dates import export_date
from stumpwise.operators.latest import INNINGS_KEY
from stumpwise.streaming.sources import run_to_end
from stumpwise.streaming.summaries import read_summaries, start_summaries

DAY_SKETCH = T.StructType([T.StructField("day", T.DateType()), T.StructField("sketch", T.BinaryType())])

#: Size of a sketch. At 800 a quantile's rank is off by about 0.4% of the values; up to so many values it is exact.
SKETCH_SIZE = 800


def rates_by_day(innings: DataFrame) -> DataFrame:
    """Per innings and each day it was ever dated to: the strike rate that counts there.

    That is the rate of the latest delivery on the day this delivery names, and null on days
    that an earlier delivery named.
    """
    value = F.struct(export_date("start_date").alias("day"), decimal_or_null(trimmed("sr")).cast("double").alias("rate"))
    latest = innings.groupBy(*INNINGS_KEY).agg(
        F.max("loaded_at").alias("loaded_at"), F.max_by(value, "loaded_at").alias("value"),
        F.collect_set(export_date("start_date")).alias("days"))
    return (latest.select(*INNINGS_KEY, "loaded_at", "value", F.explode("days").alias("day"))
            .select("day", *INNINGS_KEY, "loaded_at", F.when(F.col("value.day") == F.col("day"), F.col("value.rate")).alias("rate")))


def day_sketches(rates: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per day over its innings' latest rates; an empty one if none is left."""
    latest = rates.groupBy("day", *INNINGS_KEY).agg(F.max_by("rate", "loaded_at").alias("rate"))
    return latest.groupBy("day").agg(F.kll_sketch_agg_double("rate", F.lit(size)).alias("sketch"))


def start_day_sketches(stream: DataFrame, target: str, checkpoint: str, size: int = SKETCH_SIZE, available_now: bool = True):
    """Start keeping the sketches of a stream of batting lines under ``target``."""
    return start_summaries(rates_by_day(stream), "day", partial(day_sketches, size=size), target, checkpoint, available_now)


def read_quantiles(spark: SparkSession, target: str, periods: Column, size: int = SKETCH_SIZE) -> DataFrame:
    """Innings with a strike rate, their median and 90th percentile, for each period that has any.

    ``periods`` gives the names of all periods that the column ``day`` belongs to, as an array.
    """
    days = read_summaries(spark, target, DAY_SKETCH, "day").where(F.kll_sketch_get_n_double("sketch") > 0)
    merged = (days.select(F.explode(periods).alias("period"), "sketch")
              .groupBy("period").agg(F.kll_merge_agg_double("sketch", F.lit(size)).alias("sketch")))
    return merged.select("period", F.kll_sketch_get_n_double("sketch").alias("innings"),
                         F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("p50_strike_rate"),
                         F.kll_sketch_get_quantile_double("sketch", F.lit(0.9)).alias("p90_strike_rate"))


def calendar_periods() -> Column:
    """The decade, year and quarter of ``day``: ``2010s``, ``2016`` and ``2016-Q3``."""
    year = F.year("day")
    return F.array(F.concat((year - year % 10).cast("string"), F.lit("s")), year.cast("string"),
                   F.concat(year.cast("string"), F.lit("-Q"), F.quarter("day").cast("string")))


def stream_quantiles(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Take in everything the stream has now and return the quantiles of every decade, year and quarter."""
    run_to_end(start_day_sketches(stream, target, checkpoint))
    return read_quantiles(spark, target, calendar_periods())
