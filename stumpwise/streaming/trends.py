"""Streaming yearly trends that stay exact under late corrections.

Lines arrive in any order, some years late, and a later delivery of a
``(file_name, match_ref)`` replaces the earlier one. A streaming aggregate keeps the delivery
that counts per file and match in Spark's state store and emits the keys whose delivery
changed. A result table (``stumpwise.streaming.summaries``) holds the yearly means of each
title; a micro-batch renews those of the titles it changed, with the batch job's exact means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stumpwise.functions.cells import dash_zero_number, exact_mean
from stumpwise.functions.dates import year_from_date
from stumpwise.functions.names import title_from_file_name
from stumpwise.operators.latest import INNINGS_KEY, latest_values
from stumpwise.streaming.sources import run_to_end
from stumpwise.streaming.summaries import read_summaries, start_summaries

TREND = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("means", T.ArrayType(T.StructType([
        T.StructField("year", T.IntegerType()), T.StructField("mean", T.DoubleType())]))),
])


def _latest(deliveries: DataFrame) -> DataFrame:
    """Per file and match, the year and rate of the latest delivery."""
    return latest_values(deliveries, ["title", *INNINGS_KEY], "loaded_at", {"year": F.col("year"), "rate": F.col("rate")})


def counted_deliveries(stream: DataFrame, rate_column: str) -> DataFrame:
    """Per file and match, the year and rate of the latest delivery so far."""
    return _latest(stream.select(title_from_file_name("file_name").alias("title"), *INNINGS_KEY, "loaded_at",
                                 year_from_date("start_date").alias("year"), dash_zero_number(rate_column).alias("rate")))


def yearly_means(deliveries: DataFrame) -> DataFrame:
    """Each title with its mean rate per year; titles without a readable year have an empty list."""
    means = _latest(deliveries).groupBy("title", "year").agg(exact_mean(F.col("rate")).alias("mean"))
    return means.groupBy("title").agg(
        F.collect_list(F.when(F.col("year").isNotNull(), F.struct("year", "mean"))).alias("means"))


def start_trend(stream: DataFrame, rate_column: str, target: str, checkpoint: str,
                available_now: bool = True):
    """Start the streaming trend query; its result table is kept under ``target``."""
    return start_summaries(counted_deliveries(stream, rate_column), "title", yearly_means, target, checkpoint,
                           available_now)


def read_trend(spark: SparkSession, target: str, out_name: str) -> DataFrame:
    """The current trend: mean rate per title and year."""
    rows = read_summaries(spark, target, TREND, "title").select("title", F.explode("means").alias("entry"))
    return rows.select("title", "entry.year", F.col("entry.mean").alias(out_name))


def stream_trend(spark: SparkSession, stream: DataFrame, rate_column: str, out_name: str,
                 target: str, checkpoint: str) -> DataFrame:
    """Run the trend over everything the stream has now and return the result."""
    run_to_end(start_trend(stream, rate_column, target, checkpoint))
    return read_trend(spark, target, out_name)
