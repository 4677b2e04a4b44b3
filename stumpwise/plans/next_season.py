"""Forecast of a coming season from earlier seasons alone.

A player's seasons scatter around a level of the player's own, and the levels scatter around that of
all players. Both spreads are estimated from all earlier seasons (analysis of variance). The forecast is
the player's own mean, drawn towards the mean of all players: hardly for a player with many seasons,
more for one with few, and fully if players don't differ by more than chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpwise.functions.cells import EXACT
from stumpwise.plans.forecast import HOLDOUT_YEAR
from stumpwise.plans.profiles import player_year_profile
from stumpwise.sources.storage import job_folder

#: Fixed-point sums don't depend on the order of rows, so that every run gives the same forecast.
EXACT_SUM = "decimal(30,9)"


def _total(value: Column) -> Column:
    return F.sum(value.cast(EXACT_SUM)).cast("double")


def season_forecasts(values: DataFrame) -> DataFrame:
    """(player, predicted) from past seasons' (player, value); players without a value are left out."""
    own = values.where("value is not null").select("player", F.col("value").cast(EXACT).alias("value")).groupBy("player").agg(
        F.count("value").alias("seasons"), (F.sum("value").cast("double") / F.count("value")).alias("level"),
        F.sum(F.col("value") * F.col("value")).cast("double").alias("squares"))
    scatter = F.greatest(F.col("squares") - F.col("seasons") * F.col("level") ** 2, F.lit(0.0))
    players, repeats, within, levels, level_squares, shares = own.agg(
        F.count("level"), F.sum(F.col("seasons") - 1), _total(scatter), _total(F.col("level")),
        _total(F.col("level") ** 2), _total(1 / F.col("seasons"))).first()
    if not repeats:  # no player has two seasons, so chance can't be told from skill
        return own.select("player", F.col("level").alias("predicted"))
    centre, noise = levels / players, within / repeats
    skill = max(0.0, level_squares / players - centre ** 2 - noise * shares / players)
    weight = F.lit(skill) / (skill + F.lit(noise) / F.col("seasons")) if skill else F.lit(0.0)
    return own.select("player", (centre + (F.col("level") - centre) * weight).alias("predicted"))


def forecast_season(profile: DataFrame, season: int) -> DataFrame:
    """Forecast and actual means of ``season`` for every player with an earlier value of either measure."""
    past, actual = profile.where(F.col("season") < season), profile.where(F.col("season") == season)
    known = past.groupBy("player").agg(F.count("season").alias("past_seasons"))
    strike_rate, economy = (season_forecasts(past.select("player", F.col(f"mean_{name}").alias("value")))
                            .withColumnRenamed("predicted", f"predicted_{name}") for name in ("strike_rate", "economy"))
    actual = actual.select("player", F.col("mean_strike_rate").alias("actual_strike_rate"),
                           F.col("mean_economy").alias("actual_economy"))
    return (strike_rate.join(economy, "player", "full_outer").join(known, "player").join(actual, "player", "left")
            .select("player", "past_seasons", "predicted_strike_rate", "actual_strike_rate",
                    "predicted_economy", "actual_economy"))


def next_season_forecast(spark: SparkSession, tables_dir: str, season: int = HOLDOUT_YEAR) -> DataFrame:
    """Each player's strike rate and economy in ``season``, forecast from earlier seasons.

    The yearly means are written to the shared folder first, as they are read several times.
    """
    folder = job_folder(spark, "yearly-means")
    player_year_profile(spark, tables_dir).write.parquet(folder)
    return forecast_season(spark.read.parquet(folder), season)
