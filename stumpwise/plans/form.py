"""Players' form over their careers: lasting changes of level, and matches won against matches lost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpwise.functions.cells import dash_zero_number, exact_mean
from stumpwise.functions.names import opposition_name, player_from_file_name
from stumpwise.operators.latest import INNINGS_KEY, latest_values
from stumpwise.plans.ingest import classify_results
from stumpwise.plans.profiles import yearly_batting_profile, yearly_bowling_profile
from stumpwise.sources.inputs import read_table

#: Costs that differ by less than this share of the series' spread count as equal.
ROUNDING = 1e-9


def level_starts(values: np.ndarray) -> list[int]:
    """Where new levels start in a series, by the cheapest split into runs of two or more values.

    A split costs the squared distances from each run's mean, and for each run 2 ln(n) times the
    noise, which is half the mean squared step between neighbours. Of equally cheap splits the
    one with fewer runs counts, then the one that changes earlier.
    """
    n = len(values)
    if n < 4:
        return []
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(part)]) for part in (centred, centred ** 2))
    start, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    length = np.maximum(end - start, 1)
    spread = np.maximum(squares[None, :] - squares[:, None] - (sums[None, :] - sums[:, None]) ** 2 / length, 0)
    run = np.where(end - start >= 2, spread + np.log(n) * np.mean(np.diff(values) ** 2), np.inf)
    least_run, slack = np.log(n) * np.mean(np.diff(values) ** 2), ROUNDING * squares[-1]

    rest, first_ends, chosen, cheapest = run[:, n], [], 1, run[0, n]  # the cost of the values from each place on
    for runs in range(2, n // 2 + 1):
        if runs * least_run >= cheapest:
            break
        split = run + rest[None, :]
        rest = split.min(axis=1)
        first_ends.append(np.argmax(split <= rest[:, None] + slack, axis=1))
        if rest[0] < cheapest - slack:
            chosen, cheapest = runs, rest[0]
    starts, place = [], 0
    for ends in reversed(first_ends[:chosen - 1]):
        place = int(ends[place])
        starts.append(place)
    return starts


def _changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for player, measure, seasons, values in batch.itertuples(index=False, name=None):
            starts = level_starts(np.asarray(values, dtype=float))
            levels = [float(np.mean(part)) for part in np.split(values, starts)]
            found += [(player, measure, int(seasons[at]), *levels[i:i + 2]) for i, at in enumerate(starts)]
        yield pd.DataFrame(found, columns=["player", "measure", "season", "level_before", "level_after"])


def change_points(series: DataFrame) -> DataFrame:
    """Seasons in which a series of (player, measure, season, value) moved to a lasting new level.

    Missing values are skipped. A series has one value per season, so it stays short however many
    innings lie behind it.
    """
    ordered = series.where("value is not null").groupBy("player", "measure").agg(
        F.sort_array(F.collect_list(F.struct("season", "value"))).alias("points"))
    return (ordered.where("size(points) >= 4")
            .select("player", "measure", "points.season", "points.value")
            .mapInPandas(_changes, "player string, measure string, season int, level_before double, level_after double"))


def form_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each player's yearly strike rate or economy changed for good, to annotate the trends."""
    batting, bowling = yearly_batting_profile(spark, tables_dir), yearly_bowling_profile(spark, tables_dir)
    return change_points(
        batting.select("player", F.lit("strike_rate").alias("measure"), "season", F.col("mean_strike_rate").alias("value"))
        .union(bowling.select("player", F.lit("economy"), "season", "mean_economy")))


def player_form_by_match_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's strike rate and economy in matches that the player's team won, and in those it lost.

    An innings line names the opposition only, so the team is the other side of the match; lines whose
    opposition isn't exactly one of the two sides are left out.
    """
    won = classify_results(read_table(spark, tables_dir, "match_results"))[0].where("outcome = 'won'")
    sides = won.select("match_ref", F.explode(F.array(
        F.struct(F.col("team_2").alias("opposition"), F.col("team_1").alias("team")),
        F.struct(F.col("team_1").alias("opposition"), F.col("team_2").alias("team")))).alias("side"), "winner")
    sides = sides.where("side.opposition <> side.team").select(
        "match_ref", "side.opposition", (F.lower("winner") == F.lower("side.team")).alias("team_won"))

    def lines(kind: str, rate: str) -> DataFrame:
        innings = read_table(spark, tables_dir, f"{kind}_innings").where(player_from_file_name("file_name").isNotNull())
        latest = latest_values(innings, INNINGS_KEY, "loaded_at", {
            "opposition": opposition_name("opposition"), "rate": dash_zero_number(rate)})
        return latest.select(player_from_file_name("file_name").alias("player"), "match_ref", "opposition",
                             F.lit(kind).alias("kind"), "rate")

    rows = lines("batting", "sr").union(lines("bowling", "econ")).join(sides, ["match_ref", "opposition"])
    batting, bowling = F.col("kind") == "batting", F.col("kind") == "bowling"
    return rows.groupBy("player", "team_won").agg(
        F.count_if(batting).alias("innings_batting"), exact_mean(F.when(batting, F.col("rate"))).alias("mean_strike_rate"),
        F.count_if(bowling).alias("innings_bowling"), exact_mean(F.when(bowling, F.col("rate"))).alias("mean_economy"))
