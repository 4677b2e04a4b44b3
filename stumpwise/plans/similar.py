"""The players with the most similar record, found in random partitions of the space of records.

Comparing all players with each other grows with the square of their number. Instead, several
trees cut the players into groups of nearby records, each by its own random directions; players are
compared exactly within their groups, and the best over all trees count. Up to ``group_size``
players there is only one group, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpwise.plans.profiles import BATTING_MEANS, BOWLING_MEANS, player_year_profile
from stumpwise.sources.storage import job_folder

#: Records that place the cuts; with at most this many groups, every cut rests on 50 of them or more.
SAMPLE, MOST_GROUPS = 50_000, 1024
#: Spreads equal records over both sides of a cut, so that no group grows with their number.
JITTER = 1e-6


def standardised(records: DataFrame, measures: list[str]) -> DataFrame:
    """(player, record): each measure less its mean over all players, in standard deviations.

    A missing measure counts as 0, and so does one that is equal for all players.
    """
    filled = records.select("player", *(F.coalesce(m, F.lit(0.0)).alias(m) for m in measures))
    shape = filled.agg(*(F.struct(F.avg(m), F.stddev_pop(m), F.min(m) < F.max(m)) for m in measures)).first()
    scaled = [(F.col(m) - mean) / deviation if varies else F.lit(0.0)
              for m, (mean, deviation, varies) in zip(measures, shape)]
    return filled.select("player", F.array(*scaled).alias("record"))


def _heights(records: np.ndarray, jitter: np.ndarray, direction: np.ndarray) -> np.ndarray:
    return records @ direction + JITTER * jitter


def _jitter(players: pd.Series, tree: int) -> np.ndarray:
    return pd.util.hash_array(players.to_numpy(dtype=object), hash_key=f"{tree:016d}") / 2.0 ** 64


def grow_tree(players: pd.Series, records: np.ndarray, tree: int, levels: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level, a random direction and the height at which each group is cut in half."""
    draw, jitter = np.random.default_rng(tree), _jitter(players, tree)
    group, cuts = np.zeros(len(records), dtype=int), []
    for level in range(levels):
        direction = draw.normal(size=records.shape[1])
        height = _heights(records, jitter, direction / np.linalg.norm(direction))
        middle = pd.Series(height).groupby(group).median().reindex(range(2 ** level), fill_value=0.0).to_numpy()
        cuts.append((direction / np.linalg.norm(direction), middle))
        group = 2 * group + (height > middle[group])
    return cuts


def _nearest(group: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each player's ``k`` nearest others of one group, compared block by block."""
    records, players = np.stack(group["record"]), group["player"].to_numpy()
    k, found = min(k, len(players) - 1), []
    squares = (records ** 2).sum(axis=1)
    for start in range(0, len(players) if k else 0, 512):
        rows = np.arange(start, min(start + 512, len(players)))
        apart = squares[None, :] - 2 * records[rows] @ records.T
        apart[np.arange(len(rows)), rows] = np.inf
        near = np.argpartition(apart, k - 1, axis=1)[:, :k]
        distance = np.sqrt(((records[rows][:, None, :] - records[near]) ** 2).sum(axis=2))
        found.append(pd.DataFrame({"player": np.repeat(players[rows], k), "similar_player": players[near].ravel(),
                                   "distance": distance.ravel()}))
    return pd.concat(found) if found else pd.DataFrame(columns=["player", "similar_player", "distance"])


def nearest_players(points: DataFrame, k: int = 10, group_size: int = 4096, trees: int = 16) -> DataFrame:
    """The ``k`` nearest others of every row of (player, record), with their rank and exact distance."""
    levels = max(0, math.ceil(math.log2(min(max(points.count(), 1) / group_size, MOST_GROUPS))))
    forest = [[]]
    if levels:
        sample = points.orderBy(F.xxhash64("player"), "player").limit(SAMPLE).toPandas()
        records = np.stack(sample["record"])
        forest = [grow_tree(sample["player"], records, tree, levels) for tree in range(trees)]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            records = np.stack(batch["record"])
            for tree, cuts in enumerate(forest):
                group, jitter = np.zeros(len(batch), dtype=int), _jitter(batch["player"], tree)
                for direction, middle in cuts:
                    group = 2 * group + (_heights(records, jitter, direction) > middle[group])
                yield batch.assign(tree=tree, group=group)

    placed = points.mapInPandas(place, "player string, record array<double>, tree int, group int")
    pairs = placed.groupBy("tree", "group").applyInPandas(
        lambda group: _nearest(group, k), "player string, similar_player string, distance double")
    best = Window.partitionBy("player").orderBy("distance", "similar_player")
    return (pairs.groupBy("player", "similar_player").agg(F.min("distance").alias("distance"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("player", "rank", "similar_player", "distance"))


def similar_players(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every player the ``k`` others with the most similar batting and bowling record.

    A record is the mean of each yearly measure over the player's seasons. It is written to the
    shared folder first, as it is read several times.
    """
    measures = [*BATTING_MEANS, *BOWLING_MEANS]
    folder = job_folder(spark, "player-records")
    yearly = player_year_profile(spark, tables_dir)
    yearly.groupBy("player").agg(*(F.avg(m).alias(m) for m in measures)).write.parquet(folder)
    return nearest_players(standardised(spark.read.parquet(folder), measures), k)
