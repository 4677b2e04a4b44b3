"""Core line-ups: groups of players that were selected for the same side again and again.

Spark's FP-growth finds every group of players with enough matches in common. A group is dropped if
some further player was in all of its matches, as the larger group then says more. Players who
only ever appeared together are one item to the search, so that a fixed line-up isn't taken apart
into all its subsets.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpwise.functions.names import opposition_name, player_from_file_name
from stumpwise.operators.latest import INNINGS_KEY, latest_values
from stumpwise.sources.inputs import read_table
from stumpwise.sources.storage import job_folder

GROUPS = "players array<string>, group_size int, matches bigint"


def selections(innings: DataFrame) -> DataFrame:
    """(player, match_ref, opposition) of every line; the opposition tells the two sides of a match apart."""
    latest = latest_values(innings, INNINGS_KEY, "loaded_at", {"opposition": F.when(
        F.col("opposition").startswith("v "), opposition_name("opposition"))})
    return latest.select(player_from_file_name("file_name").alias("player"), "match_ref", "opposition").dropna()


def players_as_units(selected: DataFrame, min_matches: int) -> DataFrame:
    """(player, unit): players with exactly the same sides share a unit; those with too few sides are left out.

    Sets of sides are compared by their size and the sums of two hashes, so that no list of a
    player's sides is ever built.
    """
    sums = [F.sum(F.xxhash64(F.lit(seed), "match_ref", "opposition").cast("decimal(38,0)")).alias(f"sides_{seed}")
            for seed in (1, 2)]
    players = selected.groupBy("player").agg(F.count(F.lit(1)).alias("sides"), *sums).where(F.col("sides") >= min_matches)
    units = players.groupBy("sides", "sides_1", "sides_2").agg(F.min("player").alias("unit"), F.collect_list("player").alias("players"))
    return units.select("unit", F.explode("players").alias("player"))


def core_groups(selected: DataFrame, min_matches: int = 3) -> DataFrame:
    """Groups of two or more players who share at least ``min_matches`` sides, with the number of those sides.

    ``selected`` has distinct rows of player, match_ref and opposition.
    The search grows with the number of such groups, which the size of a side bounds.
    """
    units = players_as_units(selected, min_matches)
    sides = (selected.join(units.where("player = unit"), "player").groupBy("match_ref", "opposition")
             .agg(F.collect_list("unit").alias("items")).select("items").persist())
    try:
        count = sides.count()
        if not count:
            return selected.sparkSession.createDataFrame([], GROUPS)
        # Half a match less, as the share is multiplied by the count and rounded up again.
        found = FPGrowth(minSupport=(min_matches - 0.5) / count).fit(sides).freqItemsets
    finally:
        sides.unpersist()
    found = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("matches"))
    without_one = F.transform("items", lambda left_out: F.array_remove("items", left_out))
    covered = found.where("size(items) > 1").select(F.explode(without_one).alias("items"), "matches").distinct()
    members = units.groupBy("unit").agg(F.collect_list("player").alias("players"))
    closed = found.join(covered, ["items", "matches"], "left_anti")
    return (closed.select("items", "matches", F.explode("items").alias("unit")).join(members, "unit")
            .groupBy("items", "matches").agg(F.array_sort(F.flatten(F.collect_list("players"))).alias("players"))
            .select("players", F.size("players").alias("group_size"), "matches").where("group_size > 1"))


def players_selected_together(spark: SparkSession, tables_dir: str, min_matches: int = 3) -> DataFrame:
    """Every team's core line-ups, from batting and bowling lines, whether or not the player batted or bowled.

    The selections are written to the shared folder first, as they are read several times.
    """
    batting, bowling = (selections(read_table(spark, tables_dir, f"{kind}_innings")) for kind in ("batting", "bowling"))
    folder = job_folder(spark, "selections")
    batting.union(bowling).distinct().write.parquet(folder)
    return core_groups(spark.read.parquet(folder), min_matches)
