"""Link players across sources that write their names differently.

Innings files name a player by initials and surname (``ABHarrow``), squad pages in full
(``Arden Blake Harrow``). Names meet under an initial and a surname with one character left
out, so that every pair within one edit is found without comparing all players.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpwise.functions.names import player_from_file_name
from stumpwise.plans.pages import squad_roster
from stumpwise.sources.inputs import read_table


def _file_name_parts(player: Column) -> tuple[Column, Column]:
    """Initials (lower-case) and surname of ``ABHarrow``: the last leading capital starts the surname."""
    joined = F.regexp_replace(player, r"(?U)[\s+]", "")
    pattern = r"(?s)^(\p{Lu}*)(\p{Lu}.*)$"
    initials = F.split(F.lower(F.regexp_extract(joined, pattern, 1)), "")
    return F.array_remove(initials, ""), F.lower(F.regexp_extract(joined, pattern, 2))


def _full_name_parts(name: Column) -> tuple[Column, Column]:
    """Initials (lower-case) and surname of ``Arden Blake Harrow (captain)``."""
    words = F.array_remove(F.split(F.lower(F.regexp_replace(name, r"[(][^)]*[)]", " ")), r"(?U)\s+"), "")
    first = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.transform(first, lambda word: F.substring(word, 1, 1)), F.coalesce(F.try_element_at(words, F.lit(-1)), F.lit(""))


def _meeting_points(names: DataFrame) -> DataFrame:
    """Each name under every initial with its surname, whole and with one character left out."""
    shorter = F.transform(F.sequence(F.lit(1), F.length("surname")), lambda i: F.concat(
        F.expr("surname").substr(F.lit(1), i - 1), F.expr("surname").substr(i + 1, F.length("surname"))))
    keys = F.array_distinct(F.concat(F.array("surname"), shorter))
    return (names.where("size(initials) > 0 and surname <> ''")
            .withColumn("initial", F.explode(F.array_distinct("initials"))).drop("initials")
            .withColumn("key", F.explode(keys)))


def link_players(players: DataFrame, roster: DataFrame) -> DataFrame:
    """Matches of ``players`` (player) with ``roster`` (player_id, player_name).

    They must share an initial, and their surnames may differ in one inserted, deleted or
    replaced character; case doesn't matter. A match of unequal surnames is left out if
    either side has one of equal surnames. ``ambiguous`` marks players with several matches.
    """
    initials, surname = _file_name_parts(F.col("player"))
    left = _meeting_points(players.select("player", initials.alias("initials"), surname.alias("surname")))
    initials, surname = _full_name_parts(F.col("player_name"))
    right = _meeting_points(roster.select("player_id", "player_name", initials.alias("initials"), surname.alias("surname")))
    pairs = (left.join(right.withColumnRenamed("surname", "full_surname"), ["initial", "key"])
             .select("player", "player_id", "player_name", F.levenshtein("surname", "full_surname").alias("edits"))
             .where("edits <= 1").distinct())
    closest = F.least(F.min("edits").over(Window.partitionBy("player")), F.min("edits").over(Window.partitionBy("player_id")))
    return (pairs.withColumn("closest", closest).where("edits = closest").drop("closest")
            .withColumn("ambiguous", F.count(F.lit(1)).over(Window.partitionBy("player")) > 1))


def player_identity_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which roster player each innings file belongs to, so that both sources can be combined."""
    names = [read_table(spark, tables_dir, f"{kind}_innings").select(player_from_file_name("file_name").alias("player"))
             for kind in ("batting", "bowling")]
    return link_players(names[0].union(names[1]).distinct(), squad_roster(spark, tables_dir))
