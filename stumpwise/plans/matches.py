"""Match-result summaries: a focus team's record, win counts, the model's shortlist.

Team parameters default to entries of the team ranking table (the focus team is
the one ranked 3rd; the shortlist is ranks 1 to 8). Those few names are read on
the driver as parameters, at most one name per requested rank because ranks are
unique, so filters on them reach the Parquet scan as ``IN`` lists.

Comparisons are on the text exactly as stored unless a job says otherwise; a team
name with a trailing space is a different team, as it always was in these counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpwise.functions.cells import trimmed
from stumpwise.functions.dates import export_date
from stumpwise.sources.inputs import read_table

# Winner cells that mean the match had no result.
UNDECIDED = ("Match abandoned", "No result")
FOCUS_RANK = 3
SHORTLIST_RANKS = tuple(range(1, 9))


def ranked_team_names(spark: SparkSession, tables_dir: str, ranks: Sequence[int]) -> list[str]:
    """Trimmed names of the teams holding the given ranks, in rank order."""
    rows = (read_table(spark, tables_dir, "team_ranking")
            .where(F.col("team_ranking").isin(list(ranks)))
            .select("team_ranking", trimmed("team_name").alias("team_name"))
            .limit(len(ranks) + 1)
            .collect())
    if len(rows) > len(ranks):
        raise ValueError("team_ranking repeats a rank")
    return [r.team_name for r in sorted(rows, key=lambda r: r.team_ranking)]


def focus_team(spark: SparkSession, tables_dir: str) -> str:
    names = ranked_team_names(spark, tables_dir, [FOCUS_RANK])
    if not names:
        raise ValueError(f"no team holds rank {FOCUS_RANK}")
    return names[0]


def shortlist(spark: SparkSession, tables_dir: str) -> list[str]:
    return ranked_team_names(spark, tables_dir, SHORTLIST_RANKS)


def decided(df: DataFrame) -> DataFrame:
    """Matches with a result: the winner is known and is not an undecided marker."""
    return df.where(F.col("winner").isNotNull() & ~F.col("winner").isin(*UNDECIDED))


def involving(df: DataFrame, teams: Sequence[str]) -> Column:
    return F.col("team_1").isin(list(teams)) | F.col("team_2").isin(list(teams))


def shortlisted_rows(results: DataFrame, teams: Sequence[str]) -> DataFrame:
    """Decided matches with a shortlisted team on either side, identical rows once.

    Whole rows are deduplicated *before* date, margin and ground are dropped, so
    the same pairing and winner on other dates stay as separate rows.
    """
    return decided(results).where(involving(results, teams)).dropDuplicates()


def wins_listed(results: DataFrame, team: str, side: str) -> DataFrame:
    """Wins of ``team`` per opponent where it is listed on ``side`` (repeats count)."""
    other = "team_2" if side == "team_1" else "team_1"
    kept = decided(results).where((F.col(side) == team) & (F.col("winner") == team)
                                  & (F.col(other) != team))
    return kept.groupBy(F.col(other).alias("opponent")).agg(F.count(F.lit(1)).alias("wins"))


def wins_as_team_one(spark: SparkSession, tables_dir: str, team: str | None = None) -> DataFrame:
    """The focus team's wins per opponent when listed as team_1."""
    team = team if team is not None else focus_team(spark, tables_dir)
    return wins_listed(read_table(spark, tables_dir, "match_results"), team, "team_1")


def wins_as_team_two(spark: SparkSession, tables_dir: str, team: str | None = None) -> DataFrame:
    """The focus team's wins per opponent when listed as team_2 (grouped by the opponent)."""
    team = team if team is not None else focus_team(spark, tables_dir)
    return wins_listed(read_table(spark, tables_dir, "match_results"), team, "team_2")


def focus_team_record(spark: SparkSession, tables_dir: str, team: str | None = None) -> DataFrame:
    """Decided matches played and won by the focus team; repeated rows each count."""
    team = team if team is not None else focus_team(spark, tables_dir)
    results = decided(read_table(spark, tables_dir, "match_results"))
    played = results.where(involving(results, [team]))
    return played.agg(F.count(F.lit(1)).alias("played"),
                      F.count(F.when(F.col("winner") == team, 1)).alias("won")) \
                 .select(F.lit(team).alias("team"), "played", "won")


def shortlisted_match_count(spark: SparkSession, tables_dir: str,
                            teams: Sequence[str] | None = None) -> DataFrame:
    """Distinct decided matches that involve at least one shortlisted team."""
    teams = list(teams) if teams is not None else shortlist(spark, tables_dir)
    rows = shortlisted_rows(read_table(spark, tables_dir, "match_results"), teams)
    return rows.agg(F.count(F.lit(1)).alias("matches"))


def match_shortlist(spark: SparkSession, tables_dir: str,
                    teams: Sequence[str] | None = None) -> DataFrame:
    """The rows the match-winner model learns from: teams, winner and match reference."""
    teams = list(teams) if teams is not None else shortlist(spark, tables_dir)
    rows = shortlisted_rows(read_table(spark, tables_dir, "match_results"), teams)
    return rows.select("match_ref", "team_1", "team_2", "winner")


def _meetings(results: DataFrame, *by: str) -> DataFrame:
    """Meetings and wins for every ordered pair of different teams, split by further columns.

    Each result row is turned into its two perspectives (team_1 against team_2, and the
    reverse) and counted in a map-side combined aggregate, so a popular pairing does not
    gather its raw rows in one task.
    """
    sides = F.inline(F.array(
        F.struct(F.col("team_1").alias("team"), F.col("team_2").alias("opponent")),
        F.struct(F.col("team_2").alias("team"), F.col("team_1").alias("opponent"))))
    pairs = results.select(sides, "winner", *by).where(F.col("team") != F.col("opponent"))
    return pairs.groupBy("team", "opponent", *by).agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("winner") == F.col("team"), 1)).alias("wins"))


def head_to_head_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meetings and wins for every ordered pair of teams that met in decided matches."""
    return _meetings(decided(read_table(spark, tables_dir, "match_results")))


def team_head_to_head_by_ground(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The head-to-head record of every pair of teams at each ground, to show venue effects."""
    return _meetings(decided(read_table(spark, tables_dir, "match_results")).where("ground is not null"), "ground")


def team_record_vs_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ranked team's rating beside its decided-match record (names trimmed).

    The per-team record is an aggregate over the results (one small row per team
    name); the ranking is a dimension table of one row per team. They meet in an
    outer join that keeps every ranking row.
    """
    results = read_table(spark, tables_dir, "match_results").dropDuplicates()
    winner = trimmed("winner")
    kept = results.where(winner.isNotNull() & ~winner.isin(*UNDECIDED))
    teams = F.explode(F.array_distinct(F.array(trimmed("team_1"), trimmed("team_2"))))
    per_team = kept.select(teams.alias("team"), winner.alias("winner")) \
                   .groupBy("team").agg(
                       F.count(F.lit(1)).alias("played"),
                       F.count(F.when(F.col("winner") == F.col("team"), 1)).alias("won"))
    ranking = read_table(spark, tables_dir, "team_ranking") \
        .select("team_ranking", trimmed("team_name").alias("team_name"), "rating")
    joined = ranking.join(per_team, ranking.team_name == per_team.team, "left")
    played = F.coalesce(F.col("played"), F.lit(0)).cast("bigint")
    won = F.coalesce(F.col("won"), F.lit(0)).cast("bigint")
    return joined.select("team_ranking", "team_name", "rating",
                         played.alias("played"), won.alias("won"),
                         F.when(played > 0, won / played).alias("win_share"))


def match_rating_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won matches with both sides' ranking as it stood before the match day.

    Each ranking row holds from its publication to the team's next one, so a match finds at
    most one row per side, and none if the team was not ranked yet. Midnight is UTC.
    """
    lists = (read_table(spark, tables_dir, "ranking_history")
             .groupBy(trimmed("team_name").alias("name"), F.unix_micros("published_at").alias("since"))
             .agg(F.min(F.struct("position", (-F.col("rating")).alias("minus"))).alias("best")))
    until = F.lead("since").over(Window.partitionBy("name").orderBy("since"))
    lists = lists.select("name", "since", until.alias("until"), "best.position", (-F.col("best.minus")).alias("rating"))
    rows = read_table(spark, tables_dir, "match_results").distinct().select(
        "match_ref", export_date(trimmed("match_date")).alias("match_date"), trimmed("team_1").alias("team_1"),
        trimmed("team_2").alias("team_2"), trimmed("winner").alias("winner"))
    rows = rows.where(F.col("match_date").isNotNull() & (F.col("winner").isin(F.col("team_1"), F.col("team_2"))))
    midnight = F.unix_date("match_date").cast("long") * 86_400_000_000
    for side in (1, 2):
        held = lists.select(*(F.col(c).alias(f"{c}_{side}") for c in lists.columns))
        rows = rows.join(held, (F.col(f"team_{side}") == F.col(f"name_{side}")) & (F.col(f"since_{side}") < midnight)
                         & (F.col(f"until_{side}").isNull() | (F.col(f"until_{side}") >= midnight)), "left")
    return rows.select("match_ref", "match_date", "team_1", "team_2", "position_1", "rating_1", "position_2", "rating_2",
                       (F.col("winner") == F.col("team_1")).alias("team_1_won"))
