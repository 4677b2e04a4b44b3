"""One strength figure per team, fitted to all results (Bradley and Terry, 1952).

Team a beats team b with probability s(a) / (s(a) + s(b)), so a win over a strong team
counts for more. That is a logistic regression on the logarithms of the strengths without
an intercept, which Spark fits by repeated passes over the table of meetings.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpwise.plans.ingest import classify_results
from stumpwise.sources.inputs import read_table


def wins_by_pair(results: DataFrame) -> DataFrame:
    """(winner, loser, wins) over won matches of two different teams."""
    loser = F.when(F.lower("winner") == F.lower("team_1"), F.col("team_2")).otherwise(F.col("team_1"))
    winner = F.when(F.lower("winner") == F.lower("team_1"), F.col("team_1")).otherwise(F.col("team_2"))
    return (results.where("outcome = 'won' and team_1 <> team_2")
            .groupBy(winner.alias("winner"), loser.alias("loser")).agg(F.count(F.lit(1)).alias("wins")))


def fit_strengths(wins: DataFrame, prior_wins: float = 0.1) -> DataFrame:
    """(team, strength) that make the wins of ``wins_by_pair`` most likely; their geometric mean is 1.

    ``prior_wins`` are added each way between every two teams, so that teams without a win
    or a defeat get finite strengths. The team names, one per coefficient, are the only
    thing that the driver holds.
    """
    spark = wins.sparkSession
    names = wins.select(F.explode(F.array("winner", "loser")).alias("team")).distinct().orderBy("team")
    teams = [row.team for row in names.collect()]
    if not teams:
        return spark.createDataFrame([], "team string, strength double")
    size = len(teams)
    numbers = spark.createDataFrame(list(enumerate(teams)), "number long, team string")

    @F.udf(VectorUDT())
    def difference(a, b):
        return SparseVector(size, sorted([(a, 1.0), (b, -1.0)]))

    def side(own, other, label):
        return F.struct(F.col(own).alias("own"), F.col(other).alias("other"), F.lit(label).alias("label"))

    played = (wins.join(numbers.toDF("a", "winner"), "winner").join(numbers.toDF("b", "loser"), "loser")
              .select("a", "b", F.col("wins").cast("double").alias("weight")))
    pair = spark.range(size * size).select(F.floor(F.col("id") / size).alias("a"), (F.col("id") % size).alias("b"))
    rows = (played.union(pair.where("a <> b").withColumn("weight", F.lit(float(prior_wins))))
            .groupBy("a", "b").agg(F.sum("weight").alias("weight"))
            # every result is told from both sides, so that no feature is the same in all rows
            .select("weight", F.inline(F.array(side("a", "b", 1.0), side("b", "a", 0.0))))
            .select(difference("own", "other").alias("features"), "label", "weight").persist())
    try:
        model = LogisticRegression(fitIntercept=False, standardization=False, regParam=0.0, weightCol="weight",
                                   maxIter=1000, tol=1e-14).fit(rows)
    finally:
        rows.unpersist()
    logs = model.coefficients.toArray()
    fitted = [(team, float(value)) for team, value in zip(teams, logs - logs.mean())]
    return spark.createDataFrame(fitted, "team string, log double").select("team", F.exp("log").alias("strength"))


def rate_teams(results: DataFrame) -> DataFrame:
    """team, played, won and strength over typed results."""
    wins = wins_by_pair(results).persist()
    sides = F.inline(F.array(F.struct(F.col("winner").alias("team"), F.col("wins").alias("won"), F.col("wins").alias("played")),
                             F.struct(F.col("loser").alias("team"), F.lit(0).cast("bigint").alias("won"),
                                      F.col("wins").alias("played"))))
    record = wins.select(sides).groupBy("team").agg(F.sum("played").alias("played"), F.sum("won").alias("won"))
    return record.join(fit_strengths(wins), "team").select("team", "played", "won", "strength")


def team_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's strength from all won matches, beside its plain record."""
    return rate_teams(classify_results(read_table(spark, tables_dir, "match_results", keep_extra=True))[0])
