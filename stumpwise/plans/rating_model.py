"""A match-winner model that knows no names: only both sides' ranking before the match.

It is set against the simplest forecast there is, that the higher-rated side wins.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpwise.plans.matches import match_rating_features
from stumpwise.plans.outcome import PARTITIONS, forest, with_split

FEATURES = ["position_1", "rating_1", "position_2", "rating_2"]
#: Tells the forest that there are two classes, even if the rows at hand show one only.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "name": "label", "vals": ["team_2", "team_1"]}}


def rated_rows(matches: DataFrame) -> DataFrame:
    """Matches whose sides were both ranked, with features, label and split side."""
    rated = with_split(matches.dropna(subset=FEATURES))
    label = F.col("team_1_won").cast("double").alias("label", metadata=_TWO_CLASSES)
    favourite = (F.col("rating_1") >= F.col("rating_2")) == F.col("team_1_won")
    return (VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rated)
            .select("match_ref", "split", "features", label, favourite.alias("favourite_won")))


def fit_rating_forest(rows: DataFrame, num_trees: int = 100, max_depth: int = 5,
                      partitions: int = PARTITIONS) -> RandomForestClassificationModel | None:
    """The forest of the training side; None without training rows.

    The rows are laid out alike on any cluster, since bootstraps are drawn per partition.
    """
    train = (rows.where("split = 'train'").repartition(partitions, "match_ref").sortWithinPartitions("match_ref")
             .select("features", "label").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return None if train.isEmpty() else forest(num_trees, max_depth).fit(train)
    finally:
        train.unpersist()


def match_winner_by_rating(spark: SparkSession, tables_dir: str, num_trees: int = 100, max_depth: int = 5) -> DataFrame:
    """Accuracy of the rating model on both sides of the split, beside always backing the favourite.

    With equal ratings the side listed first is the favourite. A side without rows has no
    accuracy, and neither side has one if there was nothing to learn from.
    """
    rows = rated_rows(match_rating_features(spark, tables_dir))
    model = fit_rating_forest(rows, num_trees, max_depth)
    scored = model.transform(rows) if model else rows.withColumn("prediction", F.lit(None).cast("double"))
    found = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(F.col("favourite_won").cast("double")).alias("favourite_accuracy"))
    return (spark.createDataFrame([("train",), ("test",)], "split string").join(found, "split", "left")
            .select("split", F.coalesce("n", F.lit(0)).alias("row_count"), "accuracy", "favourite_accuracy"))
