"""The match-winner model: a random forest from the two team names to the winner.

Steps, as the model has always been built:

1. the shortlist rows (decided, deduplicated matches involving a shortlisted
   team; see ``stumpwise.plans.matches``),
2. encoders fitted on all of those rows: ``team_1`` and ``team_2`` each indexed
   by falling frequency (ties by text) and one-hot encoded without their last
   index, concatenated into ``features``; ``winner`` indexed into ``label``. The
   label is the winner's name, so any text such as ``Tied`` is a class,
3. a reproducible 80/20 split that depends only on the row and the seed (an md5
   bucket of ``match_ref``), so it is the same for any partitioning and rerun,
4. a random forest (500 trees, depth 30, seed 0 by default) on the training side,
5. accuracy on both sides, scored test rows, and scored fixtures.

The encoded rows are cached while the forest trains, since tree growing reads
them once per level. Encoders and forest are kept together in ``MatchWinnerModel``
and can be saved and loaded with MLlib's writers.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpwise.plans.matches import match_shortlist, shortlist
from stumpwise.sources.storage import current_version, job_folder, new_version, publish
from stumpwise.sources.tables import table_path

SEED = 42
TEST_FRACTION = 0.2
NUM_TREES = 500
MAX_DEPTH = 30
FOREST_SEED = 0
PARTITIONS = 8
ROWS_PER_RESULT = 16
TREE_GRID = (500, 600, 750)
DEPTH_GRID = (10, 20, 30)
ENCODED_COLUMNS = ("team_1", "team_2", "winner")


def split_bucket(key: Column, seed: int = SEED) -> Column:
    """A number in [0, 1) fixed by the key and the seed (first 32 bits of an md5)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 10_000 / 10_000.0


def with_split(rows: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION,
               method: str = "hash") -> DataFrame:
    """Adds ``split`` ('train' or 'test').

    ``method="hash"`` (default) buckets each row by its ``match_ref`` and the seed:
    the same on any partitioning and rerun, and adding rows never moves an existing
    one. ``method="random"`` draws a seeded uniform number per row like
    ``DataFrame.randomSplit``, which depends on how rows are partitioned.
    """
    if method == "hash":
        draw = split_bucket(F.col("match_ref"), seed)
    elif method == "random":
        draw = F.rand(seed)
    else:
        raise ValueError(f"unknown split method {method!r}")
    return rows.withColumn("split", F.when(draw < test_fraction, "test").otherwise("train"))


def encoder_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["team_1", "team_2"], outputCols=["team_1_index", "team_2_index"],
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=["team_1_index", "team_2_index"],
                      outputCols=["team_1_vec", "team_2_vec"], dropLast=True),
        VectorAssembler(inputCols=["team_1_vec", "team_2_vec"], outputCol="features"),
        StringIndexer(inputCol="winner", outputCol="label", stringOrderType="frequencyDesc"),
    ])


@dataclass
class MatchWinnerModel:
    """Fitted encoders and forest, and the vocabularies they use."""

    encoders: PipelineModel
    forest: RandomForestClassificationModel | None = None

    @property
    def vocabularies(self) -> dict[str, list[str]]:
        teams = self.encoders.stages[0].labelsArray
        return {"team_1": list(teams[0]), "team_2": list(teams[1]),
                "winner": list(self.encoders.stages[3].labels)}

    def encode(self, rows: DataFrame) -> DataFrame:
        """Features and label of rows that carry a winner."""
        return self.encoders.transform(rows)

    def encode_features(self, rows: DataFrame) -> DataFrame:
        """Features only, for fixtures whose winner is not known yet."""
        return PipelineModel(self.encoders.stages[:3]).transform(rows)

    def score(self, rows: DataFrame, with_label: bool = True) -> DataFrame:
        """Encoded rows with ``probability``, ``prediction`` and ``predicted_winner``."""
        encoded = self.encode(rows) if with_label else self.encode_features(rows)
        scored = self.forest.transform(encoded)
        names = F.array(*[F.lit(v) for v in self.vocabularies["winner"]])
        return scored.withColumn("predicted_winner",
                                 F.element_at(names, F.col("prediction").cast("int") + 1))

    def save(self, path: str) -> None:
        """Write the model beside earlier ones in ``path``; it counts once all of it is there."""
        version = new_version(path)
        self.encoders.save(f"{version}/encoders")
        self.forest.save(f"{version}/forest")
        publish(SparkSession.active(), version)

    @classmethod
    def load(cls, path: str) -> MatchWinnerModel | None:
        """The model last saved in ``path``; None if none was saved to the end."""
        version = current_version(SparkSession.active(), path)
        return version and cls(PipelineModel.load(f"{version}/encoders"),
                               RandomForestClassificationModel.load(f"{version}/forest"))


def forest(num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
           seed: int | None = FOREST_SEED) -> RandomForestClassifier:
    """The forest with default model settings.

    Node-id caching only changes how training runs (each row's current node is
    kept beside the data instead of sending every deep tree to the executors at
    each level); the fitted forest is the same. With a checkpoint folder set, the
    cache's lineage is cut every ten levels.
    """
    rf = RandomForestClassifier(featuresCol="features", labelCol="label",
                                numTrees=num_trees, maxDepth=max_depth, cacheNodeIds=True)
    return rf.setSeed(seed) if seed is not None else rf


def prepared_rows(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None,
                  seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Shortlist rows with their split side."""
    return with_split(match_shortlist(spark, tables_dir, teams), seed, test_fraction)


def merged_results(train: DataFrame, most: int = ROWS_PER_RESULT) -> DataFrame:
    """The matches with their ``weight``; a result seen more than ``most`` times is dealt to about ``most`` rows.

    A result is a pair of teams with its winner, which is all that the trees see of a match. Every
    match keeps its full weight, in one of its result's rows, so that the work of growing
    trees depends on how many different results there are, not on how many matches. Which of the
    rows a match goes to depends on its ``match_ref`` only.
    """
    result = list(ENCODED_COLUMNS)
    often = train.groupBy(*result).agg(F.count(F.lit(1)).alias("matches")).where(F.col("matches") > most)
    marked = train.join(often, result, "left")
    row = F.when(F.col("matches").isNull(), F.col("match_ref")).otherwise(
        F.pmod(F.xxhash64("match_ref"), F.lit(most)).cast("string"))
    return (marked.groupBy(*result, row.alias("row"))
            .agg(F.min("match_ref").alias("match_ref"), F.count(F.lit(1)).cast("double").alias("weight")).drop("row"))


def training_rows(model: MatchWinnerModel, rows: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """Encoded training rows in a fixed layout, persisted for the many passes of tree growing.

    MLlib draws each tree's bootstrap per partition, so the forest depends on how
    rows are partitioned and ordered. Rows are therefore hash-partitioned by
    ``match_ref`` and sorted within partitions, always into ``partitions``: the same
    rows grow the same forest on any cluster. Frequent results are merged first
    (``merged_results``), and a tree's bootstrap draws the merged rows.
    """
    train = model.encode(merged_results(rows.where(F.col("split") == "train")))
    return (train.repartition(partitions, "match_ref").sortWithinPartitions("match_ref")
                 .select("features", "label", "weight").persist(StorageLevel.MEMORY_AND_DISK))


def fit_model(rows: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
              seed: int = FOREST_SEED, partitions: int = PARTITIONS) -> MatchWinnerModel:
    """Fit encoders on all rows and the forest on the training side."""
    model = MatchWinnerModel(encoder_pipeline().fit(rows))
    train = training_rows(model, rows, partitions)
    try:
        model.forest = forest(num_trees, max_depth, seed).setWeightCol("weight").fit(train)
    finally:
        train.unpersist()
    return model


def accuracy_report(model: MatchWinnerModel, rows: DataFrame) -> DataFrame:
    """Row count and accuracy (share of correct predictions) per split side.

    Each different result is scored once, however many matches had it.
    """
    scored = model.score(rows.groupBy("split", *ENCODED_COLUMNS).agg(F.count(F.lit(1)).alias("matches")))
    right = F.when(F.col("prediction") == F.col("label"), F.col("matches")).otherwise(0)
    return scored.groupBy("split").agg(
        F.sum("matches").alias("row_count"), (F.sum(right) / F.sum("matches")).alias("accuracy"))


def model_folder(rows: DataFrame, num_trees: int, max_depth: int) -> str:
    """Where the model of exactly these rows and settings is kept, under the session's shared folder."""
    marks = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    name = f"match_winner-{marks[0]}-{marks[1]}-{num_trees}-{max_depth}"
    return job_folder(rows.sparkSession, name, fresh=False)


def fitted_model(rows: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH) -> MatchWinnerModel:
    """The model that an earlier run saved for the same rows and settings; fitted and saved if there is none.

    The rows are kept while this runs, since naming, encoding and training each read them.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        path = model_folder(rows, num_trees, max_depth)
        model = MatchWinnerModel.load(path)
        if model is None:
            model = fit_model(rows, num_trees, max_depth)
            model.save(path)
    finally:
        rows.unpersist()
    return model


def match_winner_report(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None,
                        num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Train and test accuracy of the match-winner forest, whose encoders and trees are kept for scoring."""
    rows = prepared_rows(spark, tables_dir, teams).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_model(rows, num_trees, max_depth)
        model.save(model_folder(rows, num_trees, max_depth))
    finally:
        rows.unpersist()
    return accuracy_report(model, rows)


def match_encoding(spark: SparkSession, tables_dir: str,
                   teams: Sequence[str] | None = None) -> DataFrame:
    """Team indices, one-hot feature array and winner label per shortlisted match."""
    rows = match_shortlist(spark, tables_dir, teams)
    encoded = encoder_pipeline().fit(rows).transform(rows)
    return encoded.select("match_ref", "team_1_index", "team_2_index", "label",
                          vector_to_array("features").alias("features"))


def team_vocabulary(spark: SparkSession, tables_dir: str,
                    teams: Sequence[str] | None = None) -> DataFrame:
    """Index and frequency of every value of the three encoded columns."""
    rows = match_shortlist(spark, tables_dir, teams)
    model = MatchWinnerModel(encoder_pipeline().fit(rows))
    vocab = [(col, value, float(i)) for col, values in model.vocabularies.items()
             for i, value in enumerate(values)]
    indices = spark.createDataFrame(vocab, "column_name string, value string, idx double")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                 for c in ENCODED_COLUMNS]))
    counts = rows.select(values.alias("v")).select("v.*") \
                 .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    return counts.join(indices, ["column_name", "value"]) \
                 .select("column_name", "value", "frequency", "idx")


def match_split(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None,
                seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Training or test side of every shortlisted match."""
    return prepared_rows(spark, tables_dir, teams, seed, test_fraction).select("match_ref", "split")


def outcome_predictions(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None,
                        num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Class probabilities, predicted class and winner name for every test match.

    Each different result is scored once, however many matches had it.
    """
    rows = prepared_rows(spark, tables_dir, teams)
    model = fitted_model(rows, num_trees, max_depth)
    test = rows.where(F.col("split") == "test").select("match_ref", *ENCODED_COLUMNS)
    scored = model.score(test.select(*ENCODED_COLUMNS).distinct()).select(
        *ENCODED_COLUMNS, "label", "prediction", vector_to_array("probability").alias("probability"), "predicted_winner")
    return test.join(scored, list(ENCODED_COLUMNS)).drop(*ENCODED_COLUMNS)


def winner_fixture_predictions(spark: SparkSession, tables_dir: str,
                               teams: Sequence[str] | None = None,
                               num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Predicted winner and its probability for every ordered pair of shortlisted teams.

    The pairs are formed from the shortlist parameter (at most a few dozen), not
    from the data, and pairs whose teams the encoders have not seen are left out.
    """
    teams = list(teams) if teams is not None else shortlist(spark, tables_dir)
    rows = prepared_rows(spark, tables_dir, teams)
    model = fitted_model(rows, num_trees, max_depth)
    vocab = model.vocabularies
    pairs = [(a, b) for a, b in itertools.permutations(dict.fromkeys(teams), 2)
             if a in vocab["team_1"] and b in vocab["team_2"]]
    fixtures = spark.createDataFrame(pairs or [("", "")], "team_1 string, team_2 string")
    if not pairs:
        fixtures = fixtures.limit(0)
    scored = model.score(fixtures, with_label=False)
    return scored.select("team_1", "team_2", "predicted_winner",
                         F.array_max(vector_to_array("probability")).alias("probability"))


def known_to(model: MatchWinnerModel) -> Column:
    """Whether the model has seen both teams of a fixture on their sides; false for a null team."""
    vocab = model.vocabularies
    return F.coalesce(F.col("team_1").isin(vocab["team_1"]) & F.col("team_2").isin(vocab["team_2"]), F.lit(False))


def fixture_scores(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None,
                   num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Winner and probability of every scheduled match, by the saved model.

    ``known`` tells whether the model has seen both teams on their sides; only such
    fixtures get a prediction. Each pairing is scored once, however many fixtures repeat it.
    """
    model = fitted_model(prepared_rows(spark, tables_dir, teams), num_trees, max_depth)
    fixtures = (spark.read.parquet(table_path(tables_dir, "fixtures"))
                .select("fixture_id", "team_1", "team_2", known_to(model).alias("known")))
    pairs = fixtures.where("known").select("team_1", "team_2").distinct()
    scored = model.score(pairs, with_label=False).select(
        "team_1", "team_2", "predicted_winner", F.array_max(vector_to_array("probability")).alias("probability"))
    return (fixtures.join(scored, ["team_1", "team_2"], "left")
            .select("fixture_id", "team_1", "team_2", "known", "predicted_winner", "probability"))


def expected_standings(fixtures: DataFrame, model: MatchWinnerModel) -> DataFrame:
    """Expected wins and place of each team per tournament of ``fixtures`` (tournament, team_1, team_2).

    A team's expected wins are the sum of its winning probabilities over the fixtures that
    the model knows. Teams without such a fixture are left out, as are matches outside of a
    tournament. Each pairing is scored once, however many fixtures repeat it; probabilities
    are summed exactly, so equal teams tie and go by name.
    """
    games = (fixtures.where("tournament is not null")
             .select("tournament", "team_1", "team_2", known_to(model).alias("known")))
    pairs = games.where("known").select("team_1", "team_2").distinct()
    winners = F.array(*[F.lit(v) for v in model.vocabularies["winner"]])
    chances = model.score(pairs, with_label=False).select(
        "team_1", "team_2", F.map_from_arrays(winners, vector_to_array("probability")).alias("chances"))
    sides = F.explode(F.array_distinct(F.array("team_1", "team_2")))
    teams = games.join(chances, ["team_1", "team_2"], "left").select("tournament", "known", "chances", sides.alias("team"))
    chance = F.coalesce(F.try_element_at("chances", F.col("team")), F.lit(0.0)).cast("decimal(28,18)")
    table = (teams.where("team is not null").groupBy("tournament", "team")
             .agg(F.count(F.lit(1)).alias("matches"), F.count_if("known").alias("scored"),
                  F.sum(chance).cast("double").alias("expected_wins"))
             .where("scored > 0"))
    best_first = Window.partitionBy("tournament").orderBy(F.desc("expected_wins"), "team")
    return table.withColumn("place", F.row_number().over(best_first))


def tournament_standings_forecast(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None,
                                  num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """The final table of every scheduled tournament as the saved match-winner model expects it."""
    model = fitted_model(prepared_rows(spark, tables_dir, teams), num_trees, max_depth)
    return expected_standings(spark.read.parquet(table_path(tables_dir, "fixtures")), model)


def fold_accuracies(models: Sequence[RandomForestClassificationModel], held_out: DataFrame) -> list[float]:
    """Accuracy of the first forest, of the first two together, and so on.

    A forest's raw prediction is the sum of its trees' votes, so the sums of several forests' raw
    predictions are the votes of one forest that has all of their trees.
    """
    votes, scored = None, held_out
    weight = F.col("weight") if "weight" in held_out.columns else F.lit(1.0)
    right = []
    for i, model in enumerate(models):
        only_votes = model.copy().setRawPredictionCol(f"raw_{i}").setProbabilityCol("").setPredictionCol("")
        together = vector_to_array(F.col(f"raw_{i}"))
        if votes is not None:
            together = F.zip_with(votes, together, lambda x, y: x + y)
        scored = only_votes.transform(scored).withColumn(f"votes_{i}", together)
        votes = F.col(f"votes_{i}")
        predicted = F.array_position(votes, F.array_max(votes)) - 1
        right.append(F.sum(F.when(predicted == F.col("label"), weight).otherwise(0.0)) / F.sum(weight))
    return list(scored.agg(*(share.alias(f"accuracy_{i}") for i, share in enumerate(right))).first())


def tune(train: DataFrame, trees: Sequence[int] = TREE_GRID, depths: Sequence[int] = DEPTH_GRID,
         folds: int = 2, seed: int = SEED, parallelism: int = 5):
    """Cross-validate forests over trees x depths; returns (grid, mean accuracies, best model).

    Forests of one depth and fold share trees: the next larger one is the one before with
    further trees, so only the largest number of trees is grown. They grow in parallel threads
    (``parallelism``); the best point, the earliest on ties with tree count varying slowest, is
    refitted on all rows. A row counts once, or as often as its ``weight`` says if there is one.
    """
    def grown(num_trees: int, max_depth: int, before: int, rows: DataFrame) -> RandomForestClassificationModel:
        rf = forest(num_trees, max_depth, FOREST_SEED + before)
        return (rf.setWeightCol("weight") if "weight" in rows.columns else rf).fit(rows)

    counts = sorted(set(trees))
    steps = list(itertools.pairwise([0, *counts]))
    folded = train.withColumn("fold", F.floor(F.rand(seed) * folds)).persist(StorageLevel.MEMORY_AND_DISK)
    points = list(itertools.product(range(folds), dict.fromkeys(depths), steps))
    try:
        with ThreadPoolExecutor(parallelism) as pool:
            fits = [pool.submit(inheritable_thread_target(train.sparkSession)(grown), more - before, depth, before,
                                folded.where(F.col("fold") != fold).drop("fold")) for fold, depth, (before, more) in points]
            models = {(fold, depth, more): fit.result() for (fold, depth, (_, more)), fit in zip(points, fits)}
        accuracy = {(fold, depth): dict(zip(counts, fold_accuracies([models[fold, depth, n] for n in counts],
                                                                    folded.where(F.col("fold") == fold))))
                    for fold, depth in itertools.product(range(folds), dict.fromkeys(depths))}
    finally:
        folded.unpersist()
    grid = list(itertools.product(trees, depths))
    metrics = [sum(accuracy[fold, depth][count] for fold in range(folds)) / folds for count, depth in grid]
    count, depth = grid[metrics.index(max(metrics))]
    return grid, metrics, grown(count, depth, 0, train)


def match_winner_tuning(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None,
                        trees: Sequence[int] = TREE_GRID, depths: Sequence[int] = DEPTH_GRID,
                        parallelism: int = 5) -> DataFrame:
    """Mean two-fold accuracy of each grid point on the training rows, and the chosen one.

    The chosen forest, refitted on all training rows, is saved as ``match_winner_tuned``
    under the session's shared folder.
    """
    rows = prepared_rows(spark, tables_dir, teams)
    model = MatchWinnerModel(encoder_pipeline().fit(rows))
    train = training_rows(model, rows)
    try:
        grid, metrics, model.forest = tune(train, trees, depths, parallelism=parallelism)
    finally:
        train.unpersist()
    model.save(job_folder(spark, "match_winner_tuned", fresh=False))
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    out = [(int(t), int(d), float(m), i == best) for i, ((t, d), m) in enumerate(zip(grid, metrics))]
    return spark.createDataFrame(out, "num_trees int, max_depth int, mean_accuracy double, best boolean")
