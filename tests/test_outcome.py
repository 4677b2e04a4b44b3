"""Match-winner model: encoders and split against SQL, forest properties on a small forest."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from stumpwise.plans import outcome, sql_text
from tests.helpers import assert_same_rows, run_sql


@pytest.mark.parametrize("job,key", [
    (outcome.match_split, ["match_ref"]),
    (outcome.team_vocabulary, ["column_name", "value"]),
    (outcome.match_encoding, ["match_ref"]),
], ids=["match_split", "team_vocabulary", "match_encoding"])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_encoders_match_sql(spark, data_root, job, key, which):
    folder = f"{data_root}/{which}"
    assert_same_rows(job(spark, folder).toPandas(), run_sql(folder, sql_text(job.__name__)), key)


def test_split_is_stable_under_repartitioning_and_growth(spark, sf001):
    rows = outcome.prepared_rows(spark, sf001)
    a = {r.match_ref: r.split for r in rows.collect()}
    b = {r.match_ref: r.split for r in rows.repartition(5).collect()}
    sub = {r.match_ref: r.split for r in outcome.with_split(
        rows.drop("split").where(F.col("match_ref") < "ODI # 5")).collect()}
    assert a == b
    assert all(a[k] == v for k, v in sub.items())
    share = sum(v == "test" for v in a.values()) / len(a)
    assert len(a) > 1000 and abs(share - 0.2) <= 0.03


def test_frequent_results_are_merged_and_keep_every_match(spark):
    often = [("A", "B", "A", f"often {i}") for i in range(5000)]
    rare = [("C", "A", "C", f"rare {i}") for i in range(3)]
    matches = spark.createDataFrame(often + rare, "team_1 string, team_2 string, winner string, match_ref string")
    merged = outcome.merged_results(matches, most=16).toPandas()
    assert merged.groupby("winner").weight.sum().to_dict() == {"A": 5000, "C": 3}
    assert merged.groupby("winner").size().to_dict() == {"A": 16, "C": 3}
    model = outcome.fit_model(matches.withColumn("split", F.lit("train")), num_trees=2, max_depth=2)
    assert outcome.accuracy_report(model, matches.withColumn("split", F.lit("train"))).first().row_count == 5003


def test_rows_are_computed_once_for_a_new_model(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(outcome, "model_folder", lambda rows, *_: reads.append(rows.is_cached) or f"{scratch_dir}/once")
    reads = []
    matches = spark.createDataFrame([("A", "B", "A", "1", "train"), ("B", "A", "B", "2", "train")],
                                    "team_1 string, team_2 string, winner string, match_ref string, split string")
    assert outcome.fitted_model(matches, 2, 2).forest.getNumTrees == 2
    assert reads == [True] and not matches.is_cached


@pytest.fixture(scope="module")
def small_model(spark, sf001):
    rows = outcome.prepared_rows(spark, sf001)
    return rows, outcome.fit_model(rows, num_trees=20, max_depth=6)


def test_report_properties(spark, small_model):
    rows, model = small_model
    report = {r.split: r for r in outcome.accuracy_report(model, rows).collect()}
    total = rows.count()
    assert report["train"].row_count + report["test"].row_count == total
    test = rows.where(F.col("split") == "test")
    majority = test.groupBy("winner").count().agg(F.max("count")).first()[0] / test.count()
    assert report["test"].accuracy >= majority - 0.02


def test_predictions_properties(spark, small_model):
    rows, model = small_model
    scored = model.score(rows.where(F.col("split") == "test")).select(
        "label", "prediction", "predicted_winner", vector_to_array("probability").alias("p"))
    vocab = model.vocabularies["winner"]
    for r in scored.collect():
        p = np.array(r.p)
        assert p.min() >= 0 and p.max() <= 1 and abs(p.sum() - 1) < 1e-9
        assert r.prediction == float(np.argmax(p))
        assert r.predicted_winner == vocab[int(r.prediction)]


def test_model_round_trip(spark, small_model, scratch_dir):
    rows, model = small_model
    model.save(f"{scratch_dir}/model")
    again = outcome.MatchWinnerModel.load(f"{scratch_dir}/model")
    a = model.score(rows).select("match_ref", "prediction").orderBy("match_ref").collect()
    b = again.score(rows).select("match_ref", "prediction").orderBy("match_ref").collect()
    assert a == b


def test_a_save_broken_off_half_way_is_ignored_and_replaced(small_model, scratch_dir, monkeypatch):
    rows, model = small_model
    monkeypatch.setattr(outcome, "model_folder", lambda *_: f"{scratch_dir}/half")
    with monkeypatch.context() as broken:
        broken.setattr(outcome, "publish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):  # both parts are written, but the save never ends
            model.save(f"{scratch_dir}/half")
    assert outcome.MatchWinnerModel.load(f"{scratch_dir}/half") is None
    assert outcome.fitted_model(rows, 3, 2).forest.getNumTrees == 3
    assert outcome.fitted_model(rows, 5, 2).forest.getNumTrees == 3  # now it is read, not fitted again


def test_a_model_stays_readable_while_the_next_is_saved(small_model, scratch_dir):
    rows, model = small_model
    model.save(f"{scratch_dir}/next")
    before = outcome.MatchWinnerModel.load(f"{scratch_dir}/next")
    newer = outcome.fit_model(rows, num_trees=3, max_depth=2)
    newer.save(f"{scratch_dir}/next")
    assert before.score(rows).where("prediction >= 0").count() == rows.count()
    assert outcome.MatchWinnerModel.load(f"{scratch_dir}/next").forest.getNumTrees == 3


def test_small_grid_tuning(spark, small_model):
    rows, model = small_model
    train = model.encode(rows.where(F.col("split") == "train")).select("features", "label")
    grid, metrics, best = outcome.tune(train, trees=(3, 5), depths=(2, 4), parallelism=2)
    assert grid == [(3, 2), (3, 4), (5, 2), (5, 4)]
    assert len(metrics) == 4 and all(0 <= m <= 1 for m in metrics)
    assert best.getNumTrees == grid[int(np.argmax(metrics))][0]


def test_larger_forests_of_the_grid_reuse_the_trees_of_smaller_ones(spark, small_model, monkeypatch):
    rows, model = small_model
    train = model.encode(rows.where(F.col("split") == "train")).select("features", "label")
    grown, forest = [], outcome.forest
    monkeypatch.setattr(outcome, "forest", lambda trees, *rest: grown.append(trees) or forest(trees, *rest))
    _, metrics, best = outcome.tune(train, trees=(3, 5), depths=(2,), parallelism=2)
    assert sorted(grown[:-1]) == [2, 2, 3, 3] and grown[-1] == best.getNumTrees
    assert len(metrics) == 2


def test_votes_of_several_forests_add_up(small_model):
    rows, model = small_model
    held_out = model.encode(rows.where(F.col("split") == "test")).select("features", "label")
    alone, twice = outcome.fold_accuracies([model.forest, model.forest], held_out)
    right = model.forest.transform(held_out).where("prediction = label").count()
    assert alone == twice == pytest.approx(right / held_out.count())


def test_random_split_option_is_complete_and_disjoint(spark, sf001):
    rows = outcome.prepared_rows(spark, sf001).drop("split")
    sides = outcome.with_split(rows, method="random").groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in sides}
    assert sum(counts.values()) == rows.count() and set(counts) == {"train", "test"}
    with pytest.raises(ValueError):
        outcome.with_split(rows, method="other")
