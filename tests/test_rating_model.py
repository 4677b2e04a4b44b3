"""The rating model and the tournament forecast on small, made-up matches."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array

from stumpwise.plans import outcome, rating_model
from stumpwise.plans.matches import match_rating_features


def test_rating_report(spark, sf001):
    rows = match_rating_features(spark, sf001).dropna(subset=rating_model.FEATURES).toPandas()
    report = {r.split: r for r in rating_model.match_winner_by_rating(spark, sf001, num_trees=20).collect()}
    assert set(report) == {"train", "test"}
    assert sum(r.row_count for r in report.values()) == len(rows)
    favourites = ((rows.rating_1 >= rows.rating_2) == rows.team_1_won).mean()
    assert sum(r.row_count * r.favourite_accuracy for r in report.values()) / len(rows) == pytest.approx(favourites)
    test = rating_model.rated_rows(match_rating_features(spark, sf001)).where("split = 'test'").toPandas().label
    assert report["test"].accuracy >= max(test.mean(), 1 - test.mean()) - 0.02


def test_one_sided_and_missing_matches(spark):
    columns = "match_ref string, position_1 int, rating_1 int, position_2 int, rating_2 int, team_1_won boolean"
    won = spark.createDataFrame([(f"m{i}", 1, 100 + i, 2, 90, True) for i in range(20)], columns)
    model = rating_model.fit_rating_forest(rating_model.rated_rows(won), num_trees=2)
    assert {r.prediction for r in model.transform(rating_model.rated_rows(won)).collect()} == {1.0}
    unranked = spark.createDataFrame([("m1", 1, 100, None, None, True)], columns)
    assert rating_model.rated_rows(unranked).count() == 0
    assert rating_model.fit_rating_forest(rating_model.rated_rows(unranked)) is None


def test_standings_add_up_the_chances_of_known_fixtures(spark):
    played = [("A", "B", "A"), ("B", "A", "A"), ("A", "C", "A"), ("C", "A", "C"), ("B", "C", "B"), ("C", "B", "Tied")] * 6
    rows = outcome.with_split(spark.createDataFrame([(f"m{i}", *m) for i, m in enumerate(played)],
                                                    "match_ref string, team_1 string, team_2 string, winner string"))
    model = outcome.fit_model(rows, num_trees=10, max_depth=4)
    games = [("T", "A", "B"), ("T", "C", "A"), ("T", "B", "C"), ("T", "C", "New"), ("T", None, "A"), ("U", "A", "New"),
             (None, "A", "B")]
    fixtures = spark.createDataFrame(games, "tournament string, team_1 string, team_2 string")
    known = spark.createDataFrame(games[:3], fixtures.schema)
    names = model.vocabularies["winner"]
    chance = {(r.team_1, r.team_2): dict(zip(names, r.p)) for r in model.score(known, with_label=False)
              .select("team_1", "team_2", vector_to_array("probability").alias("p")).collect()}
    want = {team: sum(p.get(team, 0.0) for pair, p in chance.items() if team in pair) for team in "ABC"}
    got = outcome.expected_standings(fixtures, model).orderBy("place").collect()
    assert {(r.tournament, r.team): (r.matches, r.scored) for r in got} == \
        {("T", "A"): (3, 2), ("T", "B"): (2, 2), ("T", "C"): (3, 2)}
    assert [r.team for r in got] == sorted(want, key=lambda t: (-want[t], t)) and [r.place for r in got] == [1, 2, 3]
    assert all(r.expected_wins == pytest.approx(want[r.team]) for r in got)
