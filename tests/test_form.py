"""Form over careers: change points against a search over all splits, forecasts, similar players."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from stumpwise.plans import form, next_season, similar, sql_text
from tests.helpers import assert_same_rows, run_sql


def cheapest_starts(values):
    """Every allowed split, the cheapest first; equal costs by fewer runs, then by earlier changes."""
    n, noise = len(values), np.mean(np.diff(values) ** 2) / 2
    splits = []
    for count in range(n // 2):
        for starts in itertools.combinations(range(2, n - 1), count):
            runs = np.split(values, starts)
            if min(map(len, runs)) >= 2:
                cost = sum(((run - run.mean()) ** 2).sum() + 2 * np.log(n) * noise for run in runs)
                splits.append((cost, len(starts), list(starts)))
    least = min(splits)[0]
    return min(split[1:] for split in splits if split[0] <= least + 1e-9 * max(1, least))[1]


def test_levels_equal_a_search_over_all_splits():
    draw, found = np.random.default_rng(5), 0
    for trial in range(400):
        values = draw.integers(0, 4, size=draw.integers(4, 12)) * 1.0 + 20 * (trial % 3) * (np.arange(1) + 1)
        values[len(values) // 2:] += draw.choice([0, 5, 30])
        starts = form.level_starts(values)
        assert starts == cheapest_starts(values), values
        found += len(starts)
    assert found > 100
    assert form.level_starts(np.full(9, 1 / 3)) == [] and form.level_starts(np.array([1.0, 1.0, 9.0])) == []


def test_change_points_skip_missing_seasons(spark):
    seasons = [(2001, 10.0), (2002, None), (2003, 10.5), (2010, 10.0), (2011, 90.0), (2012, 90.5), (2013, 90.0)]
    rows = [(player, "economy", season, value) for player in ("A", "B") for season, value in seasons]
    series = spark.createDataFrame([*rows, ("C", "economy", 2001, 1.0)], "player string, measure string, season int, value double")
    got = sorted(map(tuple, form.change_points(series.repartition(5)).collect()))
    assert [row[:3] for row in got] == [("A", "economy", 2011), ("B", "economy", 2011)]
    assert got[0][3:] == pytest.approx((30.5 / 3, 270.5 / 3))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_form_by_match_result(spark, data_root, which):
    folder = os.path.join(data_root, which)
    got = form.player_form_by_match_result(spark, folder).toPandas()
    assert_same_rows(got, run_sql(folder, sql_text("player_form_by_match_result")), ["player", "team_won"])
    assert len(got)


def test_a_single_season_is_its_own_forecast(spark):
    values = spark.createDataFrame([("A", 5.0), ("B", 7.0), ("C", None)], "player string, value double")
    assert dict(next_season.season_forecasts(values).collect()) == {"A": 5.0, "B": 7.0}
    assert next_season.season_forecasts(values.limit(0)).count() == 0


def share_as_near(records, got, k):
    """The share of rows that are at most as far as the true k-th nearest; checks the distances on the way."""
    place = {player: at for at, player in enumerate(records.player)}
    points = np.stack(records.record)
    apart = np.sqrt(((points[:, None, :] - points[None]) ** 2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    k = min(k, len(points) - 1)
    assert len(got) == k * len(points) and not got.duplicated(["player", "similar_player"]).any()
    one, other = got.player.map(place), got.similar_player.map(place)
    assert (one != other).all() and np.allclose(apart[one, other], got.distance)
    ordered = got.sort_values(["player", "rank"]).groupby("player")
    assert (ordered["rank"].apply(list).map(lambda ranks: ranks == list(range(1, k + 1)))).all()
    assert ordered["distance"].apply(lambda d: d.is_monotonic_increasing).all()
    return (got.distance.to_numpy() <= np.sort(apart, axis=1)[one, k - 1] + 1e-9).mean()


def test_similar_players_over_many_groups_with_many_equal_records(spark):
    draw = np.random.default_rng(3)
    points = np.concatenate([draw.normal(size=(1400, 11)), np.zeros((600, 11))])
    records = spark.createDataFrame([(f"p{at}", point.tolist()) for at, point in enumerate(points)], "player string, record array<double>")
    got = similar.nearest_players(records, group_size=128).toPandas()
    assert share_as_near(records.toPandas(), got, 10) >= 0.9


def test_similar_players_without_others(spark):
    records = spark.createDataFrame([("A", [0.0])], "player string, record array<double>")
    assert similar.nearest_players(records).count() == 0 and similar.nearest_players(records.limit(0)).count() == 0
    equal = spark.createDataFrame([("A", 1 / 3, None), ("B", 1 / 3, 2.0)], "player string, x double, y double")
    assert sorted(map(tuple, similar.standardised(equal, ["x", "y"]).collect())) == [("A", [0.0, -1.0]), ("B", [0.0, 1.0])]
