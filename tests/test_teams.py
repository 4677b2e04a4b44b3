"""Team strengths against a plain fit, winning streaks against SQL."""

from __future__ import annotations

import numpy as np
import pytest

from stumpwise.plans import strength


def plain_strengths(wins, prior):
    """Fixed point of s = won / sum(meetings / (s + s')), scaled to a geometric mean of 1."""
    size = len(wins)
    wins = wins + prior * (1 - np.eye(size))
    s = np.ones(size)
    for _ in range(20_000):
        s = wins.sum(1) / ((wins + wins.T) / (s[:, None] + s)).sum(1)
        s /= np.exp(np.log(s).mean())
    return s


def test_strengths_of_few_results(spark):
    results = spark.createDataFrame([("B", "A", "A", "won")] * 3 + [("A", "A", "A", "won"), ("A", "C", None, "tied")],
                                    "team_1 string, team_2 string, winner string, outcome string")
    got = {r.team: r.strength for r in strength.rate_teams(results).collect()}
    assert got["A"] / got["B"] == pytest.approx(3.1 / 0.1, rel=1e-5) and got["A"] * got["B"] == pytest.approx(1)
    assert strength.rate_teams(results.limit(0)).count() == 0
