"""Match-result jobs against their DuckDB statements, plus the hand-made shortlist case."""

from __future__ import annotations

import pytest

from stumpwise.plans import matches

CASES = [
    (matches.wins_as_team_one, ["opponent"]),
    (matches.wins_as_team_two, ["opponent"]),
    (matches.focus_team_record, ["team"]),
    (matches.shortlisted_match_count, []),
    (matches.match_shortlist, ["match_ref"]),
    (matches.head_to_head_wins, ["team", "opponent"]),
    (matches.team_head_to_head_by_ground, ["team", "opponent", "ground"]),
    (matches.team_record_vs_ranking, ["team_ranking"]),
    (matches.match_rating_features, ["match_ref"]),
]


def test_hand_shortlist(spark):
    """Shortlist A and B, focus team A: counts worked out by hand."""
    rows = [
        ("d1", "A", "B", "A", "5 runs", "G1", "m1"),
        ("d1", "A", "B", "A", "5 runs", "G1", "m1"),
        ("d2", "A", "B", "A", "9 runs", "G2", "m2"),
        ("d3", "C", "A", "A", "2 wickets", "G1", "m3"),
        ("d4", "B", "C", "C", "1 run", "G3", "m4"),
        ("d5", "C", "D", "D", "7 runs", "G3", "m5"),
        ("d6", "A", "C", "No result", None, "G1", "m6"),
        ("d7", "B", "A", "Match abandoned", None, "G2", "m7"),
        ("d8", "A", "D", None, None, "G2", "m8"),
        ("d9", "B", "A", "Tied", None, "G1", "m9"),
    ]
    df = spark.createDataFrame(rows, "match_date string, team_1 string, team_2 string, "
                                     "winner string, margin string, ground string, match_ref string")
    assert matches.decided(df).count() == 7
    assert matches.shortlisted_rows(df, ["A", "B"]).count() == 5
    first = {r.opponent: r.wins for r in matches.wins_listed(df, "A", "team_1").collect()}
    second = {r.opponent: r.wins for r in matches.wins_listed(df, "A", "team_2").collect()}
    assert first == {"B": 3} and second == {"C": 1}
