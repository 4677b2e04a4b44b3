"""Core line-ups against plain counting over all groups of players."""

from __future__ import annotations

import itertools
import os
import random

import pytest

from stumpwise.plans.lineups import core_groups, players_selected_together


def groups_by_hand(sides, min_matches):
    players = sorted(set().union(*sides))
    found = {}
    for size in range(2, len(players) + 1):
        for group in itertools.combinations(players, size):
            shared = [side for side in sides if side.issuperset(group)]
            if len(shared) >= min_matches and set.intersection(*shared) == set(group):
                found[group] = len(shared)
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_groups_equal_plain_counting(spark, seed):
    draw = random.Random(seed)
    sides = [set(draw.sample("ABCDEFé", draw.randint(1, 6))) for _ in range(25)]
    sides = [side | set("XYZ") if "A" in side else side | set("W") if "B" in side else side for side in sides]
    rows = [(player, f"m{at // 2}", "home" if at % 2 else "away") for at, side in enumerate(sides) for player in side]
    selected = spark.createDataFrame(rows, "player string, match_ref string, opposition string")
    got = core_groups(selected).collect()
    assert {tuple(row.players): row.matches for row in got} == groups_by_hand(sides, 3)
    assert len({tuple(row.players) for row in got}) == len(got) and all(row.group_size == len(row.players) for row in got)


def test_a_fixed_line_up_is_one_group(spark):
    rows = [(f"p{player:02d}", f"m{match}", "A") for player in range(40) for match in range(4)]
    selected = spark.createDataFrame(rows, "player string, match_ref string, opposition string")
    assert [(row.group_size, row.matches) for row in core_groups(selected).collect()] == [(40, 4)]
    assert core_groups(selected, min_matches=5).count() == 0


def test_stored_tables(spark, data_root):
    got = players_selected_together(spark, os.path.join(data_root, "odd"))
    assert got.dtypes == [("players", "array<string>"), ("group_size", "int"), ("matches", "bigint")]
    assert got.where("group_size < 2 or matches < 3").count() == 0
