"""Squad membership periods against a walk over each address's fetches."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from stumpwise.functions.html import player_anchors
from stumpwise.plans import pages
from stumpwise.sources.inputs import read_table


def plain_periods(fetches):
    """Rows of (url, player, first page, name, from, to, fetches)."""
    good = sorted((f for f in fetches if f.status == 200 and f.html is not None), key=lambda f: (f.url, f.fetched_at, f.page_id))
    out = []
    for url, group in itertools.groupby(good, key=lambda f: f.url):
        present = {}
        for fetch in group:
            names = {href.split("/content/player/", 1)[1].split(".html")[0]: text for href, text in player_anchors(fetch.html)}
            for player in set(present) - set(names):
                first, name, since, count = present.pop(player)
                out.append((url, player, first, name, since, fetch.fetched_at, count))
            for player, name in names.items():
                first, _, since, count = present.get(player, (fetch.page_id, None, fetch.fetched_at, 0))
                present[player] = first, name, since, count + 1
        out += [(url, player, first, name, since, None, count) for player, (first, name, since, count) in present.items()]
    return sorted(out, key=str)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stored_fetches(spark, data_root, which):
    folder = f"{data_root}/{which}"
    want = plain_periods(read_table(spark, folder, "squad_pages").collect())
    assert sorted(map(tuple, pages.squad_membership_history(spark, folder).collect()), key=str) == want


def test_late_and_failed_fetches(spark):
    page = lambda *players: "".join(f'<a class="data-link" href="/content/player/{p}.html">P{p}</a>' for p in players)
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [(5, "u", day(5), 200, page(1, 2)), (1, "u", day(1), 200, page(1, 1)), (2, "u", day(2), 404, "gone"),
            (3, "u", day(3), 200, page(1)), (4, "u", day(4), 200, page(2)), (6, "u", day(6), 500, None),
            (9, "v", day(2), 200, page(1)), (8, "v", day(2), 200, page(2))]
    fetches = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, status int, html string")
    got = sorted(map(tuple, pages.membership_periods(fetches).collect()), key=str)
    assert got == sorted([("u", "1", 1, "P1", day(1), day(4), 2), ("u", "1", 5, "P1", day(5), None, 1),
                          ("u", "2", 4, "P2", day(4), None, 2), ("v", "2", 8, "P2", day(2), day(2), 1),
                          ("v", "1", 9, "P1", day(2), None, 1)], key=str)
