"""Page jobs against a brute-force pandas version over the same stored pages."""

from __future__ import annotations

import os
import re
from datetime import datetime

import pandas as pd
import pytest

from stumpwise.functions.html import nth_visible_table, player_anchors
from stumpwise.operators import pages as page_operators
from stumpwise.plans import pages
from tests.helpers import assert_same_rows


def _read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _usable(df):
    return df[(df.status == 200) & df.html.notna()]


def _links(folder):
    rows = []
    for r in _usable(_read(folder, "squad_pages")).itertuples():
        for pos, (href, text) in enumerate(player_anchors(r.html)):
            rest = href.split("/content/player/", 1)[1]
            rows.append((r.page_id, pos, href, text, rest.split(".html")[0], r.fetched_at))
    return pd.DataFrame(rows, columns=["page_id", "position", "href", "link_text", "player_id",
                                       "fetched_at"])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_squad_links_and_roster(spark, data_root, which):
    folder = f"{data_root}/{which}"
    want = _links(folder)
    got = pages.squad_links(spark, folder).toPandas()
    assert_same_rows(got, want.drop(columns=["fetched_at"]), ["page_id", "position"])
    last = want.sort_values(["fetched_at", "page_id", "position"]).groupby("player_id").tail(1)
    roster = last[["player_id", "link_text"]].rename(columns={"link_text": "player_name"})
    assert_same_rows(pages.squad_roster(spark, folder).toPandas(), roster, ["player_id"])


def test_roster_csv_round_trip(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "roster")
    roster = pages.squad_roster(spark, sf001).toPandas()
    pages.write_roster_csv(pages.squad_roster(spark, sf001), out)
    pages.write_roster_csv(pages.squad_roster(spark, sf001), out)
    back = pages.read_roster_csv(spark, out).toPandas()
    assert_same_rows(back, roster, ["player_id"])


def _year(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2} [A-Za-z]{3} [0-9]{4}", text):
        return None
    try:
        return datetime.strptime(text, "%d %b %Y").year
    except ValueError:
        return None


def _rate(text):
    if text is None:
        return None
    t = text.strip(" ")
    if t == "-":
        return 0.0
    return float(t) if re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t) else None


@pytest.mark.parametrize("kind,header,job", [
    ("batting", "SR", pages.page_strike_rate_trend),
    ("bowling", "Econ", pages.page_economy_trend)])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_page_trends(spark, data_root, which, kind, header, job):
    folder = f"{data_root}/{which}"
    df = _read(folder, "innings_pages")
    df = df[df.url.str.contains(f"type={kind}", regex=False)]
    latest = df.sort_values(["fetched_at", "page_id"]).groupby("url").tail(1)
    rows = []
    for r in _usable(latest).itertuples():
        table = [x for x in (nth_visible_table(r.html, 3) or []) if x]
        if not table:
            continue
        head = table[0]
        pid = re.search(r"/player/([0-9]+)", r.url).group(1)
        for cells in table[1:]:
            get = lambda h: cells[head.index(h)] if h in head and head.index(h) < len(cells) else None
            y = _year(get("Start Date"))
            if y is not None:
                rows.append((pid, y, _rate(get(header))))
    want = (pd.DataFrame(rows, columns=["player_id", "year", "v"])
              .groupby(["player_id", "year"])["v"].mean().reset_index())
    got = job(spark, folder).toPandas()
    want.columns = got.columns
    assert_same_rows(got, want, ["player_id", "year"], rel=1e-9)


def test_innings_table_cells(spark, sf001):
    df = _usable(_read(sf001, "innings_pages"))
    n = 0
    for r in df.itertuples():
        table = [x for x in (nth_visible_table(r.html, 3) or []) if x]
        n += sum(len(c) for c in table[1:])
    got = pages.innings_table_cells(spark, sf001)
    assert got.count() == n
    assert got.groupBy("page_id", "row_index", "col_index").count().where("count > 1").count() == 0


def test_large_pages_are_passed_on_in_pieces(spark, monkeypatch):
    table = "<table><tr><th>No</th></tr>" + "".join(f"<tr><td>{i}</td></tr>" for i in range(250)) + "</table>"
    fetches = spark.createDataFrame([(1, table), (2, table)], "page_id long, html string").coalesce(1)
    monkeypatch.setattr(page_operators, "ROWS_PER_PIECE", 100)
    pieces = []

    def seen(batches, schema):
        pieces.extend(len(piece) for piece in batches(iter([fetches.toPandas()])))
        return fetches

    monkeypatch.setattr(type(fetches), "mapInPandas", lambda self, batches, schema: seen(batches, schema))
    page_operators.extract_table_cells(fetches, index=0)
    assert pieces == [100] * 5


def test_latest_fetches_and_coverage(spark, sf001):
    got = pages.latest_page_fetches(spark, sf001).toPandas()
    for kind, name in [("squad", "squad_pages"), ("innings", "innings_pages")]:
        df = _read(sf001, name)
        last = df.sort_values(["fetched_at", "page_id"]).groupby("url").tail(1)
        mine = got[got.kind == kind].set_index("url")
        assert len(mine) == df.url.nunique()
        for r in last.itertuples():
            assert mine.loc[r.url, "page_id"] == r.page_id
            assert bool(mine.loc[r.url, "usable"]) == bool(r.status == 200 and r.html is not None)
    cov = pages.squad_page_coverage(spark, sf001).toPandas()
    assert len(cov) == pages.squad_roster(spark, sf001).count()


def test_coverage_matches_ids_exactly(spark, scratch_dir):
    import datetime as dt
    from stumpwise.sources.tables import PAGES
    t = dt.datetime(2024, 1, 1)
    # Made-up squad page listing players 1, 12 and 123.
    squad = ('<a class="data-link" href="/content/player/1.html">One</a>'
             '<a class="data-link" href="/content/player/12.html">Twelve</a>'
             '<a class="data-link" href="/content/player/123.html">Onetwothree</a>')
    spark.createDataFrame([(1, "https://x.test/team/a/squad", t, 200, squad)], PAGES) \
         .write.parquet(f"{scratch_dir}/squad_pages.parquet")
    # Made-up crawl: batting for 12, bowling for 12 failed (404), bowling for 123.
    innings = [
        (10, "https://s.test/player/12/innings?type=batting", t, 200, "<table></table>"),
        (11, "https://s.test/player/12/innings?type=bowling", t, 404, "not found"),
        (12, "https://s.test/player/123/innings?type=bowling", t, 200, "<table></table>"),
    ]
    spark.createDataFrame(innings, PAGES).write.parquet(f"{scratch_dir}/innings_pages.parquet")
    got = {r.player_id: (r.player_name, r.has_batting_page, r.has_bowling_page)
           for r in pages.squad_page_coverage(spark, scratch_dir).collect()}
    assert got == {"1": ("One", False, False), "12": ("Twelve", True, False),
                   "123": ("Onetwothree", False, True)}


def test_latest_fetch_ties_and_unusable_latest(spark, scratch_dir):
    import datetime as dt
    from stumpwise.sources.tables import PAGES
    t = dt.datetime(2024, 1, 1)
    # Made-up fetches: two at the same time (greater id wins), and a newer failed fetch.
    rows = [(1, "u1", t, 200, "<p>a</p>"), (2, "u1", t, 500, None),
            (3, "u2", t, 200, "<p>b</p>"), (4, "u2", t + dt.timedelta(days=1), 200, None)]
    for name in ("squad_pages", "innings_pages"):
        spark.createDataFrame(rows, PAGES).write.parquet(f"{scratch_dir}/{name}.parquet")
    got = {(r.kind, r.url): (r.page_id, r.status, r.usable, r.fetches)
           for r in pages.latest_page_fetches(spark, scratch_dir).collect()}
    for kind in ("squad", "innings"):
        assert got[(kind, "u1")] == (2, 500, False, 2)
        assert got[(kind, "u2")] == (4, 200, False, 2)
