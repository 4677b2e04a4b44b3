"""Innings pages to CSV files and back, and squad form, on pages made up for these tests."""

from __future__ import annotations

import datetime as dt

from stumpwise.plans import pages
from stumpwise.sources.innings_files import innings_csv
from stumpwise.sources.tables import PAGES

DAY = dt.datetime(2024, 1, 1)
SUMMARIES = "<table><tr><td>summary</td></tr></table>" * 3
BATTING = ["Runs", "Mins", "BF", "4s", "6s", "SR", "Pos", "Dismissal", "Inns", "", "Opposition", "Ground", "Start Date", ""]
BOWLING = ["Overs", "Mdns", "Runs", "Wkts", "Econ", "Pos", "Inns", "", "Opposition", "Ground", "Start Date", ""]


def page(header, *rows):
    cells = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in [header, *rows])
    return f"{SUMMARIES}<table>{cells}</table>"


def batting(sr, date, ground="Oval"):
    return ["50*", "60", "40", "4", "", sr, "3", "not out", "1", "", "v B", ground, date, "ODI # 1"]


def bowling(econ, date):
    return ["10.0", "1", "40", "2", econ, "1", "2", "", "v B", "Oval", date, "ODI # 1"]


def write_pages(spark, folder, name, rows):
    fetched = [(i, url, DAY + dt.timedelta(days=i), status, html) for i, (url, status, html) in enumerate(rows)]
    spark.createDataFrame(fetched, PAGES).write.parquet(f"{folder}/{name}.parquet")


def test_innings_files_round_trip(spark, scratch_dir):
    odd = "St. &quot;Aubin's&quot;, Ébène\nEnd"
    write_pages(spark, scratch_dir, "innings_pages", [
        ("https://s.test/player/7/innings?type=batting", 200, page(BATTING, batting("1.0", "old fetch"))),
        ("https://s.test/player/7/innings?type=batting&x", 200,
         page(BATTING, batting("125.00", "1 Jan 2020", odd), batting("-", "2 Jan 2020")[:6])),
        ("https://s.test/player/7/innings?type=bowling", 200, page(BOWLING, bowling("4.00", "1 Jan 2020"))),
        ("https://s.test/player/8/innings?type=batting", 200, page(BATTING, batting("9.0", "1 Jan 2020"))),
        ("https://s.test/player/8/innings?type=batting", 500, None),
        ("https://s.test/player/9/innings?type=batting", 200, SUMMARIES),
        ("https://s.test/player/none/innings?type=batting", 200, page(BATTING, batting("9.0", "1 Jan 2020"))),
    ])
    got = {(r.discipline, r.player_id, r.line): r.asDict() for r in pages.innings_files_from_pages(spark, scratch_dir).collect()}
    assert set(got) == {("batting", "7", 0), ("batting", "7", 1), ("bowling", "7", 0)}
    first, short, bowled = got["batting", "7", 0], got["batting", "7", 1], got["bowling", "7", 0]
    assert first["ground"] == 'St. "Aubin\'s", Ébène\nEnd' and first["runs"] == "50*" and first["match_ref"] == "ODI # 1"
    assert first["sixes"] is None and first["overs"] is None and first["start_date"] == "1 Jan 2020"
    assert short["sr"] == "-" and short["pos"] is None and short["match_ref"] is None
    assert (bowled["overs"], bowled["runs"], bowled["econ"], bowled["match_ref"]) == ("10.0", "40", "4.00", "ODI # 1")


def test_no_usable_pages_give_no_lines(spark, scratch_dir):
    write_pages(spark, scratch_dir, "innings_pages", [("https://s.test/player/7/innings?type=batting", 404, "gone")])
    assert pages.innings_files_from_pages(spark, scratch_dir).count() == 0


def test_file_carries_the_export_header():
    text = innings_csv(["SR", "Runs", "Ref"], [["1.5", "3", "ODI # 2"]], "batting")
    assert text.splitlines() == [",Runs,Mins,BF,4s,6s,SR,Pos,Dismissal,Inns,Unnamed: 9,Opposition,Ground,Start Date,Unnamed: 13",
                                 "0,3,,,,,1.5,,,,,,,,ODI # 2"]


def test_squad_form_weighs_players_alike(spark, scratch_dir):
    def squad(*ids):
        return "".join(f'<a class="data-link" href="/content/player/{i}.html">P{i}</a>' for i in ids)

    write_pages(spark, scratch_dir, "squad_pages", [
        ("a", 200, squad(9)), ("a", 200, squad(1, 2, 2, 3)), ("b", 200, squad(1)), ("b", 404, "gone"), ("c", 200, squad(2))])
    write_pages(spark, scratch_dir, "innings_pages", [
        ("https://s.test/player/1/innings?type=batting", 200,
         page(BATTING, batting("100.0", "1 Jan 2020"), batting("50.0", "2 Jan 2020"), batting("10.0", "2 Jan 2021"))),
        ("https://s.test/player/2/innings?type=batting", 200, page(BATTING, batting("25.0", "1 Jan 2020"))),
        ("https://s.test/player/2/innings?type=bowling", 200, page(BOWLING, bowling("4.0", "1 Jan 2019"))),
    ])
    got = {(r.url, r.year): tuple(r)[2:] for r in pages.squad_form_by_year(spark, scratch_dir).collect()}
    assert got == {("a", 2020): (3, 2, 50.0, 0, None), ("a", 2021): (3, 1, 10.0, 0, None), ("a", 2019): (3, 0, None, 1, 4.0),
                   ("c", 2020): (1, 1, 25.0, 0, None), ("c", 2019): (1, 0, None, 1, 4.0)}
