"""CSV export sources: tables written out as export files and read back."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stumpwise.plans import matches
from stumpwise.sources import exports


def _write_innings_files(folder, table: pd.DataFrame, header):
    os.makedirs(folder, exist_ok=True)
    raw_names = [raw for raw, _ in header]
    for name, rows in table.groupby("file_name"):
        out = rows.sort_values("seq")[[n for _, n in header]]
        out.columns = raw_names
        out.to_csv(os.path.join(folder, name), index=False)
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not an innings file\n")


def test_wrong_header_fails(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "bad")
    os.makedirs(folder)
    with open(os.path.join(folder, "X_Y_batting.csv"), "w") as f:
        f.write(",Runs,Mins,BF,4s,6s,SR,Pos,Dismissal,Inns,Unnamed: 9,Opposition,Ground,Date,Unnamed: 13\n")
        f.write("0,5,6,7,0,0,71.42,3,caught,1,,v A,G,1 Jan 2005,ODI # 1\n")
    with pytest.raises(Exception):
        exports.read_innings_csv(spark, folder, "batting").collect()


def test_results_and_team_files(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.001")
    results = pd.read_parquet(os.path.join(d, "match_results.parquet"))
    results = results.rename(columns=str.title).assign(Venue_Notes="x")
    rpath = os.path.join(scratch_dir, "results.csv")
    results.to_csv(rpath, index=False)
    got = exports.read_results_csv(spark, rpath)
    assert got.columns[:7] == ["team_1", "team_2", "winner", "margin", "ground", "match_date",
                               "match_ref"]
    assert "Venue_Notes" in got.columns and got.count() == len(results)
    ranking = pd.read_parquet(os.path.join(d, "team_ranking.parquet"))
    kpath = os.path.join(scratch_dir, "ranking.csv")
    ranking.to_csv(kpath, index=False, lineterminator="\r\n")
    back = exports.read_team_ranking_csv(spark, kpath).toPandas()
    assert back.team_name.tolist() == ranking.team_name.tolist()
    assert back.team_ranking.tolist() == ranking.team_ranking.tolist()


def test_odd_file_names_and_header_only_file(spark, scratch_dir):
    from stumpwise.functions.names import player_from_file_name, title_from_file_name
    folder = os.path.join(scratch_dir, "odd_names")
    os.makedirs(folder)
    header = ",".join(raw for raw, _ in exports.BATTING_HEADER)
    line = "0,12*,20,15,1,0,80.00,3,not out,1,,v A,G,3 Mar 2015,ODI # 1"
    names = ["A B_batting.csv", "C+D_batting.csv", "old_E_F_batting.csv", "GH-batting.csv"]
    for name in names:
        with open(os.path.join(folder, name), "w") as f:
            f.write(header + "\n" + line + "\n")
    with open(os.path.join(folder, "Empty_batting.csv"), "w") as f:
        f.write(header + "\n")
    got = exports.read_innings_csv(spark, folder, "batting").select(
        "file_name", player_from_file_name("file_name").alias("player"),
        title_from_file_name("file_name").alias("title"), "runs", "start_date").collect()
    by_file = {r.file_name: r for r in got}
    assert set(by_file) == set(names)
    assert by_file["A B_batting.csv"].player == "A B"
    assert by_file["C+D_batting.csv"].player == "C+D"
    assert by_file["old_E_F_batting.csv"].player == "F"
    assert by_file["GH-batting.csv"].player is None
    assert by_file["C+D_batting.csv"].title == "C+D_batting"
    assert all(r.runs == "12*" and r.start_date == "3 Mar 2015" for r in got)
