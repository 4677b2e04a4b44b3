"""Result tables kept current by streams: absences of players, and trends that renew only what changed."""

from __future__ import annotations

import datetime as dt
import itertools
import os

from stumpwise.operators.merge import complete_batches
from stumpwise.sources.tables import BATTING_INNINGS
from stumpwise.streaming.absences import read_absences, start_absences, stream_absences
from stumpwise.streaming.sources import parquet_stream, run_to_end
from stumpwise.streaming.trends import read_trend, start_trend


def line(player, day, rate="50", ref=None, loaded=1):
    """An invented batting line."""
    return (f"X_{player}_batting.csv" if player else "nobody.csv", 0, "1", "-", "1", "0", "0", rate, "3", "caught", "1",
            None, "v A", "G", day, ref or f"{player}{day}", dt.datetime(2020, 1, 1) + dt.timedelta(days=loaded))


def add(spark, folder, rows):
    spark.createDataFrame(rows, BATTING_INNINGS).coalesce(1).write.mode("append").parquet(folder)
    return parquet_stream(spark, folder, BATTING_INNINGS, files_per_batch=1)


def absences_by_hand(rows, threshold=365):
    days = {}
    for row in rows:
        try:
            day = dt.datetime.strptime(row[14] or "", "%d %b %Y").date()
        except ValueError:
            continue
        if "_" in row[0]:
            days.setdefault(row[0].split("_")[-2], set()).add(day)
    end, out = max(map(max, days.values())), set()
    for player, played in days.items():
        for last, back in itertools.pairwise([*sorted(played), None]):
            out_for = ((back or end) - last).days
            if out_for > threshold:
                out.add((player, last, back, out_for))
    return out


def test_absences_open_close_and_split_as_lines_arrive(spark, scratch_dir):
    folder, target, checkpoint = (os.path.join(scratch_dir, name) for name in ("in", "out", "checkpoint"))
    batches = [
        [line("A", "1 Jan 2010"), line("B", "1 Jan 2010"), line("A", "1 Jan 2010"), line(None, "1 Jan 2019")],
        [line("B", "2 Jan 2011"), line("C", "2010-05-01"), line("C", None)],  # A has been away for 366 days
        [line("A", "1 Jan 2014"), line("B", "2 Jan 2012")],                   # A is back, B is exactly 365 days late
        [line("A", "1 Jun 2012"), line("A", "1 Jan 2014")],                   # a late line splits A's absence
    ]
    so_far = []
    for batch in batches:
        so_far += batch
        got = stream_absences(spark, add(spark, folder, batch), target, checkpoint).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == absences_by_hand(so_far)
    assert sum(row.player == "A" for row in got) == 2


def test_regular_players_take_a_row_a_year_however_often_they_play(spark, scratch_dir):
    folder, target, checkpoint = (os.path.join(scratch_dir, name) for name in ("in", "out", "checkpoint"))
    start = dt.date(1968, 1, 1)  # the stretches before 1970 have negative numbers
    played = {"A": range(0, 2000, 3), "B": [*range(0, 700, 7), *range(1059, 2000, 7)], "C": [0, 365, 731, 1097, 1462]}
    rows = [line(player, f"{day.day} {day:%b %Y}") for player, offsets in played.items()
            for day in (start + dt.timedelta(days=n) for n in offsets)]
    for part in (rows[::2], rows[1::2]):
        got = stream_absences(spark, add(spark, folder, part), target, checkpoint).collect()
    assert set(map(tuple, got)) == absences_by_hand(rows) and len(got) == 4
    assert spark.read.parquet(f"{target}/facts").count() <= 2 * 3 * 7


def test_an_empty_target_has_no_absences_and_no_trend(spark, scratch_dir):
    nothing = os.path.join(scratch_dir, "nothing")
    assert read_absences(spark, nothing).count() == 0
    assert read_trend(spark, nothing, "m").count() == 0


def test_a_batch_stopped_before_its_rows_were_written_is_finished_later(spark, scratch_dir):
    folder, target, checkpoint = (os.path.join(scratch_dir, name) for name in ("in", "out", "checkpoint"))
    run_to_end(start_absences(add(spark, folder, [line("A", "1 Jan 2010"), line("A", "1 Jan 2013")]), target, checkpoint))
    want = read_absences(spark, target).collect()
    os.rename(f"{complete_batches(spark, f'{target}/rows')[0].removeprefix('file:')}/_SUCCESS", f"{scratch_dir}/mark")
    for name in ("0", ".0.crc"):  # as if stopped before the commit
        os.rename(f"{checkpoint}/commits/{name}", f"{scratch_dir}/commit{name}")
    assert read_absences(spark, target).count() == 0
    run_to_end(start_absences(parquet_stream(spark, folder, BATTING_INNINGS, files_per_batch=1), target, checkpoint))
    assert read_absences(spark, target).collect() == want and len(want) == 1


def test_a_batch_renews_only_the_titles_it_changed(spark, scratch_dir):
    folder, target, checkpoint = (os.path.join(scratch_dir, name) for name in ("in", "out", "checkpoint"))
    run_to_end(start_trend(add(spark, folder, [line("A", "1 Jan 2010", "10", "m1"), line("B", "1 Jan 2010", "30")]),
                           "sr", target, checkpoint))
    # The only match of A's 2010 turns out to have been played in 2011; then its date becomes unreadable.
    for day, want in (("1 Jan 2011", [("X_A_batting", 2011, 20.0), ("X_B_batting", 2010, 30.0)]),
                      ("unknown", [("X_B_batting", 2010, 30.0)])):
        before = set(complete_batches(spark, f"{target}/rows"))
        stream = add(spark, folder, [line("A", day, "20", "m1", loaded=2 if want[1:] else 3)])
        run_to_end(start_trend(stream, "sr", target, checkpoint))
        assert sorted(map(tuple, read_trend(spark, target, "m").collect())) == want
        new, = set(complete_batches(spark, f"{target}/rows")) - before
        assert [row.title for row in spark.read.parquet(new).collect()] == ["X_A_batting"]
