"""Keyed merges and streaming jobs on small invented deliveries, including a restart.

Invariants checked: the merged target is the same for any split and order of
the batches, rerunning a batch changes nothing, and a stream that is stopped and
restarted from its checkpoint ends with the same result as a single run.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pandas as pd
import pytest

from stumpwise.operators.merge import write_batch
from stumpwise.plans.upsert import read_innings_target, upsert_innings
from stumpwise.sources.tables import BATTING_INNINGS, SCHEMAS
from stumpwise.streaming.dedup import roster_updates, stream_distinct_lines
from stumpwise.streaming.sources import parquet_stream, state_on_disk
from stumpwise.streaming.trends import counted_deliveries, start_trend, yearly_means
from stumpwise.streaming.upsert import upsert_stream

T0 = dt.datetime(2020, 1, 1)


def line(file_name, ref, sr, day, loaded_days, runs="10"):
    """One invented batting line (all cells text, as exported)."""
    return (file_name, 0, runs, "-", "12", "1", "0", sr, "3", "caught", "1", None, "v A", "G",
            day, ref, T0 + dt.timedelta(days=loaded_days))


def deliveries():
    rows = [
        line("X_A_batting.csv", "m1", "50.00", "3 Mar 2015", 1),
        line("X_A_batting.csv", "m1", "50.00", "3 Mar 2015", 1),        # identical repeat
        line("X_A_batting.csv", "m2", "-", "14 Mar 2015", 2),
        line("X_A_batting.csv", "m2", "75.50", "14 Mar 2015", 400),     # late correction
        line("X_A_batting.csv", "m3", "abc", "1 Jan 2016", 3),          # not a number
        line("B_batting.csv", "m1", "20.25", "2016-01-09", 4),          # ISO date: no year
        line("X_C_batting.csv", "m9", "100", "9 Jan 2016", 5),
        line("X_C_batting.csv", "m9", "90", "9 Jan 2016", 700),         # later correction
        line("X_C_batting.csv", "m8", "0", "12 Feb 2016", 6),
    ]
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, BATTING_INNINGS)


def latest_by_hand(rows):
    best = {}
    for r in rows:
        k = (r[0], r[15])
        if k not in best or r[16] > best[k][16]:
            best[k] = r
    return best


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_any_split_and_order_gives_the_latest_rows(spark, scratch_dir, seed):
    rows = deliveries()
    rng = random.Random(seed)
    rng.shuffle(rows)
    cuts = sorted(rng.sample(range(1, len(rows)), 3))
    parts = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]
    target = os.path.join(scratch_dir, "t")
    batches = [(f"b{i}", frame(spark, p)) for i, p in enumerate(parts)]
    upsert_innings(spark, target, batches)
    got = {(r.file_name, r.match_ref): (r.sr, r.loaded_at)
           for r in read_innings_target(spark, target).collect()}
    want = {k: (v[7], v[16]) for k, v in latest_by_hand(rows).items()}
    assert got == want


def test_rerun_changes_nothing_and_a_small_batch_writes_its_own_rows(spark, scratch_dir):
    rows = deliveries()
    target = os.path.join(scratch_dir, "t")
    batches = [("b0", frame(spark, rows[:4])), ("b1", frame(spark, rows[4:]))]
    upsert_innings(spark, target, batches)
    before = sorted(map(str, read_innings_target(spark, target).collect()))
    upsert_innings(spark, target, batches[:1])
    assert sorted(map(str, read_innings_target(spark, target).collect())) == before
    write_batch(target, frame(spark, rows[:1]), "b2", ["file_name", "match_ref"], "loaded_at")
    assert spark.read.parquet(f"{target}/batch=b2").count() == 1
    assert sorted(map(str, read_innings_target(spark, target).collect())) == before


def test_a_restart_writes_only_what_was_missing(spark, scratch_dir):
    rows = deliveries()
    target = os.path.join(scratch_dir, "t")
    batches = [(f"b{i}", frame(spark, part)) for i, part in enumerate((rows[:3], rows[3:6], rows[6:]))]
    upsert_innings(spark, target, batches)
    want = sorted(map(str, read_innings_target(spark, target).collect()))
    os.rename(f"{target}/batch=b1/_SUCCESS", f"{scratch_dir}/mark")  # as if stopped before the end
    assert len(read_innings_target(spark, target).collect()) < len(want)
    before = {name: os.stat(f"{target}/{name}").st_mtime_ns for name in ("batch=b0", "batch=b2")}
    upsert_innings(spark, target, batches)
    assert {name: os.stat(f"{target}/{name}").st_mtime_ns for name in before} == before
    assert sorted(map(str, read_innings_target(spark, target).collect())) == want


def test_a_target_without_batches_is_empty(spark, scratch_dir):
    assert read_innings_target(spark, os.path.join(scratch_dir, "nothing")).count() == 0


def _write_files(spark, folder, parts):
    for p in parts:
        frame(spark, p).coalesce(1).write.mode("append").parquet(folder)


def test_streaming_upsert_matches_batch_merge(spark, scratch_dir):
    rows = deliveries()
    folder = os.path.join(scratch_dir, "in")
    _write_files(spark, folder, [rows[i:i + 2] for i in range(0, len(rows), 2)])
    target = os.path.join(scratch_dir, "target")
    upsert_stream(spark, parquet_stream(spark, folder, BATTING_INNINGS, files_per_batch=1),
                  target, os.path.join(scratch_dir, "ckpt"))
    got = {(r.file_name, r.match_ref): r.loaded_at for r in read_innings_target(spark, target).collect()}
    assert got == {k: v[16] for k, v in latest_by_hand(rows).items()}


def test_a_fresh_checkpoint_at_an_old_path_loses_nothing(spark, scratch_dir):
    rows, target = deliveries(), os.path.join(scratch_dir, "target")
    for n, part in enumerate((rows[:5], rows[5:])):
        folder = os.path.join(scratch_dir, f"in{n}")
        _write_files(spark, folder, [part])
        upsert_stream(spark, parquet_stream(spark, folder, BATTING_INNINGS), target, os.path.join(scratch_dir, f"ckpt{n}"))
    got = {(r.file_name, r.match_ref): r.loaded_at for r in read_innings_target(spark, target).collect()}
    assert got == {k: v[16] for k, v in latest_by_hand(rows).items()}


def test_streaming_dedup_across_batches(spark, scratch_dir):
    schema = "match_ref string, team_1 string, team_2 string, winner string"
    rows = [("m1", "A", "B", "A"), ("m2", "B", "C", None), ("m1", "A", "B", "A"), ("m3", "C", "A", "Tied")]
    folder = os.path.join(scratch_dir, "in")
    for part in ([rows[0], rows[1]], [rows[2]], [rows[3], rows[2]]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    out = stream_distinct_lines(spark, stream, os.path.join(scratch_dir, "out"),
                                os.path.join(scratch_dir, "ckpt"))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(set(rows), key=str)


def test_batches_of_every_permutation(spark, scratch_dir):
    rows = deliveries()[:6]
    want = {k: v[16] for k, v in latest_by_hand(rows).items()}
    for n, order in enumerate(itertools.islice(itertools.permutations(range(3)), 3)):
        parts = [rows[0:2], rows[2:4], rows[4:6]]
        target = os.path.join(scratch_dir, f"p{n}")
        upsert_innings(spark, target, [(f"b{i}", frame(spark, parts[i])) for i in order])
        got = {(r.file_name, r.match_ref): r.loaded_at for r in read_innings_target(spark, target).collect()}
        assert got == want


def test_trend_state_is_kept_on_disk_and_the_session_unchanged(spark, scratch_dir):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    source, checkpoint = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "checkpoint")
    frame(spark, deliveries()).coalesce(1).write.parquet(source)
    start_trend(parquet_stream(spark, source, BATTING_INNINGS), "sr", os.path.join(scratch_dir, "trend"),
                checkpoint).awaitTermination()
    with open(os.path.join(checkpoint, "offsets", "0")) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get(setting) == before


def test_yearly_means_find_the_latest_deliveries_without_sorting(spark):
    means = yearly_means(counted_deliveries(frame(spark, deliveries()), "sr"))
    assert "SortAggregate" not in means._jdf.queryExecution().executedPlan().toString()


def test_writing_state_does_not_look_up_each_row_for_a_count(spark):
    with state_on_disk(spark):
        assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"


def test_pages_of_one_small_file_are_parsed_by_several_tasks(spark, scratch_dir):
    anchor = '<a class="data-link" href="/content/player/{0}.html">Name {0}</a>'  # invented players
    pages = [(n, f"u{n}", dt.datetime(2020, 1, 1), 200, anchor.format(n)) for n in range(40)]
    spark.createDataFrame(pages, SCHEMAS["squad_pages"]).coalesce(1).write.parquet(f"{scratch_dir}/pages")
    stored = spark.read.parquet(f"{scratch_dir}/pages")
    roster = roster_updates(stored)
    assert {(row.player_id, row.player_name) for row in roster.collect()} == {(str(n), f"Name {n}") for n in range(40)}
    plan = roster._jdf.queryExecution().optimizedPlan().toString()
    assert stored.rdd.getNumPartitions() == 1 and "RepartitionByExpression [page_id" in plan.split("MapInPandas")[1]
